-- uses: interpolate_hourly_gaps, carry_hourly_gaps, zero_fill_hourly_amounts
WITH filled AS (
    FROM (SELECT city, country, latitude, longitude, time FROM finite_hourly_rows)
    JOIN interpolate_hourly_gaps USING (city, time)
    JOIN carry_hourly_gaps USING (city, time)
    JOIN zero_fill_hourly_amounts USING (city, time)
)
SELECT city, country, latitude, longitude, time,
       least(greatest(temperature_2m, -50), 50) AS temperature_2m,
       least(greatest(apparent_temperature, -60), 60) AS apparent_temperature,
       least(greatest(relative_humidity_2m, 0), 100) AS relative_humidity_2m,
       least(greatest(pressure_msl, 900), 1100) AS pressure_msl,
       least(greatest(precipitation, 0), 500) AS precipitation,
       least(greatest(rain, 0), 500) AS rain,
       least(greatest(snowfall, 0), 200) AS snowfall,
       least(greatest(cloud_cover, 0), 100) AS cloud_cover,
       least(greatest(wind_speed_10m, 0), 200) AS wind_speed_10m,
       wind_direction_10m, wind_gusts_10m, greatest(shortwave_radiation, 0) AS shortwave_radiation, ${CODE}
FROM filled
WHERE COLUMNS(*) IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
