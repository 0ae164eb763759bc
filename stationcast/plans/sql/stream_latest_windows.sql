-- uses: finite_hourly_rows
SELECT city, last(country ORDER BY time) AS country,
       last(latitude ORDER BY time) AS latitude, last(longitude ORDER BY time) AS longitude,
       count(*)::INT AS readings, count(*) = 24 AS ready, list(time ORDER BY time) AS times,
       list(temperature_2m ORDER BY time) AS temperature_2m,
       list(apparent_temperature ORDER BY time) AS apparent_temperature,
       list(relative_humidity_2m ORDER BY time) AS relative_humidity_2m,
       list(pressure_msl ORDER BY time) AS pressure_msl,
       list(precipitation ORDER BY time) AS precipitation,
       list(rain ORDER BY time) AS rain,
       list(snowfall ORDER BY time) AS snowfall,
       list(cloud_cover ORDER BY time) AS cloud_cover,
       list(wind_speed_10m ORDER BY time) AS wind_speed_10m,
       list(wind_direction_10m ORDER BY time) AS wind_direction_10m,
       list(wind_gusts_10m ORDER BY time) AS wind_gusts_10m,
       list(shortwave_radiation ORDER BY time) AS shortwave_radiation,
       list(${CODE} ORDER BY time) AS condition_code
FROM (FROM finite_hourly_rows QUALIFY row_number() OVER (PARTITION BY city ORDER BY time DESC) <= 24)
GROUP BY city
