-- uses: calendar_features, hourly_physics, hourly_condition_flags, encode_hourly_categories, split_hourly_by_time
WITH unscaled AS (
    FROM split_hourly_by_time
    JOIN calendar_features USING (city, time)
    JOIN (FROM hourly_physics WHERE is_cleaned) USING (city, time)
    JOIN hourly_condition_flags USING (city, time)
    JOIN encode_hourly_categories USING (city, time, country, ${CODE})
), z AS (
    SELECT city, time,
           (COLUMNS(* EXCLUDE (city, time, split))
            - favg(COLUMNS(* EXCLUDE (city, time, split))) FILTER (split = 'train') OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (city, time, split))) FILTER (split = 'train') OVER (), 0), 1)
    FROM (SELECT * EXCLUDE (country, day_period, season, is_cleaned) FROM unscaled)
)
SELECT city, country, z.latitude, z.longitude, time, z.temperature_2m, z.apparent_temperature, z.relative_humidity_2m,
       z.pressure_msl, z.precipitation, z.rain, z.snowfall, z.cloud_cover, z.wind_speed_10m, z.wind_direction_10m,
       z.wind_gusts_10m, z.shortwave_radiation, u.${CODE},
       u.year, u.month, u.day, u.hour, u.day_of_year, u.day_of_week, u.quarter, u.week_of_year, u.is_weekend,
       day_period, season, z.month_sin, z.month_cos, z.day_of_year_sin, z.day_of_year_cos,
       z.day_of_week_sin, z.day_of_week_cos, z.hour_sin, z.hour_cos,
       z.wind_chill, z.heat_index, u.is_freezing, u.is_hot, u.temperature_level, u.is_rainy, z.precipitation_intensity,
       z.solid_precip, u.is_snowy, u.is_snow, u.wind_level, u.is_windy, u.is_strong_wind, z.gust_factor,
       z.wind_u, z.wind_v, u.humidity_level, u.is_dry, u.is_humid, u.pressure_level, u.cloud_level, u.is_clear,
       u.is_overcast, z.${SEVERITY_INDEX}, u.${SEVERE_FLAG}, u.is_high_latitude, u.is_mediterranean,
       u.city_id, u.country_id, u.${CODE}_id, split
FROM unscaled AS u JOIN z USING (city, time)
