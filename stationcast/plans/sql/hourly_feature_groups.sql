-- uses: build_hourly_features
SELECT city, time, split, [city_id, country_id, ${CODE}_id] AS categorical,
       [latitude, longitude, temperature_2m, apparent_temperature, relative_humidity_2m, pressure_msl, precipitation,
        rain, snowfall, cloud_cover, shortwave_radiation, wind_speed_10m, wind_direction_10m, wind_gusts_10m,
        wind_chill, heat_index, solid_precip, gust_factor, wind_u, wind_v, precipitation_intensity,
        ${SEVERITY_INDEX}, temperature_level, wind_level, humidity_level, pressure_level, cloud_level,
        year, month, day, hour, day_of_year, day_of_week, quarter, week_of_year] AS numerical,
       [month_sin, month_cos, day_of_year_sin, day_of_year_cos, day_of_week_sin, day_of_week_cos,
        hour_sin, hour_cos] AS cyclical,
       [is_weekend, is_freezing, is_hot, is_rainy, is_snowy, is_snow, is_windy, is_strong_wind, is_dry, is_humid,
        is_clear, is_overcast, ${SEVERE_FLAG}, is_high_latitude, is_mediterranean] AS flags,
       list_position(['winter', 'spring', 'summer', 'autumn'], season) - 1 AS season_id,
       list_position(['night', 'morning', 'forenoon', 'afternoon', 'evening'], day_period) - 1 AS period_id
FROM build_hourly_features
