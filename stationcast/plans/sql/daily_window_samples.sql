-- uses: build_daily_features
WITH days AS (
    SELECT *, [temperature_2m_max, temperature_2m_min, temperature_2m_mean, temperature_range, feels_like_temperature,
               precipitation_sum, rain_sum, snow_sum, wind_speed_10m_max] AS targets
    FROM build_daily_features
)
SELECT city, time, split,
       list([city_id, country_id]) OVER inputs AS categorical,
       list([latitude, longitude] || targets || [shortwave_radiation_sum, precipitation_level, wind_level,
            radiation_level, year, month, day, day_of_year, day_of_week, quarter,
            week_of_year]) OVER inputs AS numerical,
       list([month_sin, month_cos, day_of_year_sin, day_of_year_cos,
             day_of_week_sin, day_of_week_cos]) OVER inputs AS cyclical,
       list([is_freezing, is_hot_day, is_rainy, is_heavy_rain, is_snowy, is_windy, is_sunny,
             ${SEVERE_FLAG}, is_high_latitude]) OVER inputs AS flags,
       list(list_position(['winter', 'spring', 'summer', 'autumn'], season) - 1) OVER inputs AS season, targets
FROM days
WINDOW inputs AS (PARTITION BY city, split ORDER BY time ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER inputs = 7
