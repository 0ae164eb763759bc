-- uses: daily_derived_features
WITH unscaled AS (
    SELECT *, year(time)::INT AS year, month(time)::INT AS month, day(time)::INT AS day,
           dayofyear(time)::INT AS day_of_year, (isodow(time) - 1)::INT AS day_of_week,
           quarter(time)::INT AS quarter, week(time)::INT AS week_of_year,
           ['winter', 'spring', 'summer', 'autumn'][month % 12 // 3 + 1] AS season,
           sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
           sin(2 * pi() * day_of_year / 365) AS day_of_year_sin, cos(2 * pi() * day_of_year / 365) AS day_of_year_cos,
           sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
           if(time < DATE '2024-01-01', 'train', 'test') AS split
    FROM clean_daily_observations JOIN daily_derived_features USING (city, time)
), z AS (
    SELECT city, time,
           (COLUMNS(* EXCLUDE (city, time, split))
            - favg(COLUMNS(* EXCLUDE (city, time, split))) FILTER (split = 'train') OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (city, time, split))) FILTER (split = 'train') OVER (), 0), 1)
    FROM (SELECT city, time, split, COLUMNS('^(latitude|longitude)|temperature|_(max|sum|sin|cos)$') FROM unscaled)
), cities AS (
    SELECT city, rank() OVER (ORDER BY city) - 1 AS id FROM unscaled WHERE split = 'train' GROUP BY city
), countries AS (
    SELECT country, rank() OVER (ORDER BY country) - 1 AS id FROM unscaled WHERE split = 'train' GROUP BY country
)
SELECT city, country, z.latitude, z.longitude, time, z.temperature_2m_max, z.temperature_2m_min, z.temperature_2m_mean,
       z.precipitation_sum, z.rain_sum, z.wind_speed_10m_max, z.shortwave_radiation_sum,
       year, month, day, day_of_year, day_of_week, quarter, week_of_year, season,
       z.month_sin, z.month_cos, z.day_of_year_sin, z.day_of_year_cos, z.day_of_week_sin, z.day_of_week_cos,
       z.temperature_range, is_freezing, is_hot_day, is_rainy, is_heavy_rain, precipitation_level, z.snow_sum, is_snowy,
       wind_level, is_windy, radiation_level, is_sunny, ${SEVERE_FLAG}, z.feels_like_temperature, is_high_latitude,
       coalesce(cities.id, -1)::INT AS city_id, coalesce(countries.id, -1)::INT AS country_id, split
FROM unscaled JOIN z USING (city, time) LEFT JOIN cities USING (city) LEFT JOIN countries USING (country)
