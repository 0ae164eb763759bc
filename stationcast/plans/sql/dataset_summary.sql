-- uses: clean_hourly_observations, clean_daily_observations
WITH cells AS (
    SELECT 'hourly' AS grain, city, time, measure, x FROM clean_hourly_observations UNPIVOT (
        x FOR measure IN (temperature_2m, precipitation, wind_speed_10m, apparent_temperature, relative_humidity_2m))
    UNION ALL
    SELECT 'daily', city, time::TIMESTAMP, measure, x
    FROM clean_daily_observations UNPIVOT (x FOR measure IN (COLUMNS('^(temperature|precipitation|rain|wind)')))
)
SELECT grain, if(time < DATE '2024-01-01', 'train', 'test') AS split, measure, count(*) AS row_count,
       count(DISTINCT city) AS cities, min(time) AS first_time, max(time) AS last_time,
       favg(x) AS mean, stddev_pop(x) AS std
FROM cells
GROUP BY ALL
