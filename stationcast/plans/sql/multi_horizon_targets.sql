-- uses: clean_daily_observations
WITH days AS (
    SELECT *, if(time < DATE '2024-01-01', 'train', 'test') AS split,
           row_number() OVER (PARTITION BY city, split ORDER BY time) AS i
    FROM clean_daily_observations
), origins AS (
    SELECT city, split, time AS origin_time, i AS origin, unnest(range(1, 8))::INT AS horizon FROM days WHERE i > 6
)
SELECT o.city, origin_time, horizon, o.split, time AS target_time, (time - origin_time)::INT AS days_ahead,
       COLUMNS('^(temperature|precipitation|rain|wind)')
FROM origins AS o JOIN days AS d ON d.city = o.city AND d.split = o.split AND i = origin + horizon
