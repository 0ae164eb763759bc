WITH stored AS (
    SELECT 'hourly' AS grain, city, time FROM hourly_observations
    UNION ALL
    SELECT 'daily', city, time::TIMESTAMP FROM daily_observations
)
SELECT grain, city, count(*) AS stored_rows, count(DISTINCT time) AS distinct_times,
       min(time) AS first_time, max(time) AS last_time, max(nullif(gap, 0)) // 1000000 AS longest_gap_seconds
FROM (SELECT *, epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY grain, city ORDER BY time)) AS gap FROM stored)
GROUP BY grain, city
