-- uses: daily_derived_features
SELECT city, ['winter', 'spring', 'summer', 'autumn'][month(time) % 12 // 3 + 1] AS season, count(*) AS day_count,
       sum(${SEVERE_FLAG})::BIGINT AS severe_days, avg(feels_like_temperature) AS mean_feels_like
FROM daily_derived_features
GROUP BY ALL
