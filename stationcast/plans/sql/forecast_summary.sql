-- uses: finite_daily_forecasts
SELECT model, task, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std_sample,
       stddev_pop(value) AS std_population, min(value) AS minimum, max(value) AS maximum,
       CASE WHEN task IN ('rain', 'snow', 'severe') THEN count(*) FILTER (value >= 0.5) END AS positives,
       positives / n AS positive_rate
FROM finite_daily_forecasts
GROUP BY model, task
