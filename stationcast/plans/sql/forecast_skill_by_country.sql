-- uses: value_pairs
SELECT p.country, date_trunc('month', p.time)::DATE AS month_start, model, p.task, count(*) AS n,
       avg(abs(error)) AS mae,
       avg(abs(yesterday.actual - p.actual)) AS baseline_mae,
       CASE WHEN baseline_mae >= 1e-9 THEN 1 - mae / baseline_mae END AS skill
FROM value_pairs AS p
JOIN daily_outcomes AS yesterday ON yesterday.city = p.city AND yesterday.task = p.task AND yesterday.time = p.time - 1
GROUP BY p.country, month_start, model, p.task
