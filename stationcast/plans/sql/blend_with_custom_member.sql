-- uses: finite_daily_forecasts, daily_outcomes
SELECT f.city, f.time, f.task, actual AS custom_value, (count(*) + (actual IS NOT NULL)::INT)::INT AS members,
       (sum(value) + coalesce(actual, 0)) / members AS blended
FROM finite_daily_forecasts AS f
LEFT JOIN daily_outcomes AS o ON o.city = f.city AND o.task = f.task AND o.time = f.time - 1
WHERE model IN ('linear', 'deep') AND f.task IN ('temp_mean', 'temp_max', 'temp_min', 'precipitation', 'wind')
GROUP BY f.city, f.time, f.task, actual
