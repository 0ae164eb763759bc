-- uses: value_pairs
SELECT model, task, count(*) AS n, avg(actual) AS actual_mean, stddev_pop(actual) AS actual_std,
       avg(predicted) AS predicted_mean, stddev_pop(predicted) AS predicted_std,
       avg(error) AS error_mean, stddev_pop(error) AS error_std, min(error) AS error_min, max(error) AS error_max
FROM value_pairs
GROUP BY model, task
