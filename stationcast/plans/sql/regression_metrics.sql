-- uses: value_pairs
SELECT model, task, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse,
       if(min(actual) = max(actual), 0, 1 - avg(error ^ 2) / var_pop(actual)) AS r2,
       100 * avg(abs(error / actual)) FILTER (abs(actual) > 1e-9) AS mape
FROM value_pairs
GROUP BY model, task
