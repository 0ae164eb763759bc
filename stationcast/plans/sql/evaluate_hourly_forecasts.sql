-- uses: hourly_pairs
SELECT coalesce(measure, 'overall') AS measure, n, mse, mae, sqrt(mse) AS rmse, if(measure IS NULL, NULL, r2) AS r2
FROM (
    SELECT measure, count(*) AS n, avg((actual - predicted) ^ 2) AS mse, avg(abs(actual - predicted)) AS mae,
           if(min(actual) = max(actual), 0, 1 - mse / var_pop(actual)) AS r2
    FROM hourly_pairs GROUP BY ROLLUP (measure))
