-- uses: score_linear_models
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY task ORDER BY probability)
              + (count(*) OVER (PARTITION BY task, probability) - 1) / 2 AS mid_rank
    FROM score_linear_models WHERE probability IS NOT NULL
)
SELECT task, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse,
       if(min(actual) = max(actual), 0, 1 - avg(error ^ 2) / var_pop(actual)) AS r2,
       100 * avg(abs(error / actual)) FILTER (abs(actual) > 1e-9) AS mape
FROM score_linear_models WHERE probability IS NULL GROUP BY task
UNION ALL BY NAME
SELECT task, count(*) AS n, avg((actual = predicted)::INT) AS accuracy,
       coalesce(avg(actual) FILTER (predicted = 1), 0) AS precision_score,
       coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall,
       coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1,
       (sum(actual * mid_rank) - sum(actual) * (sum(actual) + 1) / 2) / nullif(sum(actual) * sum(1 - actual), 0) AS auc
FROM ranked GROUP BY task
