-- uses: blend_daily_forecasts
WITH pairs AS (
    SELECT task, is_event, actual, model, x, (x >= 0.5)::INT AS called,
           rank() OVER (PARTITION BY task, model ORDER BY x)
           + (count(*) OVER (PARTITION BY task, model, x) - 1) / 2 AS mid_rank
    FROM (FROM blend_daily_forecasts JOIN daily_outcomes USING (city, time, task))
    UNPIVOT (x FOR model IN (linear_value, deep_value, blended))
), measured AS (
    SELECT task, is_event, model, count(*) AS n, avg(abs(actual - x)) AS mae, sqrt(avg((actual - x) ^ 2)) AS rmse,
           if(min(actual) = max(actual), 0, 1 - avg((actual - x) ^ 2) / var_pop(actual)) AS r2,
           avg((actual = called)::INT) AS accuracy,
           coalesce(2 * sum(actual * called) / nullif(sum(actual + called), 0), 0) AS f1,
           (sum(actual * mid_rank) - sum(actual) * (sum(actual) + 1) / 2)
           / nullif(sum(actual) * sum(1 - actual), 0) AS auc
    FROM pairs GROUP BY task, is_event, model
)
SELECT task, metric, n, max(score) FILTER (model = 'linear_value') AS linear_score,
       max(score) FILTER (model = 'deep_value') AS deep_score, max(score) FILTER (model = 'blended') AS ensemble_score,
       if(metric IN ('mae', 'rmse'), least(linear_score, deep_score) - ensemble_score,
          ensemble_score - greatest(linear_score, deep_score)) AS gain
FROM measured UNPIVOT INCLUDE NULLS (score FOR metric IN (mae, rmse, r2, accuracy, f1, auc))
WHERE is_event = (metric IN ('accuracy', 'f1', 'auc'))
GROUP BY task, metric, n
