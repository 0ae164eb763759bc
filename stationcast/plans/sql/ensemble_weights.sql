-- uses: regression_metrics, event_metrics
WITH methods AS (
    SELECT unnest(methods) AS method, tasks
    FROM (VALUES (['r2', 'mae', 'rmse', 'equal'],
                  ['temp_mean', 'temp_max', 'temp_min', 'temp_range', 'temp_feels', 'precipitation', 'wind']),
                 (['f1', 'equal'], ['rain', 'snow', 'severe'])) AS kinds(methods, tasks)
), wanted AS (
    SELECT *, unnest(['linear', 'deep']) AS model FROM (SELECT method, unnest(tasks) AS task FROM methods)
), scores AS (
    SELECT method, task, model, score FROM regression_metrics UNPIVOT (score FOR method IN (r2, mae, rmse))
    UNION ALL
    SELECT 'f1', event, model, f1 FROM event_metrics
), merits AS (
    SELECT *, if(method IN ('r2', 'f1'), greatest(score, 0), 1 / (score + 1e-6)) AS merit
    FROM wanted LEFT JOIN scores USING (method, task, model)
)
SELECT method, task, model, score,
       if(count(score) OVER pair < 2 OR sum(merit) OVER pair = 0, 0.5, merit / sum(merit) OVER pair) AS weight
FROM merits
WINDOW pair AS (PARTITION BY method, task)
