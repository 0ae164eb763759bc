-- uses: ensemble_weights
WITH members AS (
    SELECT city, time, model, task, value FROM finite_daily_forecasts WHERE task NOT IN ('rain', 'snow', 'severe')
    UNION ALL
    SELECT city, time, model, event, probability FROM member_event_probabilities
)
SELECT city, time, task, max(value) FILTER (model = 'linear') AS linear_value,
       max(value) FILTER (model = 'deep') AS deep_value, round(sum(weight * value), 9) AS blended,
       CASE WHEN method = 'f1' THEN (blended >= 0.5)::INT END AS predicted
FROM members JOIN ensemble_weights USING (task, model)
WHERE method IN ('r2', 'f1')
GROUP BY city, time, task, method
HAVING count(*) = 2
