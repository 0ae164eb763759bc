WITH asked AS (
    SELECT DISTINCT request_id,
           CASE WHEN target_time IS NULL THEN received_at::DATE + 1
                WHEN regexp_full_match(target_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     AND try_cast(target_time AS DATE) BETWEEN DATE '0001-01-01' AND DATE '9999-12-25'
                THEN try_cast(target_time AS DATE) END::TIMESTAMP AS first_day
    FROM forecast_requests
), steps AS (
    SELECT *, 'daily' AS kind, unnest(range(7))::INT AS step FROM asked WHERE first_day IS NOT NULL
    UNION ALL
    SELECT *, 'hourly', unnest(range(24))::INT FROM asked WHERE first_day IS NOT NULL
    UNION ALL
    SELECT *, 'rejected', 0 FROM asked WHERE first_day IS NULL
)
SELECT request_id, kind, step, first_day + to_hours(if(kind = 'daily', 24 * step, step)) AS time FROM steps
