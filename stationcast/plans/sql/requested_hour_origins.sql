-- uses: expand_request_calendar, resolve_request_stations, clean_hourly_observations
WITH steps AS (
    SELECT request_id, step, city, time, least(received_at, time - to_hours(step)) AS known_until
    FROM expand_request_calendar
    JOIN resolve_request_stations USING (request_id)
    JOIN (SELECT DISTINCT request_id, received_at FROM forecast_requests) USING (request_id)
    WHERE kind = 'hourly' AND city IS NOT NULL
), full_hours AS (
    SELECT city, time AS origin_time FROM clean_hourly_observations WHERE time = date_trunc('hour', time)
)
SELECT request_id, step, steps.city, time, origin_time, date_diff('hour', origin_time, time)::INT AS horizon
FROM steps ASOF LEFT JOIN full_hours ON steps.city = full_hours.city AND known_until > origin_time
