-- uses: latest_daily_rows, archived_daily_readings
SELECT * EXCLUDE (payload_id, position),
       CASE WHEN payload_id IS NULL THEN 'kept'
            WHEN bool_or(payload_id IS NULL) OVER (PARTITION BY city, time) THEN 'replaced'
            ELSE 'inserted' END AS action
FROM (FROM latest_daily_rows UNION ALL BY NAME FROM archived_daily_readings)
QUALIFY row_number() OVER (
    PARTITION BY city, time ORDER BY fetched_at DESC, payload_id DESC NULLS FIRST, position DESC) = 1
