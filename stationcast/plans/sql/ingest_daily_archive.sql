-- uses: archived_daily_readings
SELECT * EXCLUDE (fetched_at, payload_id, position) FROM archived_daily_readings
QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1
