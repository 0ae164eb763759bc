-- The latest daily rows, with NaN and infinities as null.
-- uses: latest_daily_rows
SELECT city, country, latitude, longitude, time,
       CASE WHEN isfinite(COLUMNS('_(max|min|mean|sum)$')) THEN COLUMNS('_(max|min|mean|sum)$') END
FROM latest_daily_rows
