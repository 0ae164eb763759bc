-- The latest hourly rows, with NaN and infinities as null.
-- uses: latest_hourly_rows
SELECT city, country, latitude, longitude, time,
       CASE WHEN isfinite(COLUMNS('temperature|humidity|pressure|precipitation|rain|snow|cloud|wind|radiation'))
            THEN COLUMNS('temperature|humidity|pressure|precipitation|rain|snow|cloud|wind|radiation') END,
       ${CODE}
FROM latest_hourly_rows
