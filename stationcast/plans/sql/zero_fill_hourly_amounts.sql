-- uses: finite_hourly_rows
SELECT city, time, coalesce(COLUMNS('precipitation|rain|snowfall'), 0) FROM finite_hourly_rows
