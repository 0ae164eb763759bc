-- uses: finite_daily_rows
SELECT * FROM finite_daily_rows WHERE COLUMNS(*) IS NOT NULL
