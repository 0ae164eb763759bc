-- uses: finite_daily_rows
SELECT city, country, latitude, longitude, time,
       CASE WHEN COLUMNS('^temp') IS NOT NULL THEN least(greatest(COLUMNS('^temp'), -50), 50) END,
       CASE WHEN COLUMNS('^(precip|rain)') IS NOT NULL THEN least(greatest(COLUMNS('^(precip|rain)'), 0), 500) END,
       CASE WHEN COLUMNS('^wind') IS NOT NULL THEN least(greatest(COLUMNS('^wind'), 0), 200) END,
       CASE WHEN COLUMNS('^shortwave') < 0 THEN 0 ELSE COLUMNS('^shortwave') END
FROM finite_daily_rows
