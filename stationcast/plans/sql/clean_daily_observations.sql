-- uses: fill_daily_gaps
SELECT city, country, latitude, longitude, time,
       least(greatest(COLUMNS('^temperature'), -50), 50),
       least(greatest(COLUMNS('^(precipitation|rain)'), 0), 500),
       least(greatest(COLUMNS('^wind'), 0), 200),
       greatest(COLUMNS('^shortwave'), 0)
FROM fill_daily_gaps
WHERE COLUMNS(*) IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
