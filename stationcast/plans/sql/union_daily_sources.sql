-- uses: archived_daily_readings
SELECT 'stored' AS source, * FROM daily_observations
UNION ALL BY NAME
SELECT 'archive' AS source, * EXCLUDE (position) FROM archived_daily_readings
