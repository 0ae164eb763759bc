-- Every daily reading of every accepted answer.
-- uses: archive_cells
SELECT * REPLACE (time::DATE AS time)
FROM (FROM archive_cells WHERE data_type = 'daily') PIVOT (max(x) FOR name IN (
    'temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean', 'precipitation_sum', 'rain_sum',
    'wind_speed_10m_max', 'shortwave_radiation_sum'))
