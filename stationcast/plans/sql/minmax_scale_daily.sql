-- uses: clean_daily_observations
WITH cells AS (
    FROM clean_daily_observations UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (city, country, time))))
), ranges AS (
    SELECT feature, min(x) AS low, max(x) AS high FROM cells WHERE time < DATE '2024-01-01' GROUP BY feature
), scaled AS (
    SELECT city, country, time, feature, (x - low) / if(low = high, 1, high - low) AS x
    FROM cells LEFT JOIN ranges USING (feature)
)
SELECT city, country, latitude, longitude, time, COLUMNS('_(max|min|mean|sum)$'),
       if(time < DATE '2024-01-01', 'train', 'test') AS split
FROM scaled PIVOT (max(x) FOR feature IN (
    'latitude', 'longitude', 'temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean',
    'precipitation_sum', 'rain_sum', 'wind_speed_10m_max', 'shortwave_radiation_sum'))
