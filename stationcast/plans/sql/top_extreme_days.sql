-- uses: latest_daily_rows, measure_bounds
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY direction * reading, time, city)::INT AS place,
       city, country, time, reading
FROM (FROM latest_daily_rows UNPIVOT (reading FOR measure IN (COLUMNS('_(max|min|sum)$'))))
JOIN (VALUES ('hottest', 'temperature_2m_max', -1), ('coldest', 'temperature_2m_min', 1),
             ('wettest', 'precipitation_sum', -1), ('windiest', 'wind_speed_10m_max', -1)
     ) AS rankings(ranking, measure, direction) USING (measure)
JOIN measure_bounds USING (measure)
WHERE reading BETWEEN low AND high
QUALIFY place <= 10
