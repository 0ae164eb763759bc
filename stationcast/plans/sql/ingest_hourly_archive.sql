-- uses: archive_cells
SELECT * EXCLUDE (fetched_at, payload_id, position)
         REPLACE (if(${CODE} % 1 = 0, try_cast(${CODE} AS INT), NULL) AS ${CODE})
FROM (FROM archive_cells WHERE data_type = 'hourly') PIVOT (max(x) FOR name IN (
    'temperature_2m', 'apparent_temperature', 'relative_humidity_2m', 'pressure_msl', 'precipitation', 'rain',
    'snowfall',
    'cloud_cover', 'wind_speed_10m', 'wind_direction_10m', 'wind_gusts_10m', 'shortwave_radiation', '${CODE}'))
QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1
