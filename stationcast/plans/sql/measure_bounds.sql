-- The physical range of each measure.
SELECT unnest(measures) AS measure, low, high
FROM (VALUES
    (['temperature_2m', 'temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean'], -50, 50),
    (['apparent_temperature'], -60, 60),
    (['precipitation', 'precipitation_sum', 'rain', 'rain_sum'], 0, 500),
    (['snowfall', 'wind_speed_10m', 'wind_speed_10m_max'], 0, 200),
    (['relative_humidity_2m', 'cloud_cover'], 0, 100),
    (['pressure_msl'], 900, 1100),
    (['shortwave_radiation', 'shortwave_radiation_sum'], 0, NULL)
) AS bounds(measures, low, high)
