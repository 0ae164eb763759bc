-- uses: finite_daily_forecasts, postprocess_hourly_forecasts
WITH arguments AS (
    SELECT 'daily' AS grain, city, time::TIMESTAMP AS time, task[:4] AS event, value / 10 AS u
    FROM finite_daily_forecasts WHERE model = 'deep' AND task IN ('rain_sum', 'snow_sum')
    UNION ALL
    SELECT 'hourly', city, time, 'rain', pred_precipitation / 10 FROM postprocess_hourly_forecasts
    UNION ALL
    SELECT 'hourly', city, time, 'windy', (pred_wind_speed_10m - 5) / 15 FROM postprocess_hourly_forecasts
)
SELECT grain, city, time, event, 1 / (1 + exp(-u)) AS probability FROM arguments WHERE u IS NOT NULL
