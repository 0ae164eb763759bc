WITH cells AS (
    SELECT city, time, measure, CASE WHEN isfinite(z) THEN z * std + mean END AS x
    FROM (FROM (SELECT DISTINCT * FROM hourly_forecasts) UNPIVOT INCLUDE NULLS (z FOR name IN (COLUMNS('^z_'))))
    JOIN target_scalers ON name = 'z_' || measure
), limited AS (
    SELECT city, time, 'pred_' || measure AS name,
           CASE WHEN x < 0 AND measure NOT LIKE '%temperature%' THEN 0
                WHEN x > 100 AND measure = 'relative_humidity_2m' THEN 100 ELSE x END AS x
    FROM cells
)
SELECT *,
       CASE WHEN pred_precipitation < 0.1 THEN 5 * pred_precipitation WHEN pred_precipitation > 10 THEN 1
            ELSE 0.5 + 0.05 * pred_precipitation END AS prob_rain,
       1 / (1 + exp(pred_temperature_2m / 5)) AS prob_freezing,
       CASE WHEN pred_wind_speed_10m < 5 THEN 0.06 * pred_wind_speed_10m WHEN pred_wind_speed_10m > 20 THEN 1
            ELSE 0.3 + 0.7 * (pred_wind_speed_10m - 5) / 15 END AS prob_windy
FROM limited PIVOT (max(x) FOR name IN (
    'pred_temperature_2m', 'pred_precipitation', 'pred_wind_speed_10m', 'pred_apparent_temperature',
    'pred_relative_humidity_2m'))
