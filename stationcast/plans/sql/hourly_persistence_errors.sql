-- uses: clean_hourly_observations
WITH cells AS (
    UNPIVOT (
        SELECT city, time, temperature_2m, precipitation, wind_speed_10m, apparent_temperature, relative_humidity_2m
        FROM clean_hourly_observations WHERE time >= DATE '2024-01-01'
    ) ON COLUMNS(* EXCLUDE (city, time)) INTO NAME measure VALUE value
), unchanged AS (
    SELECT city, measure, horizon::INT AS horizon, time + to_hours(horizon) AS time, value AS expected
    FROM cells, range(1, 49) AS horizons(horizon)
)
SELECT measure, horizon, count(*) AS n, avg(abs(value - expected)) AS persistence_mae
FROM unchanged JOIN cells USING (city, measure, time)
GROUP BY measure, horizon
