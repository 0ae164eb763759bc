-- uses: build_hourly_features
SELECT city, time, split, min(time) OVER inputs AS first_input_time, max(time) OVER inputs AS last_input_time,
       list(targets) OVER inputs AS history, targets
FROM (SELECT *, [temperature_2m, precipitation, wind_speed_10m, apparent_temperature, relative_humidity_2m] AS targets
      FROM build_hourly_features)
WINDOW inputs AS (PARTITION BY city, split ORDER BY time ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER inputs = 24
