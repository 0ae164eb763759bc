-- uses: latest_hourly_rows
SELECT city, day AS time, count(*) AS readings,
       max(temperature_2m) FILTER (temperature_2m BETWEEN -50 AND 50) AS temperature_2m_max,
       min(temperature_2m) FILTER (temperature_2m BETWEEN -50 AND 50) AS temperature_2m_min,
       avg(temperature_2m) FILTER (temperature_2m BETWEEN -50 AND 50) AS temperature_2m_mean,
       sum(precipitation) FILTER (precipitation BETWEEN 0 AND 500 AND is_full_hour) AS precipitation_sum,
       max(wind_speed_10m) FILTER (wind_speed_10m BETWEEN 0 AND 200) AS wind_speed_10m_max
FROM (SELECT *, time::DATE AS day, time = date_trunc('hour', time) AS is_full_hour FROM latest_hourly_rows)
GROUP BY city, day
