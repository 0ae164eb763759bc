-- uses: clean_hourly_observations, clean_daily_observations
SELECT d.city, d.time,
       max(temperature_2m) - any_value(temperature_2m_max) AS temp_max_diff,
       min(temperature_2m) - any_value(temperature_2m_min) AS temp_min_diff,
       avg(temperature_2m) - any_value(temperature_2m_mean) AS temp_mean_diff,
       sum(precipitation) - any_value(precipitation_sum) AS precipitation_diff,
       sum(rain) - any_value(rain_sum) AS rain_diff,
       max(wind_speed_10m) - any_value(wind_speed_10m_max) AS wind_max_diff
FROM clean_hourly_observations AS h JOIN clean_daily_observations AS d ON h.city = d.city AND h.time::DATE = d.time
WHERE h.time = date_trunc('hour', h.time)
GROUP BY d.city, d.time
HAVING count(*) = 24
