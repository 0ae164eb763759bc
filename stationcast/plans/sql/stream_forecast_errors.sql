-- uses: finite_daily_forecasts, latest_daily_rows
WITH observed AS (
    FROM latest_daily_rows UNPIVOT (actual FOR task IN (
        temperature_2m_mean AS temp_mean, temperature_2m_max AS temp_max, temperature_2m_min AS temp_min,
        precipitation_sum AS precipitation, wind_speed_10m_max AS wind))
    WHERE CASE task WHEN 'precipitation' THEN actual BETWEEN 0 AND 500 WHEN 'wind' THEN actual BETWEEN 0 AND 200
                    ELSE actual BETWEEN -50 AND 50 END
)
SELECT model, task, date_trunc('month', time)::DATE AS month_start, count(*) AS n,
       avg(value - actual) AS bias, avg(abs(value - actual)) AS mae
FROM finite_daily_forecasts JOIN observed USING (city, time, task)
GROUP BY ALL
