-- uses: finite_daily_rows
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY time) AS i FROM finite_daily_rows
), anchored AS (
    SELECT city, time, measure, i, x,
           lag(x IGNORE NULLS) OVER series AS a, lag(CASE WHEN x IS NOT NULL THEN i END IGNORE NULLS) OVER series AS ia,
           lead(x IGNORE NULLS) OVER series AS b,
           lead(CASE WHEN x IS NOT NULL THEN i END IGNORE NULLS) OVER series AS ib
    FROM numbered UNPIVOT INCLUDE NULLS (
        x FOR measure IN (temperature_2m_max, temperature_2m_min, temperature_2m_mean, shortwave_radiation_sum))
    WINDOW series AS (PARTITION BY city, measure ORDER BY time)
), interpolated AS (
    FROM (SELECT city, time, measure, coalesce(x, round(a + (b - a) * (i - ia) / (ib - ia), 9), a, b) AS x
          FROM anchored)
    PIVOT (max(x) FOR measure IN (
        'temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean', 'shortwave_radiation_sum'))
)
SELECT city, country, latitude, longitude, time, f.temperature_2m_max, f.temperature_2m_min, f.temperature_2m_mean,
       coalesce(precipitation_sum, 0) AS precipitation_sum, coalesce(rain_sum, 0) AS rain_sum,
       coalesce(wind_speed_10m_max, lag(wind_speed_10m_max IGNORE NULLS) OVER series,
                lead(wind_speed_10m_max IGNORE NULLS) OVER series) AS wind_speed_10m_max,
       f.shortwave_radiation_sum
FROM finite_daily_rows JOIN interpolated AS f USING (city, time)
WINDOW series AS (PARTITION BY city ORDER BY time)
