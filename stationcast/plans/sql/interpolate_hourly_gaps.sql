-- uses: finite_hourly_rows
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY time) AS i FROM finite_hourly_rows
), anchored AS (
    SELECT city, time, measure, i, x,
           lag(x IGNORE NULLS) OVER series AS a, lag(CASE WHEN x IS NOT NULL THEN i END IGNORE NULLS) OVER series AS ia,
           lead(x IGNORE NULLS) OVER series AS b,
           lead(CASE WHEN x IS NOT NULL THEN i END IGNORE NULLS) OVER series AS ib
    FROM numbered UNPIVOT INCLUDE NULLS (
        x FOR measure IN (temperature_2m, apparent_temperature, cloud_cover, shortwave_radiation))
    WINDOW series AS (PARTITION BY city, measure ORDER BY time)
)
FROM (SELECT city, time, measure, coalesce(x, round(a + (b - a) * (i - ia) / (ib - ia), 9), a, b) AS x FROM anchored)
PIVOT (max(x) FOR measure IN ('temperature_2m', 'apparent_temperature', 'cloud_cover', 'shortwave_radiation'))
