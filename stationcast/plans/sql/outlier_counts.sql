-- uses: raw_cells, measure_bounds
SELECT grain, measure, count(*) FILTER (x < low) AS below, count(*) FILTER (x > high) AS above,
       below + above AS outliers
FROM (SELECT grain, column_name AS measure, try_cast(cell AS DOUBLE) AS x FROM raw_cells)
JOIN measure_bounds USING (measure)
GROUP BY grain, measure
HAVING outliers > 0
