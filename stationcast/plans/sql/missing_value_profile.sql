-- uses: raw_cells
SELECT grain, column_name, count(*) - count(cell) AS missing, 100 * missing / count(*) AS missing_percent,
       row_number() OVER (PARTITION BY grain ORDER BY missing DESC, column_name)::INT AS place
FROM raw_cells
GROUP BY grain, column_name
HAVING missing > 0
