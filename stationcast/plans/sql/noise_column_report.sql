-- uses: raw_cells
SELECT grain, column_name, count(cell) AS filled,
       CASE WHEN kind = 'VARCHAR' THEN
           coalesce(sum(length(regexp_replace(cell, '[\x00-\x7f]', '', 'g'))) / nullif(sum(length(cell)), 0), 0)
       END AS non_ascii_share,
       CASE WHEN non_ascii_share > 0.3 THEN 'garbled'
            WHEN count(DISTINCT if(kind = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) = 1 THEN 'constant'
            WHEN filled = 0 THEN 'empty' END AS reason
FROM raw_cells
GROUP BY grain, column_name, kind
