-- uses: value_pairs
WITH ranges AS (
    SELECT model, task, min(-error) - if(min(error) = max(error), 0.5, 0) AS low,
           coalesce(nullif(max(error) - min(error), 0), 1) / 50 AS width
    FROM value_pairs GROUP BY model, task
), bins AS (
    SELECT model, task, bin, low + bin * width AS lower_edge, low + (bin + 1) * width AS upper_edge
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
)
SELECT b.*, count(*) FILTER (-error > lower_edge - 1e-9 AND (bin = 49 OR -error <= upper_edge - 1e-9)) AS row_count
FROM bins AS b JOIN value_pairs USING (model, task)
GROUP BY ALL
