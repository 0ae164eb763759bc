-- uses: hourly_pairs
WITH clipped AS (
    SELECT measure, quantile_cont(abs(predicted - actual), 0.99) OVER (PARTITION BY measure) AS clip_limit,
           least(greatest(predicted - actual, -clip_limit), clip_limit) AS residual
    FROM hourly_pairs
), ranges AS (
    SELECT measure, clip_limit, min(residual) - if(min(residual) = max(residual), 0.5, 0) AS low,
           coalesce(nullif(max(residual) - min(residual), 0), 1) / 60 AS width
    FROM clipped GROUP BY measure, clip_limit
), bins AS (
    SELECT measure, bin, clip_limit, low + bin * width AS lower_edge, low + (bin + 1) * width AS upper_edge
    FROM (SELECT *, unnest(range(60))::INT AS bin FROM ranges)
)
SELECT b.*, count(*) FILTER (residual > lower_edge - 1e-9 AND (bin = 59 OR residual <= upper_edge - 1e-9)) AS row_count
FROM bins AS b JOIN clipped USING (measure)
GROUP BY ALL
