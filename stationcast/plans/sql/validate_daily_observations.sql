-- uses: measure_bounds
WITH cells AS (
    FROM (SELECT DISTINCT * FROM daily_observations)
    UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS('_(max|min|mean|sum)$')))
)
SELECT city, time, fetched_at,
       coalesce(list(measure ORDER BY measure) FILTER (
           regexp_matches(measure, '^(temperature|precipitation)') AND (x IS NULL OR NOT isfinite(x))), []
       ) AS missing_required,
       coalesce(list(measure ORDER BY measure) FILTER (isfinite(x) AND (x < low OR x > high)), []) AS out_of_range
FROM cells JOIN measure_bounds USING (measure)
GROUP BY city, time, fetched_at
HAVING len(missing_required) + len(out_of_range) > 0
