-- uses: latest_hourly_rows
SELECT city, measure, count(*) AS row_count, count(*) FILTER (x IS NULL OR isnan(x)) AS missing,
       count(*) FILTER (isinf(x)) AS infinite, count(DISTINCT x + 0) FILTER (NOT isnan(x)) = 1 AS is_constant
FROM latest_hourly_rows UNPIVOT INCLUDE NULLS (
    x FOR measure IN (COLUMNS('temperature|humidity|pressure|precipitation|rain|snow|cloud|wind|radiation|code')))
GROUP BY city, measure
