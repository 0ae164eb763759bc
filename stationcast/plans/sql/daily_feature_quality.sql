-- uses: daily_feature_cells
SELECT split, feature AS column_name, count(*) AS row_count, count(*) - count(x) AS missing,
       count(*) FILTER (isinf(x)) AS infinite, count(DISTINCT x) = 1 AS is_constant
FROM daily_feature_cells
GROUP BY split, feature
