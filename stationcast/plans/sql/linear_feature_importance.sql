-- uses: daily_feature_cells
WITH deviations AS (
    SELECT feature, if(min(x) = max(x), 0, stddev_pop(x)) AS std
    FROM daily_feature_cells WHERE split = 'train' GROUP BY feature
), shares AS (
    SELECT task, feature, coefficient, std,
           coalesce(abs(coefficient) * std / nullif(sum(abs(coefficient) * std) OVER (PARTITION BY task), 0), 0
           ) AS importance
    FROM linear_coefficients LEFT JOIN deviations USING (feature)
    WHERE feature <> 'intercept'
)
SELECT *, row_number() OVER (PARTITION BY task ORDER BY round(importance, 9) DESC, feature)::INT AS place FROM shares
