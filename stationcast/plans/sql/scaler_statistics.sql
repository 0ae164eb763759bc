-- uses: clean_hourly_observations
SELECT feature, count(*) AS row_count, favg(x) AS mean, stddev_pop(x) AS std, min(x) AS minimum, max(x) AS maximum,
       if(minimum = maximum, 1, std) AS standard_divisor, if(minimum = maximum, 1, maximum - minimum) AS minmax_divisor
FROM clean_hourly_observations UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (city, country, time, ${CODE}))))
WHERE time < DATE '2024-01-01'
GROUP BY feature
