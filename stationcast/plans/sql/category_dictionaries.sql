-- uses: clean_hourly_observations
SELECT column_name, category,
       (row_number() OVER (
           PARTITION BY column_name
           ORDER BY if(column_name = '${CODE}', try_cast(category AS INT), 0), category) - 1)::INT AS category_id,
       count(*) AS row_count, count(*) OVER (PARTITION BY column_name) AS classes
FROM (SELECT city, country, ${CODE}::VARCHAR AS ${CODE}
      FROM clean_hourly_observations WHERE time < DATE '2024-01-01')
UNPIVOT (category FOR column_name IN (city, country, ${CODE}))
GROUP BY column_name, category
