-- uses: category_dictionaries
SELECT city, time, country, ${CODE}, coalesce(a.category_id, -1) AS city_id,
       coalesce(b.category_id, -1) AS country_id, coalesce(c.category_id, -1) AS ${CODE}_id
FROM clean_hourly_observations
LEFT JOIN category_dictionaries AS a ON a.column_name = 'city' AND a.category = city
LEFT JOIN category_dictionaries AS b ON b.column_name = 'country' AND b.category = country
LEFT JOIN category_dictionaries AS c ON c.column_name = '${CODE}' AND c.category = ${CODE}::VARCHAR
