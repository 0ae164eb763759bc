-- uses: build_daily_features
SELECT city, time, split, c.* EXCLUDE (city, time, country), city_id, country_id,
       if(city_id < 0, NULL, city) AS city_decoded, if(country_id < 0, NULL, c.country) AS country_decoded
FROM clean_daily_observations AS c JOIN build_daily_features USING (city, time)
