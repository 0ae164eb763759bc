SELECT city, time, year(time)::INT AS year, month(time)::INT AS month, day(time)::INT AS day, hour(time)::INT AS hour,
       dayofyear(time)::INT AS day_of_year, (isodow(time) - 1)::INT AS day_of_week, quarter(time)::INT AS quarter,
       week(time)::INT AS week_of_year, (isodow(time) > 5)::INT AS is_weekend,
       CASE WHEN hour BETWEEN 5 AND 7 THEN 'morning' WHEN hour BETWEEN 8 AND 11 THEN 'forenoon'
            WHEN hour BETWEEN 12 AND 16 THEN 'afternoon' WHEN hour BETWEEN 17 AND 19 THEN 'evening'
            ELSE 'night' END AS day_period,
       ['winter', 'spring', 'summer', 'autumn'][month % 12 // 3 + 1] AS season,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       sin(2 * pi() * day_of_year / 365) AS day_of_year_sin, cos(2 * pi() * day_of_year / 365) AS day_of_year_cos,
       sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos
FROM (SELECT DISTINCT city, time FROM hourly_observations)
