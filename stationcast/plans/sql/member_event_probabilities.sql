-- uses: finite_daily_forecasts
WITH chances AS (
    SELECT city, time, model, task AS event, least(greatest(value, 0), 1) AS p
    FROM finite_daily_forecasts WHERE model = 'linear' AND task IN ('rain', 'snow', 'severe')
    UNION ALL
    SELECT city, time, model, task[:4],
           CASE WHEN value <= 0 THEN 0 WHEN value < 0.1 THEN 5 * value ELSE 0.5 + 0.5 * least(value / 10, 1) END
    FROM finite_daily_forecasts WHERE model = 'deep' AND task IN ('rain_sum', 'snow_sum')
    UNION ALL
    SELECT city, time, model, 'severe', sum(share * least(greatest(value / saturation, 0), 1))
    FROM finite_daily_forecasts
    JOIN (VALUES ('temp_range', 0.3, 30), ('wind', 0.4, 20), ('precipitation', 0.3, 10)
         ) AS hazards(task, share, saturation) USING (task)
    WHERE model = 'deep' GROUP BY city, time, model HAVING count(*) = 3
)
SELECT city, time, model, event, round(p, 9) AS probability, (probability >= 0.5)::INT AS predicted FROM chances
