-- uses: daily_feature_cells
WITH labels(task, feature) AS (
    VALUES ('rain', 'is_rainy'), ('snow', 'is_snowy'), ('severe', '${SEVERE_FLAG}'),
           ('temp_mean', 'temperature_2m_mean'), ('temp_max', 'temperature_2m_max'), ('temp_min', 'temperature_2m_min'),
           ('temp_range', 'temperature_range'), ('temp_feels', 'feels_like_temperature'),
           ('precipitation', 'precipitation_sum'), ('wind', 'wind_speed_10m_max')
), inputs AS (
    SELECT city, time, feature, coalesce(x, 0) AS x FROM daily_feature_cells WHERE split = 'test'
    UNION ALL
    SELECT city, time, 'intercept', 1 FROM build_daily_features WHERE split = 'test'
), scores AS (
    SELECT city, time, task, fsum(coefficient * x) AS s, task IN ('rain', 'snow', 'severe') AS is_event
    FROM inputs JOIN linear_coefficients USING (feature) GROUP BY city, time, task
)
SELECT city, time, task, country, x AS actual, if(is_event, (s > 0)::DOUBLE, s) AS predicted,
       if(is_event, 1 / (1 + exp(-s)), NULL) AS probability, if(is_event, NULL, x - s) AS error
FROM scores JOIN labels USING (task) JOIN daily_feature_cells USING (city, time, feature)
