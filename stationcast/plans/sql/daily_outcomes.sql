-- What happened on each cleaned day, per forecast task.
-- uses: daily_derived_features
SELECT city, time, country, task, actual, task IN ('rain', 'snow', 'severe') AS is_event
FROM (FROM clean_daily_observations JOIN daily_derived_features USING (city, time))
UNPIVOT (actual FOR task IN (
    temperature_2m_mean AS temp_mean, temperature_2m_max AS temp_max, temperature_2m_min AS temp_min,
    temperature_range AS temp_range, feels_like_temperature AS temp_feels, precipitation_sum AS precipitation,
    wind_speed_10m_max AS wind, rain_sum, snow_sum, is_rainy AS rain, is_snowy AS snow, ${SEVERE_FLAG} AS severe))
