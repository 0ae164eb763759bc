-- uses: clean_daily_observations
SELECT city, time,
       temperature_2m_max - temperature_2m_min AS temperature_range,
       (temperature_2m_min < 0)::INT AS is_freezing,
       (temperature_2m_max > 30)::INT AS is_hot_day,
       (precipitation_sum > 0)::INT AS is_rainy,
       (precipitation_sum > 10)::INT AS is_heavy_rain,
       len([e FOR e IN [0.1, 2.5, 10, 25] IF precipitation_sum > e])::INT AS precipitation_level,
       greatest(precipitation_sum - rain_sum, 0) AS snow_sum,
       (snow_sum > 0)::INT AS is_snowy,
       len([e FOR e IN [6, 12, 20, 30, 40] IF wind_speed_10m_max > e])::INT AS wind_level,
       (wind_speed_10m_max > 20)::INT AS is_windy,
       len([e FOR e IN [5, 15] IF shortwave_radiation_sum > e])::INT AS radiation_level,
       (shortwave_radiation_sum > 15)::INT AS is_sunny,
       is_rainy & (is_windy | is_freezing) AS ${SEVERE_FLAG},
       temperature_2m_mean - 0.5 * sqrt(wind_speed_10m_max) AS feels_like_temperature,
       (abs(latitude) > 55)::INT AS is_high_latitude
FROM clean_daily_observations
