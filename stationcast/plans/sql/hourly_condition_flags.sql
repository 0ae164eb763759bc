-- uses: clean_hourly_observations
SELECT city, time,
       (temperature_2m < 0)::INT AS is_freezing,
       (temperature_2m > 35)::INT AS is_hot,
       len([e FOR e IN [-10, 0, 10, 20, 30, 35] IF temperature_2m > e])::INT AS temperature_level,
       (precipitation > 0)::INT AS is_rainy,
       len([e FOR e IN [0.01, 2.5, 7.6, 25] IF precipitation > e])::INT AS precipitation_intensity,
       (precipitation - rain > 0)::INT AS is_snowy,
       (snowfall > 0)::INT AS is_snow,
       len([e FOR e IN [6, 12, 20, 30, 40] IF wind_speed_10m > e])::INT AS wind_level,
       (wind_speed_10m > 20)::INT AS is_windy,
       (wind_speed_10m > 30)::INT AS is_strong_wind,
       len([e FOR e IN [30, 50, 70, 90] IF relative_humidity_2m > e])::INT AS humidity_level,
       (relative_humidity_2m < 30)::INT AS is_dry,
       (relative_humidity_2m > 80)::INT AS is_humid,
       len([e FOR e IN [1000, 1010, 1020, 1030] IF pressure_msl > e])::INT AS pressure_level,
       len([e FOR e IN [10, 30, 60, 90] IF cloud_cover > e])::INT AS cloud_level,
       (cloud_cover < 10)::INT AS is_clear,
       (cloud_cover > 90)::INT AS is_overcast,
       is_rainy + is_snowy + is_windy + is_freezing + is_overcast AS ${SEVERITY_INDEX},
       (${SEVERITY_INDEX} >= 3)::INT AS ${SEVERE_FLAG},
       (abs(latitude) > 55)::INT AS is_high_latitude,
       (latitude BETWEEN 35 AND 45 AND longitude BETWEEN -10 AND 35)::INT AS is_mediterranean
FROM clean_hourly_observations
