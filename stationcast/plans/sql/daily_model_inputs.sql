-- uses: build_daily_features
SELECT city, time, split, coalesce(COLUMNS(* EXCLUDE (
    city, time, split, country, season, is_rainy, is_snowy, ${SEVERE_FLAG}, temperature_2m_mean, temperature_2m_max,
    temperature_2m_min, temperature_range, feels_like_temperature, precipitation_sum, wind_speed_10m_max,
    rain_sum, snow_sum, is_heavy_rain, precipitation_level)), 0)
FROM build_daily_features
