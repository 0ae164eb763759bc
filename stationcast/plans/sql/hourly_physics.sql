-- The physical features of the uncleaned and of the cleaned hours.
-- uses: finite_hourly_rows, clean_hourly_observations
WITH hours AS (
    SELECT *, temperature_2m AS t, if(wind_speed_10m < 0.1, 0.1, wind_speed_10m) AS w,
           CASE WHEN relative_humidity_2m < 0 THEN 0 WHEN relative_humidity_2m > 100 THEN 100
                ELSE relative_humidity_2m END AS r
    FROM (SELECT false AS is_cleaned, * FROM finite_hourly_rows UNION ALL SELECT true, * FROM clean_hourly_observations)
)
SELECT is_cleaned, city, time,
       if(t <= 10, 13.12 + 0.6215 * t - 11.37 * w ^ 0.16 + 0.3965 * t * w ^ 0.16, t) AS wind_chill,
       if(t > 27, -8.784695 + 1.61139411 * t + 2.338549 * r - 0.14611605 * t * r - 0.01230809 * t * t
                  - 0.01642483 * r * r + 0.00221173 * t * t * r + 0.00072546 * t * r * r
                  - 0.00000358 * t * t * r * r, t) AS heat_index,
       if(precipitation < rain, 0, precipitation - rain) AS solid_precip,
       if(wind_gusts_10m / w > 10, 10, wind_gusts_10m / w) AS gust_factor,
       -wind_speed_10m * sin(radians(wind_direction_10m)) AS wind_u,
       -wind_speed_10m * cos(radians(wind_direction_10m)) AS wind_v
FROM hours
