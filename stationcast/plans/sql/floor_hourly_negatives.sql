-- uses: finite_hourly_rows
SELECT * REPLACE (
    if(precipitation < 0, 0, precipitation) AS precipitation,
    if(rain < 0, 0, rain) AS rain,
    if(snowfall < 0, 0, snowfall) AS snowfall,
    if(cloud_cover < 0, 0, cloud_cover) AS cloud_cover,
    if(wind_speed_10m < 0, 0, wind_speed_10m) AS wind_speed_10m,
    if(shortwave_radiation < 0, 0, shortwave_radiation) AS shortwave_radiation)
FROM finite_hourly_rows
