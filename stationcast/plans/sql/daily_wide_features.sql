-- uses: daily_window_samples
WITH series AS (
    SELECT *, [r[5] FOR r IN numerical] AS t, [r[8] FOR r IN numerical] AS p, numerical[7] AS latest
    FROM daily_window_samples
)
SELECT city, time, split, t[7] AS temp_lag1, t[6] AS temp_lag2, p[7] AS precip_lag1, p[6] AS precip_lag2,
       latest[11] AS wind_lag1, latest[1] AS latitude, latest[2] AS longitude,
       list_avg(t) AS temp_mean7, list_stddev_samp(t) AS temp_std7, list_avg(t[5:]) AS temp_mean3,
       list_sum(p) AS precip_sum7, list_sum(p[5:]) AS precip_sum3, t[7] - t[6] AS temp_delta1,
       t[7] - t[1] AS temp_delta7,
       latest[17] * p[7] AS month_precip, latest[1] * t[7] AS latitude_temp,
       if(season[7] = 0, latest[11], 0) AS winter_wind, if(season[7] = 1, latest[11], 0) AS spring_wind,
       if(season[7] = 2, latest[11], 0) AS summer_wind, if(season[7] = 3, latest[11], 0) AS autumn_wind,
       flags[7][3] * p[7] AS rainy_precip, latest[17]::INT AS month
FROM series
