-- uses: clean_daily_observations
WITH samples AS (
    SELECT city, time, if(time < DATE '2024-01-01', 'train', 'test') AS split, temperature_2m_mean AS target,
           list(temperature_2m_mean) OVER week AS inputs, avg(temperature_2m_mean) OVER week AS window_mean
    FROM clean_daily_observations
    WINDOW week AS (PARTITION BY city, split ORDER BY time ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT city, time, split, window_mean, [x - window_mean FOR x IN inputs] AS centred_inputs,
       target - window_mean AS centred_target
FROM samples
WHERE len(inputs) = 7
