-- uses: clean_hourly_observations
SELECT *, if(time < DATE '2024-01-01', 'train', 'test') AS split FROM clean_hourly_observations
