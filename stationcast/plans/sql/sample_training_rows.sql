-- uses: clean_hourly_observations
SELECT * FROM clean_hourly_observations
WHERE time < DATE '2024-01-01'
  AND ('0x' || md5(concat_ws('|', '42', city, time))[:8])::BIGINT < 0.2 * 2 ^ 32
