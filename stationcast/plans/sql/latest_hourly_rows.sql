-- The latest download of each station and time.
SELECT * FROM hourly_observations
QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY fetched_at DESC) = 1
