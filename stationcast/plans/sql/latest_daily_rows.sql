-- The latest download of each station day.
SELECT * FROM daily_observations
QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY fetched_at DESC) = 1
