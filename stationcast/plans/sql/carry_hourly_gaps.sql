-- uses: finite_hourly_rows
SELECT city, time,
       coalesce(COLUMNS('humidity|pressure|wind|code'),
                lag(COLUMNS('humidity|pressure|wind|code') IGNORE NULLS) OVER (PARTITION BY city ORDER BY time),
                lead(COLUMNS('humidity|pressure|wind|code') IGNORE NULLS) OVER (PARTITION BY city ORDER BY time))
FROM finite_hourly_rows
