-- uses: daily_window_samples
WITH cells AS (
    SELECT city, time, step, unnest(vector) AS x, generate_subscripts(vector, 1) AS i
    FROM (SELECT city, time, generate_subscripts(season, 1) AS step,
                 unnest(numerical) || unnest(cyclical) || unnest(flags) AS vector FROM daily_window_samples)
), summaries AS (
    SELECT city, time, list(mean ORDER BY i) AS means, list(deviation ORDER BY i) AS deviations,
           list(change ORDER BY i) AS changes
    FROM (SELECT city, time, i, avg(x) AS mean, stddev_samp(x) AS deviation,
                 arg_max(x, step) - arg_min(x, step) AS change
          FROM cells GROUP BY ALL)
    GROUP BY city, time
)
SELECT city, time, split, categorical[1][1] AS city_id, categorical[1][2] AS country_id, season[7] AS season_id,
       s.means[:22] AS means, s.deviations[:22] AS deviations, numerical[7] AS latest, s.changes[:22] AS changes,
       s.means[23:28] AS cyclical_means, s.means[29:] AS flag_means
FROM daily_window_samples JOIN summaries AS s USING (city, time)
