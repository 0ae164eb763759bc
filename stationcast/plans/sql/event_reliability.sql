-- uses: event_pairs
SELECT model, event, least(floor(10 * probability + 1e-9), 9)::INT AS bin, count(*) AS n,
       sum(actual)::BIGINT AS positives, avg(probability) AS mean_probability, avg(actual) AS observed_rate
FROM event_pairs WHERE probability BETWEEN 0 AND 1 GROUP BY ALL
