-- uses: daily_outcomes
SELECT task AS event, actual::INT AS label, count(*) AS row_count, count(*) / sum(count(*)) OVER events AS share,
       sum(count(*)) OVER events / (count(*) OVER events * count(*)) AS weight
FROM daily_outcomes
WHERE is_event AND time < DATE '2024-01-01'
GROUP BY task, actual
WINDOW events AS (PARTITION BY task)
