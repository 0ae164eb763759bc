-- uses: event_pairs
WITH classes AS (
    SELECT model, event, class::VARCHAR AS label,
           coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0) AS precision_score,
           coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS recall,
           coalesce(2 * precision_score * recall / nullif(precision_score + recall, 0), 0) AS f1,
           count(*) FILTER (actual = class) AS support
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class FROM event_pairs)
    GROUP BY model, event, class
)
FROM classes
UNION ALL
SELECT model, event, 'macro', avg(precision_score), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model, event
UNION ALL
SELECT model, event, 'weighted', sum(precision_score * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model, event
