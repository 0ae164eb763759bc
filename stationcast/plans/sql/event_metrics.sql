-- The area under the ROC curve comes from the positives' rank sum.
-- uses: event_pairs
SELECT model, event, count(*) AS n, sum(actual)::BIGINT AS positives, avg((actual = predicted)::INT) AS accuracy,
       coalesce(avg(actual) FILTER (predicted = 1), 0) AS precision_score,
       coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall,
       coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1,
       (sum(actual * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY model, event ORDER BY probability)
                + (count(*) OVER (PARTITION BY model, event, probability) - 1) / 2 AS mid_rank FROM event_pairs)
GROUP BY model, event
