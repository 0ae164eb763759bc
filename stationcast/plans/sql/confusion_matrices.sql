-- uses: event_pairs
SELECT model, event, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted, unnest(counts) AS row_count
FROM (
    SELECT model, event,
           [count(*) FILTER (actual = 0 AND predicted = 0), count(*) FILTER (actual = 0 AND predicted = 1),
            count(*) FILTER (actual = 1 AND predicted = 0), count(*) FILTER (actual = 1 AND predicted = 1)] AS counts
    FROM event_pairs GROUP BY model, event)
