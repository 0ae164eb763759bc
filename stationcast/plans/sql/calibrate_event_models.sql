-- A bin's isotonic rate is the greatest, over all first bins up to it, of the least rate of a span that covers it.
-- uses: daily_feature_cells
WITH labels(task, feature) AS (
    VALUES ('rain', 'is_rainy'), ('snow', 'is_snowy'), ('severe', '${SEVERE_FLAG}')
), inputs AS (
    SELECT city, time, feature, coalesce(x, 0) AS x FROM daily_feature_cells
    UNION ALL
    SELECT city, time, 'intercept', 1 FROM build_daily_features
), scores AS (
    SELECT city, time, task, 1 / (1 + exp(-fsum(coefficient * x))) AS probability
    FROM inputs JOIN linear_coefficients USING (feature)
    WHERE task IN ('rain', 'snow', 'severe') GROUP BY city, time, task
), pairs AS (
    SELECT city, time, task, split, x::INT AS actual, probability, least(floor(100 * probability + 1e-9), 99) AS bin
    FROM scores JOIN labels USING (task) JOIN daily_feature_cells USING (city, time, feature)
), steps AS (
    SELECT task, bin, count(*) AS n, sum(actual) AS positives FROM pairs WHERE split = 'train' GROUP BY task, bin
), spans AS (
    SELECT a.task, a.bin AS low, b.bin AS high, sum(b.positives) OVER w / sum(b.n) OVER w AS rate
    FROM steps AS a JOIN steps AS b ON a.task = b.task AND a.bin <= b.bin
    WINDOW w AS (PARTITION BY a.task, a.bin ORDER BY b.bin)
), curves AS (
    SELECT task, high AS bin, max(least_rate) AS chance
    FROM (SELECT *, min(rate) OVER (PARTITION BY task, low ORDER BY high DESC) AS least_rate FROM spans)
    GROUP BY task, high
)
SELECT city, time, task, actual, probability,
       coalesce((SELECT max(chance) FROM curves AS c WHERE c.task = p.task AND c.bin <= p.bin),
                (SELECT min(chance) FROM curves AS c WHERE c.task = p.task)) AS calibrated
FROM pairs AS p WHERE split = 'test'
