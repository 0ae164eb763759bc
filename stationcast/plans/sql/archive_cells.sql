-- Every array entry of the accepted answers whose position has a readable time.
-- uses: judged_payloads
WITH sections AS (
    SELECT *, document -> grain AS section
    FROM (SELECT *, unnest(['hourly', 'daily']) AS grain FROM judged_payloads WHERE status = 'accepted')
), arrays AS (
    SELECT payload_id, city, fetched_at, grain, name, (section -> name)::JSON[] AS entries
    FROM (SELECT *, unnest(json_keys(section)) AS name FROM sections)
), cells AS (
    SELECT * EXCLUDE (entries), generate_subscripts(entries, 1) AS position, unnest(entries) AS entry FROM arrays
), times AS (
    SELECT payload_id, grain, position, try_cast(entry ->> '$' AS TIMESTAMP) AS time
    FROM cells
    WHERE name = 'time'
      AND regexp_full_match(entry ->> '$', '\d{4}-\d\d-\d\d' || if(grain = 'hourly', 'T\d\d:\d\d', ''))
)
SELECT city, country, latitude, longitude, grain AS data_type, time, fetched_at, payload_id, position, name,
       if(json_type(entry) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(entry AS DOUBLE), NULL) AS x
FROM cells JOIN times USING (payload_id, grain, position) JOIN stations USING (city)
WHERE time IS NOT NULL
