WITH typed AS (
    SELECT DISTINCT request_id, lower(regexp_replace(city, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS text
    FROM forecast_requests
), matches AS (
    SELECT text, min(ordinal) FILTER (name = text) AS exact_at, min(ordinal) AS partial_at
    FROM (SELECT DISTINCT text FROM typed WHERE text <> '')
    JOIN (SELECT ordinal, lower(city) AS name FROM stations) ON contains(name, text)
    GROUP BY text
), chosen AS (
    SELECT request_id,
           CASE WHEN text IS NULL THEN 'invalid' WHEN exact_at IS NOT NULL THEN 'exact'
                WHEN partial_at IS NOT NULL THEN 'partial' ELSE 'fallback' END AS match_kind,
           if(text IS NULL, NULL, coalesce(exact_at, partial_at, (SELECT min(ordinal) FROM stations))) AS ordinal
    FROM typed LEFT JOIN matches USING (text)
)
SELECT request_id, match_kind, city, country, latitude, longitude FROM chosen LEFT JOIN stations USING (ordinal)
