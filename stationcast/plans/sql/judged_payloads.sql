-- Each archive answer with its status, and its body as JSON if that is an object.
WITH documents AS (
    SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS document
    FROM archive_payloads
), sections AS (
    SELECT payload_id, unnest([document -> 'hourly', document -> 'daily']) AS section FROM documents
), members AS (
    SELECT payload_id, section, unnest(json_extract(section, '$.*')) AS member FROM sections
), misshapen AS (
    SELECT payload_id FROM sections WHERE json_type(section) NOT IN ('OBJECT', 'NULL')
    UNION
    SELECT payload_id FROM members GROUP BY payload_id, section
    HAVING bool_or(json_type(member) IS DISTINCT FROM 'ARRAY') OR count(DISTINCT json_array_length(member)) > 1
)
SELECT payload_id, city, fetched_at, document,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN city NOT IN (SELECT city FROM stations) THEN 'unknown_city'
            WHEN document IS NULL THEN 'bad_json'
            WHEN payload_id IN (FROM misshapen) THEN 'bad_section'
            ELSE 'accepted' END AS status
FROM documents
