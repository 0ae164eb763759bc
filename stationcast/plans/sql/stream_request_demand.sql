-- uses: resolve_request_stations
SELECT city, received_at::DATE AS received_date, count(*) AS requests,
       count(*) FILTER (match_kind = 'exact') AS exact_matches,
       count(*) FILTER (match_kind = 'partial') AS partial_matches,
       count(*) FILTER (match_kind = 'fallback') AS fallbacks
FROM resolve_request_stations JOIN (SELECT DISTINCT request_id, received_at FROM forecast_requests) USING (request_id)
WHERE match_kind <> 'invalid'
GROUP BY ALL
