-- uses: archive_cells
SELECT payload_id, p.city, status, count(DISTINCT position) FILTER (data_type = 'hourly') AS hourly_rows,
       count(DISTINCT position) FILTER (data_type = 'daily') AS daily_rows
FROM judged_payloads AS p LEFT JOIN archive_cells USING (payload_id)
GROUP BY ALL
