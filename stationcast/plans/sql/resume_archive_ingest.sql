-- uses: archive_cells
SELECT p.city, if(count(time) > 0, 'done', 'failed') AS status, count(DISTINCT payload_id) AS payloads,
       count(DISTINCT payload_id) FILTER (p.status <> 'accepted') AS rejected,
       count(DISTINCT time) FILTER (data_type = 'hourly') AS hourly_rows,
       count(DISTINCT time) FILTER (data_type = 'daily') AS daily_rows
FROM judged_payloads AS p LEFT JOIN archive_cells USING (payload_id)
GROUP BY p.city
