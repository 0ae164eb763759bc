-- uses: hourly_physics
SELECT * EXCLUDE (is_cleaned) FROM hourly_physics WHERE NOT is_cleaned
