-- uses: hourly_feature_groups
SELECT city, time, split, lag(time) OVER series AS last_input_time,
       lag([numerical[6], numerical[3], numerical[12]] || numerical[28:35] || numerical[23:27]
           || [season_id, period_id] || categorical) OVER series AS wide
FROM hourly_feature_groups
WINDOW series AS (PARTITION BY city, split ORDER BY time)
QUALIFY row_number() OVER series > 24
