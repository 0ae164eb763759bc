-- Each predicted hourly measure beside the cleaned reading.
-- uses: postprocess_hourly_forecasts, clean_hourly_observations
SELECT city, time, measure, predicted, actual
FROM (SELECT city, time, name[6:] AS measure, predicted
      FROM postprocess_hourly_forecasts UNPIVOT (predicted FOR name IN (COLUMNS('^pred_'))))
JOIN (FROM clean_hourly_observations
    UNPIVOT (actual FOR measure IN (COLUMNS('temperature|precipitation|speed|humidity')))
     ) USING (city, time, measure)
