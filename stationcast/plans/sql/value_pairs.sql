-- The aligned forecasts of the value tasks, with their errors.
-- uses: align_daily_forecasts
SELECT *, actual - predicted AS error FROM align_daily_forecasts WHERE task NOT IN ('rain', 'snow', 'severe')
