-- Each delivered forecast with a finite value, once.
SELECT DISTINCT * FROM daily_forecasts WHERE isfinite(value)
