-- uses: finite_daily_forecasts, daily_outcomes
SELECT city, time, model, task, country, value AS predicted, actual
FROM finite_daily_forecasts JOIN daily_outcomes USING (city, time, task)
