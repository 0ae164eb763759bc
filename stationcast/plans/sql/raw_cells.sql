-- Every cell of both raw tables as text, with NaN as null.
WITH cells AS (
    SELECT 'hourly' AS grain, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM hourly_observations) ON COLUMNS(*))
    UNION ALL
    SELECT 'daily', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM daily_observations) ON COLUMNS(*))
)
SELECT grain, name AS column_name, value[1] AS kind,
       if(value[1] = 'DOUBLE' AND value[2] LIKE '%nan', NULL, value[2]) AS cell
FROM cells
