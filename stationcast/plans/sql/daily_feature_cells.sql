-- Every numeric cell of the daily features.
-- uses: build_daily_features
FROM build_daily_features
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (city, country, time, season, split))))
