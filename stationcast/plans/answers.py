"""Point-in-time forecasts for any requested date, using the library's models and only data known at request time.

If ``model_dir`` is given, these jobs skip training. Otherwise they first train the required models, save them
to ``output_dir`` and load them from there. ``request_dir`` defaults to ``data_dir``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.calendar import is_on_the_hour
from stationcast.grains import HOURLY, KEY_COLUMNS, VALUE_TASKS
from stationcast.models.hour_pairs import LONGEST_HORIZON, hourly_model_keys
from stationcast.models.linear import ModelKey
from stationcast.models.lineup import Lineup
from stationcast.models.store import ModelStore
from stationcast.operators import forecasts, products, requests
from stationcast.operators.lookup import Lookup, join_large
from stationcast.plans.inputs import read_distinct_requests
from stationcast.plans.linear import WEEK_AHEAD_KEYS, input_importance, train_and_save
from stationcast.runtime.local import run_concurrently
from stationcast.runtime.scratch import materialize
from stationcast.sources.tables import read_table

__all__ = [
    "forecast_requested_days",
    "forecast_requested_hours",
    "issue_forecast_documents",
    "issue_week_outlook",
]

# Requests with the same values in these columns get the same forecast.
_QUERY_KEY = ("city", "first_day", "daily_cutoff", "hourly_cutoff")

_STEP_COLUMNS = ("request_id", "step", *KEY_COLUMNS, "origin_time", "horizon")


def _open_stores(
    spark: SparkSession, output_dir: str | None, model_dir: str | None
) -> tuple[ModelStore, ModelStore]:
    """Return the job's output store and the store to load models from."""
    output = ModelStore(spark, output_dir)
    return output, ModelStore(spark, model_dir) if model_dir else output


def _load_lineup(
    data_dir: str, keys: Sequence[ModelKey], output: ModelStore, store: ModelStore
) -> Lineup:
    """Load the saved models among ``keys`` for scoring the data in ``data_dir``.

    If ``store`` is ``output``, the models are trained first. Otherwise it must contain the horizon-1 models.
    """
    if store is output:
        examples, _, models = train_and_save(store, data_dir, keys)
        return store.lineup(examples.features, models, beside=next(iter(models), None))
    saved_models = store.all_linear()
    if missing_tasks := [
        key.task for key in keys if key.horizon == 1 and key not in saved_models
    ]:
        raise ValueError(
            f"No linear model for {', '.join(missing_tasks)} ({keys[0].grain}, horizon 1) in {store.folder}"
        )
    models = {
        key: saved_models[key]
        for key in keys
        if key in saved_models and store.feature_model(key, is_required=True)
    }
    return store.lineup(store.features_to_score(data_dir, list(models)), models)


def _resolve_requests(
    spark: SparkSession, data_dir: str, request_dir: str | None
) -> DataFrame:
    requests_df = read_distinct_requests(
        spark, request_dir or data_dir, "received_at", "city", "target_time"
    )
    resolved_df = requests.resolve_stations(
        requests_df, read_table(spark, data_dir, "stations")
    )
    return materialize(
        requests.with_cutoffs(resolved_df).drop("received_at", "target_time"),
        "requests",
    )


def _with_predictions(
    queries_df: DataFrame,
    lineup: Lineup,
    observed_df: DataFrame,
    tasks: Sequence[str],
    longest_horizon: int,
) -> DataFrame:
    """Add each query's ``origin_time`` from ``observed_df`` and, per task, that origin's predictions by horizon.

    Origins are looked up once per station and cutoff and scored once each, even if many queries share them.
    """
    cutoff_col = f"{lineup.features.grain.name}_cutoff"
    cutoffs_df = queries_df.selectExpr("city", f"{cutoff_col} AS before").distinct()
    origins = Lookup.computed(
        requests.asof_join_readings(cutoffs_df, observed_df).withColumnRenamed(
            "before", cutoff_col
        )
    )
    scoring_df = join_large(
        observed_df,
        origins.table.select("city", "origin_time").toDF(*KEY_COLUMNS),
        how="left_semi",
    )
    predictions = Lookup.computed(
        lineup.by_horizon(scoring_df, tasks, longest_horizon).withColumnRenamed(
            "time", "origin_time"
        )
    )
    join = partial(Lookup.join, spread_by=queries_df.columns)
    return join(
        predictions,
        join(origins, queries_df, ["city", cutoff_col]),
        ["city", "origin_time"],
    )


def _forecast_days(queries_df: DataFrame, lineup: Lineup) -> DataFrame:
    """Return one row per query and day of its forecast week, with each task's value in physical units."""
    scored_df = _with_predictions(
        queries_df,
        lineup,
        lineup.features.stored,
        list(VALUE_TASKS),
        requests.FORECAST_DAYS,
    )
    return (
        scored_df.withColumn(
            "step", F.explode(F.lit(list(range(requests.FORECAST_DAYS))))
        )
        .withColumn("time", F.date_add("first_day", "step"))
        .withColumn("horizon", F.datediff("time", "origin_time"))
        .withColumns({task: F.get(task, F.col("horizon") - 1) for task in VALUE_TASKS})
    )


def _forecast_hours(
    queries_df: DataFrame, lineup: Lineup, longest_horizon: int
) -> DataFrame:
    """Return one row per query and hour of its first day, with each ``pred_`` measure clipped to physical limits."""
    on_the_hour_df = lineup.features.stored.filter(is_on_the_hour(F.col("time")))
    pred_columns = {
        f"pred_{name}": forecasts.clip_to_hourly_limits(
            F.get(name, F.col("horizon") - 1), name
        )
        for name in HOURLY.targets
    }
    return (
        _with_predictions(
            queries_df, lineup, on_the_hour_df, HOURLY.targets, longest_horizon
        )
        .withColumn("midnight", F.col("first_day").cast("timestamp_ntz"))
        # Timestamp subtraction is slow, so do it once here; a later filter would repeat it per value and hour.
        .withColumn(
            "first_horizon", F.expr("int((midnight - origin_time) DIV INTERVAL 1 HOUR)")
        )
        .withColumn("step", F.explode(F.lit(list(range(requests.FORECAST_HOURS)))))
        .withColumn("time", F.expr("midnight + step * INTERVAL 1 HOUR"))
        .withColumn("horizon", F.col("first_horizon") + F.col("step"))
        .withColumns(pred_columns)
        .drop("midnight", "first_horizon", *HOURLY.targets)
    )


def forecast_requested_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    request_dir: str | None = None,
) -> DataFrame:
    """Forecast seven days per request from the station's latest daily observation before the request's cutoff.

    Values are null if that observation is missing or more than a week before the forecast day.
    """
    output, store = _open_stores(spark, output_dir, model_dir)
    lineup, requests_df = run_concurrently(
        spark,
        partial(_load_lineup, data_dir, WEEK_AHEAD_KEYS, output, store),
        partial(_resolve_requests, spark, data_dir, request_dir),
    )
    daily_df = _forecast_days(
        requests_df.select("request_id", *_QUERY_KEY).dropna(), lineup
    )
    return output.write(
        "requested_forecasts", daily_df.select(*_STEP_COLUMNS, *VALUE_TASKS)
    )


def forecast_requested_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    request_dir: str | None = None,
    longest_horizon: int = LONGEST_HORIZON,
) -> DataFrame:
    """Forecast 24 hours per request from the station's latest on-the-hour observation before the request's cutoff.

    Values are null if that observation is missing or more than ``longest_horizon`` hours before the forecast hour.
    """
    output, store = _open_stores(spark, output_dir, model_dir)
    lineup, requests_df = run_concurrently(
        spark,
        partial(
            _load_lineup, data_dir, hourly_model_keys(longest_horizon), output, store
        ),
        partial(_resolve_requests, spark, data_dir, request_dir),
    )
    hourly_df = _forecast_hours(
        requests_df.select("request_id", *_QUERY_KEY).dropna(), lineup, longest_horizon
    )
    return output.write(
        "requested_hours",
        hourly_df.select(*_STEP_COLUMNS, *(f"pred_{name}" for name in HOURLY.targets)),
    )


def issue_week_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write a seven-day outlook from each station's latest observation, with values, condition labels and alerts."""
    output, store = _open_stores(spark, output_dir, model_dir)
    lineup = _load_lineup(data_dir, WEEK_AHEAD_KEYS, output, store)
    latest_df = (
        lineup.features.cleaned_rows()
        .groupBy("city")
        .agg(F.max(F.struct("time", "latitude")).alias("last"))
    )
    queries_df = latest_df.selectExpr(
        "city",
        "last.latitude",
        "last.time + 1 AS first_day",
        "last.time + 1 AS daily_cutoff",
    )
    daily_df = _forecast_days(materialize(queries_df, "stations"), lineup).dropna(
        subset=products.DAILY_TASKS
    )
    outlook_df = products.daily_outlook(
        daily_df.withColumn("humidity", F.lit(None).cast("double")), keep=["horizon"]
    )
    return output.write(
        "week_outlook", products.with_alerts(outlook_df).drop("humidity")
    )


def issue_forecast_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    request_dir: str | None = None,
    longest_horizon: int = LONGEST_HORIZON,
) -> DataFrame:
    """Write one document per request with daily and hourly forecasts, conditions and alerts.

    Requests for days not yet observed are included. Each document lists the steps within range of the
    week-ahead and hours-ahead models, each with its ``horizon``.
    """
    output, store = _open_stores(spark, output_dir, model_dir)
    daily_lineup, hourly_lineup, requests_df = run_concurrently(
        spark,
        partial(_load_lineup, data_dir, WEEK_AHEAD_KEYS, output, store),
        partial(
            _load_lineup, data_dir, hourly_model_keys(longest_horizon), output, store
        ),
        partial(_resolve_requests, spark, data_dir, request_dir),
    )
    distinct_df = (
        requests_df.dropna(subset=_QUERY_KEY)
        .groupBy(*_QUERY_KEY)
        .agg(F.min("latitude").alias("latitude"))
    )
    queries_df = materialize(distinct_df, "asks")
    keep_columns = [*_QUERY_KEY[1:], "horizon"]

    def compute_top_features() -> list[Row]:
        day_ahead_keys = [key for key in daily_lineup.models if key.horizon == 1]
        models = {
            key: model
            for key, model in store.all_linear().items()
            if key in day_ahead_keys
        }
        return (
            products.get_top_features(
                input_importance(store, daily_lineup.features, models)
            )
            if models
            else []
        )

    daily_df, hourly_df, top_features = run_concurrently(
        spark,
        lambda: _forecast_days(queries_df, daily_lineup).dropna(
            subset=products.DAILY_TASKS
        ),
        lambda: materialize(
            _forecast_hours(
                queries_df.drop("latitude"), hourly_lineup, longest_horizon
            ).dropna(),
            "hours",
        ),
        compute_top_features,
    )
    with_humidity_df = join_large(
        daily_df,
        products.daily_humidity(hourly_df, by=_QUERY_KEY),
        [*_QUERY_KEY, "time"],
        "left",
    )
    outlooks = map(
        products.with_alerts,
        (
            products.daily_outlook(with_humidity_df, keep_columns),
            products.hourly_outlook(hourly_df, keep_columns),
        ),
    )
    weights = [
        Row(task=task, model=forecasts.LINEAR, weight=1.0) for task in VALUE_TASKS
    ]
    return output.write(
        "issued_documents",
        products.documents(requests_df, *outlooks, _QUERY_KEY, weights, top_features),
    )
