"""Batch forecast serving: request resolution, outlooks and forecast documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.grains import KEY_COLUMNS
from stationcast.operators import products, requests
from stationcast.operators.lookup import join_large
from stationcast.plans.ensemble import BlendResult, skill_blend
from stationcast.plans.inputs import read_distinct_requests, read_hourly_predictions
from stationcast.plans.linear import linear_feature_importance
from stationcast.runtime.local import run_concurrently
from stationcast.sources.tables import Output, read_catalog, read_table

__all__ = [
    "daily_outlook",
    "expand_request_calendar",
    "forecast_documents",
    "hourly_outlook",
    "resolve_request_stations",
]


def resolve_request_stations(
    spark: SparkSession, data_dir: str, fallback: bool = True
) -> DataFrame:
    """Match each request's free-text city to a catalog station, and report the match quality."""
    stations = read_table(spark, data_dir, "stations")
    return requests.resolve_stations(
        read_distinct_requests(spark, data_dir, "city"), stations, fallback
    )


def expand_request_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's date, and explode it into seven daily and 24 hourly forecast steps."""
    return requests.explode_forecast_steps(
        read_distinct_requests(spark, data_dir, "received_at", "target_time")
    )


def _build_daily_outlook(
    spark: SparkSession, data_dir: str, blend: BlendResult
) -> DataFrame:
    pivot_exprs = (
        F.expr(f"max(IF(task = '{task}', blended, NULL)) AS {task}")
        for task in products.DAILY_TASKS
    )
    daily_df = (
        blend.rows.filter(F.col("task").isin(*products.DAILY_TASKS))
        .groupBy(*KEY_COLUMNS)
        .agg(*pivot_exprs)
    )
    with_humidity_df = join_large(
        daily_df,
        products.daily_humidity(read_hourly_predictions(spark, data_dir)),
        how="left",
    )
    with_station_df = read_catalog(spark, data_dir).join(
        with_humidity_df, ["city"], spread_by=["time"]
    )
    return products.with_alerts(products.daily_outlook(with_station_df))


def daily_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blended daily forecasts with rounded values, probabilities, a condition label and alerts."""
    return _build_daily_outlook(spark, data_dir, skill_blend(spark, data_dir))


def hourly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly forecasts with rounded values, rain probability, a condition label and alerts."""
    return products.with_alerts(
        products.hourly_outlook(read_hourly_predictions(spark, data_dir))
    )


def forecast_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one nested record per request with its station, daily and hourly outlooks, weights and top features."""
    requests_df = read_distinct_requests(
        spark, data_dir, "received_at", "city", "target_time"
    )
    resolved_df, blend, top_features = run_concurrently(
        spark,
        partial(
            requests.resolve_stations,
            requests_df,
            read_table(spark, data_dir, "stations"),
        ),
        partial(skill_blend, spark, data_dir),
        lambda: products.get_top_features(linear_feature_importance(spark, data_dir)),
    )
    daily_df = _build_daily_outlook(spark, data_dir, blend)
    hourly_df = hourly_outlook(spark, data_dir)
    documents = products.forecast_documents(
        resolved_df, daily_df, hourly_df, blend.weights, top_features
    )
    return Output(spark, output_dir).write("forecast_documents", documents)
