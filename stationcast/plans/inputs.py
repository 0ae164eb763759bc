"""Lazily evaluated input DataFrames shared across jobs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.grains import GRAINS, Grain
from stationcast.operators import cleaning, forecasts
from stationcast.operators.reshape import time_literal, union_labelled
from stationcast.runtime.local import run_concurrently
from stationcast.sources.cleaned import read_cleaned
from stationcast.sources.tables import read_observations, read_table


def current(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    """Return the latest revision of each reading, with missing values as null but otherwise uncleaned."""
    return cleaning.get_latest_readings(
        read_observations(spark, data_dir, grain), grain
    )


def cleaned(
    spark: SparkSession, data_dir: str, grain: Grain, keep_position: bool = False
) -> DataFrame:
    """Return the stored cleaned table with newer raw data applied, or clean the raw readings if none is stored.

    ``keep_position`` adds the row numbers needed for windowing when cleaning already computes them.
    """
    stored_df = read_cleaned(spark, data_dir, grain)
    return (
        cleaning.clean(read_observations(spark, data_dir, grain), grain, keep_position)
        if stored_df is None
        else stored_df
    )


def read_cleaned_for_forecasts(
    spark: SparkSession, data_dir: str, grain: Grain
) -> DataFrame:
    """Return cleaned readings in the published forecasts' time range, scanning only that range of a stored table."""
    bounds_df = read_table(spark, data_dir, f"{grain.name}_forecasts").selectExpr(
        "min(time)", "max(time)"
    )
    time_range, cleaned_df = run_concurrently(
        spark, bounds_df.first, partial(cleaned, spark, data_dir, grain)
    )
    is_in_range = (
        F.col("time").between(*map(time_literal, time_range))
        if time_range[0]
        else F.lit(False)
    )
    return cleaned_df.filter(is_in_range)


def read_hourly_predictions(
    spark: SparkSession, data_dir: str, method: str = "threshold"
) -> DataFrame:
    """Return the deduplicated hourly forecasts in physical units, with event probabilities."""
    scales = forecasts.target_scales(read_table(spark, data_dir, "target_scalers"))
    forecasts_df = forecasts.deduplicate_hourly_forecasts(
        read_table(spark, data_dir, "hourly_forecasts")
    )
    return forecasts.postprocess_hourly(forecasts_df, scales, method)


def read_distinct_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return one row per request. Duplicates are exact copies, so only the selected columns need comparing."""
    return (
        read_table(spark, data_dir, "forecast_requests")
        .select("request_id", *columns)
        .distinct()
    )


def union_grains(build_df: Callable[[Grain], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for both grains, adding a leading ``grain`` column."""
    return union_labelled("grain", {grain.name: build_df(grain) for grain in GRAINS})
