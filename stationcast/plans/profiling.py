"""Profiling and data quality reports for the observation tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.calendar import season
from stationcast.grains import DAILY, EVENT_TASKS, HOURLY, SEVERE_FLAG, Grain
from stationcast.operators import profiling
from stationcast.operators.features import with_derived
from stationcast.operators.reshape import in_split, spread, with_split
from stationcast.operators.series import Series, deduplicate_series
from stationcast.plans.inputs import cleaned, union_grains
from stationcast.sources.tables import read_observations

__all__ = [
    "approx_measure_profile",
    "class_balance",
    "column_quality_report",
    "dataset_summary",
    "missing_value_profile",
    "noise_column_report",
    "outlier_counts",
    "reconcile_hourly_with_daily",
    "severe_days_by_season",
    "station_coverage",
    "top_extreme_days",
]


def noise_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the garbled, constant and empty columns in both raw tables."""
    return union_grains(
        lambda grain: profiling.noise_report(read_observations(spark, data_dir, grain))
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of both raw tables by their number of null or NaN values."""
    return union_grains(
        lambda grain: profiling.missing_profile(
            read_observations(spark, data_dir, grain)
        )
    )


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values below and above each measure's physical range."""
    return union_grains(
        lambda grain: profiling.outlier_counts(
            read_observations(spark, data_dir, grain)
        )
    )


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hourly measures have missing, infinite or constant values for each station."""
    readings = deduplicate_series(read_observations(spark, data_dir, HOURLY), HOURLY)
    return profiling.quality_report(
        readings.selectExpr("city", *HOURLY.measures), by=["city"], label="measure"
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise size, stations, time range and forecast measures of the cleaned data by grain and split."""

    def summarise(grain: Grain) -> DataFrame:
        measures = [name for name in grain.targets if name in grain.measures]
        return profiling.dataset_summary(
            with_split(cleaned(spark, data_dir, grain)), measures, by=["split"]
        )

    return union_grains(summarise)


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed stations with their row counts, time range and longest gap between observations."""
    return union_grains(
        lambda grain: profiling.coverage_report(
            read_observations(spark, data_dir, grain), Series.of(grain)
        )
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily event's frequency in the training split and its balanced class weights."""
    train_df = cleaned(spark, data_dir, DAILY).filter(in_split("train"))
    return profiling.class_balance(
        with_derived(train_df, DAILY, EVENT_TASKS.values()), EVENT_TASKS
    )


def top_extreme_days(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the hottest, coldest, wettest and windiest station days, using observed rather than imputed values."""
    return profiling.extreme_days(
        deduplicate_series(read_observations(spark, data_dir, DAILY), DAILY), count
    )


def severe_days_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count severe days and average the feels-like temperature for each city and season."""
    daily_df = with_derived(
        cleaned(spark, data_dir, DAILY), DAILY, [SEVERE_FLAG, "feels_like_temperature"]
    )
    return daily_df.groupBy("city", season(F.col("time")).alias("season")).agg(
        F.count("*").alias("day_count"),
        F.sum(SEVERE_FLAG).alias("severe_days"),
        F.avg("feels_like_temperature").alias("mean_feels_like"),
    )


def reconcile_hourly_with_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complete days of hourly readings and reconcile them with the daily observations."""
    return profiling.reconcile_grains(
        cleaned(spark, data_dir, HOURLY), cleaned(spark, data_dir, DAILY)
    )


def approx_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw hourly measures per country in one pass that shuffles only sketches."""
    readings = spread(
        read_observations(spark, data_dir, HOURLY).selectExpr(
            "country", *HOURLY.quantities
        )
    )
    return profiling.approximate_profile(readings, HOURLY.quantities, by=["country"])
