"""Each station's latest readings, maintained as the input window for the next forecast."""

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.grains import WEATHER_CODE, HOURLY
from stationcast.operators.cleaning import nullify_non_finite
from stationcast.operators.series import get_latest_records
from stationcast.sources.monthly import MonthlyTable
from stationcast.streaming.runner import is_batch_committed

INPUT_COLUMNS = (*HOURLY.cleaned_columns, "fetched_at")


def open_state_table(spark: SparkSession, folder: str) -> MonthlyTable:
    """Open the job's only state: one window of rows per station. Evicted rows can never re-enter a window."""
    return MonthlyTable(spark, posixpath.join(folder, "latest"), time=None)


def latest_readings(candidates: DataFrame) -> DataFrame:
    """Return the latest revision for each station's most recent timestamps.

    State keyed by station would send all rows of a hot key through one task. Here each task
    prunes its rows to one window of timestamps per station before the only shuffle.
    """
    recency_rank = F.dense_rank().over(
        Window.partitionBy("city").orderBy(F.desc("time"))
    )
    recent = candidates.withColumn("age", recency_rank).filter(
        F.col("age") <= HOURLY.window_length
    )
    return get_latest_records(recent).select(*INPUT_COLUMNS)


def apply_batch(readings: DataFrame, batch_id: int, folder: str) -> None:
    """Merge a micro-batch into the stored windows."""
    state_table = open_state_table(readings.sparkSession, folder)
    if not is_batch_committed(state_table, batch_id):
        batch_df = readings.select(*INPUT_COLUMNS)
        state_table.replace(
            latest_readings(
                batch_df.unionByName(state_table.read())
                if state_table.version
                else batch_df
            ),
            batch=batch_id,
        )


def read_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per station with its latest location and arrays of timestamps and measures, oldest first."""
    location_columns = ("country", "latitude", "longitude")
    state_df = nullify_non_finite(
        open_state_table(spark, folder).read(), HOURLY.quantities
    )
    readings = F.sort_array(
        F.collect_list(F.struct("time", *location_columns, *HOURLY.measures))
    )
    windows = state_df.groupBy("city").agg(readings.alias("window"))
    return windows.selectExpr(
        "city",
        *(f"element_at(window, -1).{name} AS {name}" for name in location_columns),
        "size(window) AS readings",
        f"size(window) = {HOURLY.window_length} AS ready",
        "window.time AS times",
        *(f"window.{name} AS {name}" for name in HOURLY.quantities),
        f"window.{WEATHER_CODE} AS condition_code",
    )
