"""Daily aggregates per station, updated incrementally from a stream of hourly readings and their revisions."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.calendar import is_on_the_hour
from stationcast.grains import BOUNDS, KEY_COLUMNS
from stationcast.operators.series import get_latest_records
from stationcast.sources.monthly import MonthlyTable
from stationcast.streaming.runner import (
    CITY_BUCKETS,
    is_batch_committed,
    append_to_history,
    get_affected_days,
)

INPUT_COLUMNS = (
    *KEY_COLUMNS,
    "fetched_at",
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
)


def aggregate_daily(readings: DataFrame) -> DataFrame:
    """Aggregate the latest revision of each reading by station and day, ignoring physically impossible values."""

    def nullify_out_of_range(name: str) -> Column:
        return F.when(F.col(name).between(*BOUNDS[name]), F.col(name))

    temperature = nullify_out_of_range("temperature_2m")
    time = F.col("time")
    return (
        get_latest_records(readings)
        .groupBy("city", time.cast("date").alias("time"))
        .agg(
            F.count("*").alias("readings"),
            F.max(temperature).alias("temperature_2m_max"),
            F.min(temperature).alias("temperature_2m_min"),
            F.avg(temperature).alias("temperature_2m_mean"),
            # Precipitation is an hourly total, so including off-hour readings would double-count it.
            F.sum(
                F.when(is_on_the_hour(time), nullify_out_of_range("precipitation"))
            ).alias("precipitation_sum"),
            F.max(nullify_out_of_range("wind_speed_10m")).alias("wind_speed_10m_max"),
        )
    )


def open_daily_table(
    spark: SparkSession, folder: str, city_buckets: int = CITY_BUCKETS
) -> MonthlyTable:
    return MonthlyTable(
        spark, posixpath.join(folder, "days"), city_buckets=city_buckets
    )


def apply_batch(
    readings: DataFrame, batch_id: int, folder: str, city_buckets: int = CITY_BUCKETS
) -> None:
    """Recompute and upsert the station days affected by the batch, since a revised min or max cannot be retracted."""
    daily_table = open_daily_table(readings.sparkSession, folder, city_buckets)
    if is_batch_committed(daily_table, batch_id):
        return
    history = append_to_history(
        get_latest_records(readings.select(*INPUT_COLUMNS)),
        batch_id,
        folder,
        city_buckets,
    )
    affected_days, affected_rows = get_affected_days(history)
    stale_keys = affected_days.table.toDF(*KEY_COLUMNS)
    daily_table.upsert(
        aggregate_daily(affected_rows),
        stale_keys,
        daily_table.parts_of(stale_keys),
        batch=batch_id,
    )
