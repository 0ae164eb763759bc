"""Backfills that run each streaming job over a stored table until all available data is processed.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. For live input, pass your
own stream and the same batch handler to :func:`stationcast.streaming.runner.start`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationcast.runtime.local import run_concurrently
from stationcast.sources.tables import Output, read_catalog, read_table
from stationcast.streaming import demand, errors, ingest, latest, rollup
from stationcast.streaming.runner import CITY_BUCKETS, replay, start

__all__ = [
    "stream_archive_ingest",
    "stream_daily_rollup",
    "stream_forecast_errors",
    "stream_latest_windows",
    "stream_request_demand",
]

DEFAULT_BATCH_COUNT = 3


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Ingest archive payloads as a stream, and return one audit row per payload."""
    folder = Output(spark, output_dir).folder
    payloads = replay(spark, data_dir, "archive_payloads", folder, batches)
    start(
        payloads, partial(ingest.apply_batch, read_catalog(spark, data_dir)), folder
    ).awaitTermination()
    return ingest.read_audit(spark, folder)


def stream_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    city_buckets: int = CITY_BUCKETS,
) -> DataFrame:
    """Maintain daily temperature, precipitation and wind aggregates per station from streamed hourly readings."""
    folder = Output(spark, output_dir).folder
    readings = replay(spark, data_dir, "hourly_observations", folder, batches)
    handler = partial(rollup.apply_batch, city_buckets=city_buckets)
    start(readings.select(*rollup.INPUT_COLUMNS), handler, folder).awaitTermination()
    return rollup.open_daily_table(spark, folder).read()


def stream_latest_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Maintain each station's latest 24 streamed readings as the input window for the next forecast."""
    folder = Output(spark, output_dir).folder
    readings = replay(spark, data_dir, "hourly_observations", folder, batches)
    start(
        readings.select(*latest.INPUT_COLUMNS), latest.apply_batch, folder
    ).awaitTermination()
    return latest.read_windows(spark, folder)


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    city_buckets: int = CITY_BUCKETS,
) -> DataFrame:
    """Monitor each model's monthly error from the forecast and observation streams."""
    folder = Output(spark, output_dir).folder
    table_names = ("daily_forecasts", "daily_observations")
    streams = run_concurrently(
        spark,
        *(
            partial(replay, spark, data_dir, name, folder, batches)
            for name in table_names
        )
    )
    start(
        errors.union_streams(*streams),
        partial(errors.apply_batch, city_buckets=city_buckets),
        folder,
    ).awaitTermination()
    return errors.read_errors(spark, folder)


def stream_request_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Count streamed requests and inexact station matches per station and day."""
    folder = Output(spark, output_dir).folder
    requests = replay(spark, data_dir, "forecast_requests", folder, batches)
    start(
        requests,
        partial(demand.apply_batch, read_table(spark, data_dir, "stations")),
        folder,
    ).awaitTermination()
    return demand.open_demand_table(spark, folder).read()
