"""Helpers to start a stream, apply each micro-batch exactly once, and replay a table as a stream."""

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationcast.operators.lookup import Lookup
from stationcast.runtime import files
from stationcast.runtime.scratch import temporary_tables
from stationcast.runtime.stages import input_fingerprint
from stationcast.sources.monthly import MonthlyTable, Retention
from stationcast.sources.tables import read_table, table_path

# Takes a micro-batch, its ID and the job's folder. Must be idempotent, as a batch may be redelivered.
BatchHandler = Callable[[DataFrame, int, str], None]

RETAINED_VERSIONS = 2

# Buckets per month for a new history table. About one per GB of monthly data keeps late rows cheap to process.
CITY_BUCKETS = 2


def start(
    stream: DataFrame,
    handler: BatchHandler,
    folder: str,
    interval: str | None = None,
    keep_versions: int = RETAINED_VERSIONS,
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch of ``stream``, resuming from the checkpoint in ``folder``.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped; otherwise it stops once all available
    data is processed. Only the last ``keep_versions`` table versions written by this run are retained.
    """
    retention = Retention(keep_versions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession), retention.applied():
            handler(batch_df, batch_id, folder)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", posixpath.join(folder, "checkpoint")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def is_batch_committed(table: MonthlyTable, batch_id: int) -> bool:
    """Return whether ``table`` already committed this batch, e.g. if the query stopped before checkpointing it."""
    return table.note.get("batch", -1) >= batch_id


def append_to_history(
    batch_df: DataFrame, batch_id: int, folder: str, city_buckets: int
) -> MonthlyTable:
    """Append ``batch_df`` to the job's input history unless already committed, and return the history table."""
    history = MonthlyTable(
        batch_df.sparkSession,
        posixpath.join(folder, "history"),
        city_buckets=city_buckets,
    )
    if not is_batch_committed(history, batch_id):
        history.compact()
        history.append(batch_df, batch=batch_id)
    return history


def get_affected_days(history: MonthlyTable) -> tuple[Lookup, DataFrame]:
    """Return the (city, day) keys in the history's last commit and all history rows for those keys.

    The scan is pruned to the commit's partitions and date range, and only matching rows are shuffled.
    """
    day = F.col("time").cast("date")
    affected_days = Lookup.computed(
        history.read_last().select("city", day.alias("day")).distinct()
    )
    min_day, max_day = affected_days.table.selectExpr("min(day)", "max(day)").first()
    pruned_history = history.read(history.last_parts).filter(
        day.between(min_day, max_day)
    )
    return affected_days, affected_days.join(
        pruned_history.withColumn("day", day), ["city", "day"], ["time"], "left_semi"
    ).drop("day")


def replay(
    spark: SparkSession, data_dir: str, name: str, folder: str, batches: int
) -> DataFrame:
    """Replay a stored table as a file stream of up to about ``batches`` micro-batches, e.g. for a backfill.

    A directory is streamed in place, so later runs pick up new files. A single file cannot be appended to:
    it is split into smaller files in the job's ``folder``, and later runs raise ValueError if it has changed.
    """
    df = read_table(spark, data_dir, name)
    source_path = table_path(data_dir, name)
    is_single_file = not files.is_directory(spark, source_path)
    fingerprint = input_fingerprint(spark, source_path) if is_single_file else None
    fingerprint_path = posixpath.join(folder, "sources", name)
    if not files.exists(spark, fingerprint_path):
        files.publish_json(spark, fingerprint_path, fingerprint)
    elif files.read_json(spark, fingerprint_path) != fingerprint:
        raise ValueError(
            f"{source_path} was replaced since {folder} began; add files to a folder, or use a new output"
        )
    if is_single_file:
        source_path = posixpath.join(folder, "landing", name)
        if not files.exists(spark, posixpath.join(source_path, "_SUCCESS")):
            rows_per_file = math.ceil(df.count() / batches)
            df.write.mode("overwrite").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(source_path)
        df = spark.read.schema(df.schema).parquet(source_path)
    files_per_batch = max(round(len(df.inputFiles()) / batches), 1)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )
