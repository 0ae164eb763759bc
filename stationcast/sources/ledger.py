"""Append-only progress ledger for resumable loads, with one entry per city and attempt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.series import get_latest_records
from stationcast.runtime import files
from stationcast.runtime.local import create_small_df

DONE, FAILED = "done", "failed"

_SCHEMA = (
    "city string, status string, payloads bigint, rejected bigint, recorded_at bigint"
)


def record(entries: DataFrame, folder: str) -> None:
    """Append (city, status, payloads, rejected) rows, with an optional ``error``, as human-readable JSON Lines."""
    timestamped_df = entries.withColumn("recorded_at", F.unix_micros(F.now()))
    timestamped_df.write.mode("append").json(folder)


def read_latest_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest entry for each city. Missing or corrupt entries are treated as never recorded."""
    if not files.list_names(spark, folder):
        return create_small_df(spark, [], _SCHEMA)
    entries = (
        spark.read.schema(_SCHEMA)
        .option("ignoreCorruptFiles", "true")
        .json(folder)
        .dropna()
    )
    return get_latest_records(entries, keys=["city"], newest_by=["recorded_at"])
