"""Streaming ingestion of archive responses, with a quarantine table and one audit row per payload."""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationcast.grains import GRAINS
from stationcast.operators.lookup import Lookup
from stationcast.operators.reshape import spread
from stationcast.runtime.local import run_concurrently
from stationcast.runtime.scratch import materialize
from stationcast.sources import archive
from stationcast.sources.tables import read_table, table_path


def apply_batch(
    catalog: Lookup, payloads: DataFrame, batch_id: int, folder: str
) -> None:
    """Append to the readings, quarantine and audit tables.

    Each batch overwrites its own partition of each table, so retries are idempotent.
    """
    parsed = materialize(archive.parse_payloads(spread(payloads), catalog), "payloads")
    counts = (
        archive.reading_count(grain).alias(f"{grain.name}_rows") for grain in GRAINS
    )
    tables = {
        f"{grain.name}_readings": archive.readings(parsed, grain) for grain in GRAINS
    }
    tables["quarantine"] = archive.rejected_payloads(parsed)
    tables["audit"] = parsed.select("payload_id", "city", "status", *counts)

    def write_partition(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(
            posixpath.join(table_path(folder, name), f"batch={batch_id}")
        )

    run_concurrently(
        payloads.sparkSession, *(partial(write_partition, name) for name in tables)
    )


def read_audit(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit").drop("batch")
