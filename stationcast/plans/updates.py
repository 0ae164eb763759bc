"""Incremental updates that apply new and revised rows to the stored daily tables."""

import posixpath
import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.grains import DAILY
from stationcast.operators.changes import (
    apply_changes,
    compute_changes,
    upsert_downloads,
)
from stationcast.operators.cleaning import clean
from stationcast.operators.lookup import Lookup
from stationcast.operators.reshape import time_literal
from stationcast.operators.series import deduplicate_series
from stationcast.plans.ingest import parsed_payloads
from stationcast.runtime.local import run_concurrently
from stationcast.runtime.scratch import materialize
from stationcast.sources import archive
from stationcast.sources.cleaned import RawTable, SourceRecord, cleaned_table_name
from stationcast.sources.monthly import MonthlyTable
from stationcast.sources.tables import Output, read_observations

__all__ = ["refresh_cleaned_daily", "upsert_daily_observations"]


def store_observations(table: MonthlyTable, raw: DataFrame) -> None:
    """Initialise an observation table with the latest revision of each raw row, unless the table already exists."""
    if not table.version:
        deduplicated_df = deduplicate_series(raw, DAILY)
        table.replace(
            deduplicated_df.selectExpr(
                *DAILY.reading_types, "fetched_at", "'kept' AS action", "1 AS version"
            )
        )


def merge_observations(table: MonthlyTable, incoming_df: DataFrame) -> DataFrame:
    """Upsert one row per city and time into ``table``, rewriting only the affected monthly partitions.

    Returns the full reloaded table, with the ``action`` that this merge took on each row.
    """
    partitions = table.parts_of(incoming_df)
    merged_df = upsert_downloads(
        table.read(partitions).drop("action", "version"), incoming_df
    )
    table.replace(merged_df.withColumn("version", F.lit(table.version + 1)), partitions)
    action = F.when(F.col("version") == table.version, F.col("action")).otherwise(
        "kept"
    )
    return table.read().withColumn("action", action).drop("version")


def upsert_daily_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archive's daily readings into the stored observations, keeping the latest download per key."""
    table = MonthlyTable(spark, Output(spark, output_dir).path("daily_observations"))
    _, parsed_df = run_concurrently(
        spark,
        partial(store_observations, table, read_observations(spark, data_dir, DAILY)),
        partial(parsed_payloads, spark, data_dir, DAILY),
    )
    return merge_observations(table, archive.deduplicate_readings(parsed_df, DAILY))


def refresh_cleaned(
    table: MonthlyTable, raw: DataFrame, source: SourceRecord | None = None
) -> DataFrame:
    """Incrementally sync ``table`` with the cleaned ``raw`` rows, and return the changed rows.

    A row count and checksum of each city's raw rows are committed together with the table's data, so
    changes are detected regardless of fetch time. Only changed cities are reprocessed, each in full,
    because one new value can affect a gap that began much earlier. Only changed monthly partitions are
    rewritten. ``source`` identifies, for downstream readers, the files whose full contents make up ``raw``.
    """
    # xxhash64 skips nulls, so hash the null indicators too.
    row_hash = F.xxhash64(
        *DAILY.cleaned_columns, "fetched_at", *map(F.isnull, DAILY.measures)
    )
    checksum = F.sum(row_hash.cast("decimal(38)"))
    checksums = materialize(
        raw.groupBy("city").agg(F.count("*").alias("rows"), checksum.alias("checksum")),
        "checksums",
    )

    def save_progress() -> dict[str, str | SourceRecord | None]:
        path = posixpath.join("processed", uuid.uuid4().hex)
        checksums.write.parquet(posixpath.join(table.path, path))
        return {"processed": path, "source": source}

    if not table.version:
        table.replace(clean(raw, DAILY), **save_progress())
        return table.read().withColumn("change", F.lit("inserted"))
    previous_checksums = table.spark.read.schema(checksums.schema).parquet(
        posixpath.join(table.path, table.note["processed"])
    )
    unmatched_df = (
        checksums.union(previous_checksums)
        .groupBy(*checksums.columns)
        .count()
        .filter("count = 1")
    )
    changed_cities = Lookup.computed(unmatched_df.select("city").distinct())
    if changed_cities.table.isEmpty():
        if source and source["fingerprint"] != (table.note.get("source") or {}).get(
            "fingerprint"
        ):
            table.append(table.read(()), **save_progress())
        return compute_changes(table.read(()), table.read(()))
    filter_affected = partial(
        changed_cities.join, on=["city"], spread_by=["time"], how="left_semi"
    )
    changes = materialize(
        compute_changes(
            filter_affected(table.read()), clean(filter_affected(raw), DAILY)
        ),
        "changes",
    )
    partitions = table.parts_of(changes)
    table.replace(
        apply_changes(table.read(partitions), changes), partitions, **save_progress()
    )
    return changes


def refresh_cleaned_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Refresh the stored cleaned table, and return the inserted, updated and deleted rows.

    If the table doesn't exist yet, it is first initialised from the rows fetched before ``first_load_before``.
    """
    raw = RawTable.open(spark, data_dir, DAILY)
    output = Output(spark, output_dir)
    table = MonthlyTable(spark, output.path(cleaned_table_name(DAILY)))
    if not table.version:
        refresh_cleaned(
            table,
            raw.rows.filter(F.col("fetched_at") < time_literal(first_load_before)),
        )
    return refresh_cleaned(table, raw.rows, raw.record_in(output))
