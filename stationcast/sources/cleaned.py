"""Persisted cleaned tables, which let downstream jobs skip cleaning while they are up to date.

Each table is stored with a record of its raw source files. Every read compares that record with the current
file listing, without opening any raw files. If files were only added, the cities they contain are recomputed
and the stored rows are reused for all others. Any other change triggers a full recompute.
"""

import logging
import posixpath
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.grains import Grain
from stationcast.operators.cleaning import clean
from stationcast.operators.lookup import Lookup, join_large
from stationcast.runtime import files
from stationcast.runtime.scratch import materialize
from stationcast.runtime.stages import file_listing, listing_fingerprint
from stationcast.sources.monthly import MonthlyTable
from stationcast.sources.tables import (
    Output,
    has_table,
    read_observations,
    read_table,
    table_path,
)

_log = logging.getLogger(__name__)

_YEAR_PARTITION = "in_year"

# The raw table's directory, the fingerprint of its files, and the relative path of the saved file listing.
type SourceRecord = dict[str, str]


def cleaned_table_name(grain: Grain) -> str:
    return f"cleaned_{grain.name}"


def _source_record_path(folder: str, grain: Grain) -> str:
    """Return the source record's path. It is inside the table directory, so overwriting the table removes it."""
    return posixpath.join(table_path(folder, cleaned_table_name(grain)), "_source.json")


@dataclass(frozen=True)
class RawTable:
    """A grain's raw ``rows`` and file listing. Listing precedes reading, so a file added in between counts as new."""

    folder: str
    grain: Grain
    listing: DataFrame
    rows: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str, grain: Grain) -> "RawTable":
        listing_df = file_listing(
            spark, table_path(folder, f"{grain.name}_observations")
        )
        return cls(
            files.qualify_path(spark, folder),
            grain,
            listing_df,
            read_observations(spark, folder, grain),
        )

    @cached_property
    def fingerprint(self) -> str:
        return listing_fingerprint(self.listing)

    def record_in(self, output: Output) -> SourceRecord:
        """Save the file listing next to the cleaned table about to be built, and return its source record."""
        relative_path = posixpath.join(
            f"{cleaned_table_name(self.grain)}_sources", uuid.uuid4().hex
        )
        self.listing.write.parquet(output.path(relative_path))
        return {
            "folder": self.folder,
            "fingerprint": self.fingerprint,
            "listing": relative_path,
        }

    def files_added_since(self, previous_listing_df: DataFrame) -> list[str] | None:
        """Return the paths of new files, or None if any previously listed file was modified or removed.

        Collecting the paths is safe because the driver already holds them.
        """
        if not join_large(
            previous_listing_df, self.listing, previous_listing_df.columns, "left_anti"
        ).isEmpty():
            return None
        return [
            row.path
            for row in join_large(
                self.listing, previous_listing_df, ["path"], "left_anti"
            ).collect()
        ]


def write_cleaned(
    df: DataFrame, grain: Grain, output: Output, source: SourceRecord | None = None
) -> DataFrame:
    """Write the cleaned table partitioned by year, so that a filter on ``time`` can skip other years' files."""
    stored = output.write(
        cleaned_table_name(grain),
        df.withColumn(_YEAR_PARTITION, F.year("time")),
        [_YEAR_PARTITION],
    ).drop(_YEAR_PARTITION)
    if source:
        files.publish_json(
            output.spark, _source_record_path(output.folder, grain), source
        )
    return stored


def _read_stored_tables(
    spark: SparkSession, folder: str, grain: Grain
) -> list[tuple[DataFrame, SourceRecord]]:
    """Read the refresh and cleaning jobs' tables in ``folder``, each with its (possibly empty) source record."""
    refreshed_table = MonthlyTable(
        spark, posixpath.join(folder, cleaned_table_name(grain))
    )
    tables = (
        [(refreshed_table.read(), refreshed_table.note.get("source") or {})]
        if refreshed_table.version
        else []
    )
    if has_table(spark, folder, cleaned_table_name(grain)):
        path = _source_record_path(folder, grain)
        record = files.read_json(spark, path) if files.exists(spark, path) else {}
        tables.append(
            (
                read_table(spark, folder, cleaned_table_name(grain)).selectExpr(
                    *grain.cleaned_columns
                ),
                record,
            )
        )
    return tables


def _recompute_stale_cities(
    stored: DataFrame, previous_listing_df: DataFrame | None, raw: RawTable
) -> DataFrame:
    new_files = (
        None
        if previous_listing_df is None
        else raw.files_added_since(previous_listing_df)
    )
    if not new_files:
        _log.warning(
            "The cleaned %s table is not of the raw files in %s; cleaning all",
            raw.grain.name,
            raw.folder,
        )
        return materialize(clean(raw.rows, raw.grain), "cleaned-again")
    _log.warning(
        "%d raw %s files came after the cleaning; cleaning their cities again",
        len(new_files),
        raw.grain.name,
    )
    reader = stored.sparkSession.read.option(
        "basePath", table_path(raw.folder, f"{raw.grain.name}_observations")
    )
    new_rows_df = reader.schema(raw.rows.schema).parquet(*map(files.literal, new_files))
    stale_cities = Lookup.computed(new_rows_df.select("city").distinct())
    recomputed_df = materialize(
        clean(stale_cities.join(raw.rows, ["city"], ["time"], "left_semi"), raw.grain),
        "cleaned-again",
    )
    return stale_cities.join(stored, ["city"], ["time"], "left_anti").unionByName(
        recomputed_df
    )


def read_cleaned(spark: SparkSession, folder: str, grain: Grain) -> DataFrame | None:
    """Read the cleaned table in ``folder``, if any, recomputing stale rows without modifying the stored data.

    Staleness is checked against the raw table in ``folder``, falling back to the recorded source table.
    If neither exists, the stored rows are returned as is.
    """
    if not (tables := _read_stored_tables(spark, folder, grain)):
        return None
    stored, source_record = tables[0]
    candidate_dirs = (folder, *(record["folder"] for _, record in tables if record))
    source_dir = next(
        (
            path
            for path in candidate_dirs
            if has_table(spark, path, f"{grain.name}_observations")
        ),
        None,
    )
    if source_dir is None:
        return stored
    raw = RawTable.open(spark, source_dir, grain)
    for df, record in tables:
        if record and record["fingerprint"] == raw.fingerprint:
            return df
    listing_path = (
        posixpath.join(folder, source_record["listing"]) if source_record else None
    )
    has_listing = listing_path and files.exists(spark, listing_path)
    return _recompute_stale_cities(
        stored,
        (
            spark.read.schema(raw.listing.schema).parquet(listing_path)
            if has_listing
            else None
        ),
        raw,
    )
