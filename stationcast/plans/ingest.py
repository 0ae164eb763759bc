"""Jobs that ingest archive payloads and downloaded CSV files, and export readings as CSV."""

import logging
import math
from collections.abc import Iterator
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.grains import DAILY, GRAINS, HOURLY, Grain
from stationcast.operators.cleaning import nullify_non_finite
from stationcast.operators.lookup import Lookup
from stationcast.operators.reshape import spread, union_all, union_labelled
from stationcast.operators.series import Series, deduplicate_series
from stationcast.plans.inputs import union_grains
from stationcast.runtime import files
from stationcast.runtime.local import run_concurrently
from stationcast.runtime.scratch import materialize, temporary_tables
from stationcast.sources import archive, ledger, station_csv
from stationcast.sources.tables import (
    INPUT_COLUMNS,
    Output,
    read_catalog,
    read_observations,
    read_table,
    table_path,
)

__all__ = [
    "export_station_csv",
    "ingest_daily_archive",
    "ingest_hourly_archive",
    "load_archive",
    "load_csv_folder",
    "load_daily_csv_files",
    "load_hourly_csv_files",
    "resume_archive_ingest",
    "union_daily_sources",
]

_log = logging.getLogger(__name__)

# Target on-disk size of the archive payloads in one ingest batch (wave).
INGEST_BATCH_BYTES = 32 * 2**30

_SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def parsed_payloads(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    """Validate all archive payloads, parse the section for ``grain``, and materialize the result."""
    payloads_df = spread(read_table(spark, data_dir, "archive_payloads"))
    return materialize(
        archive.parse_payloads(payloads_df, read_catalog(spark, data_dir), (grain,)),
        "payloads",
    )


def _write_readings(parsed: DataFrame, grain: Grain, output: Output) -> None:
    readings_df = station_csv.repartition_by_time_range(
        archive.deduplicate_readings(parsed, grain)
    )
    station_csv.write_per_station(
        readings_df, grain, output.path(grain.name), keep_other_stations=True
    )


def _ingest_archive(
    spark: SparkSession, data_dir: str, grain: Grain, output_dir: str | None
) -> DataFrame:
    output = Output(spark, output_dir)
    parsed = parsed_payloads(spark, data_dir, grain)
    run_concurrently(
        spark,
        partial(_write_readings, parsed, grain, output),
        partial(output.write, "rejected_payloads", archive.rejected_payloads(parsed)),
    )
    return archive.deduplicate_readings(parsed, grain).drop("fetched_at")


def ingest_daily_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse archive payloads into one daily reading per city and day, written as CSV per city.

    Deduplication keeps the entire row from the latest download. Invalid payloads are quarantined with the reason.
    """
    return _ingest_archive(spark, data_dir, DAILY, output_dir)


def ingest_hourly_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse archive payloads into one hourly reading per city and timestamp, written as CSV per city."""
    return _ingest_archive(spark, data_dir, HOURLY, output_dir)


def _reading_count() -> Column:
    return sum(archive.reading_count(grain) for grain in GRAINS)


def _write_in_groups(
    parsed: DataFrame, output: Output
) -> Iterator[tuple[DataFrame, str | None]]:
    """Write both grains, yielding each group of cities and its error, if any, as soon as its outcome is final.

    A group that fails to write is bisected by city hash until every failing city is isolated.
    Before a city is marked as failed, a probe checks that the target is writable; a probe error aborts the batch.
    """
    city_hash = F.xxhash64("city")
    pending_groups = [parsed]
    while pending_groups:
        group_df = pending_groups.pop()
        try:
            if not (non_empty_df := group_df.filter(_reading_count() > 0)).isEmpty():
                run_concurrently(
                    output.spark,
                    *(
                        partial(_write_readings, non_empty_df, grain, output)
                        for grain in GRAINS
                    ),
                )
        except _SPARK_EXCEPTIONS as exc:
            min_hash, max_hash, city = group_df.agg(
                F.min(city_hash), F.max(city_hash), F.min("city")
            ).first()
            if min_hash < max_hash:
                mid_hash = (min_hash + max_hash) // 2
                pending_groups += [
                    parsed.filter(city_hash.between(mid_hash + 1, max_hash)),
                    parsed.filter(city_hash.between(min_hash, mid_hash)),
                ]
                continue
            probes = (
                partial(station_csv.probe, output.spark, output.path(grain.name))
                for grain in GRAINS
            )
            run_concurrently(output.spark, *probes)
            _log.error(
                "City %r could not be written; it stays pending", city, exc_info=exc
            )
            yield group_df, " ".join(str(exc).splitlines()[:2])
        else:
            yield group_df, None


def _load_batch(
    payloads_df: DataFrame, catalog: Lookup, output: Output, ledger_dir: str
) -> None:
    """Write both grains for a batch of cities, recording each group in the ledger immediately after its write."""
    with temporary_tables(output.spark):
        parsed = materialize(archive.parse_payloads(payloads_df, catalog), "payloads")
        for group_df, error in _write_in_groups(parsed, output):
            is_done = (F.sum(_reading_count()) > 0) & (error is None)
            entries_df = group_df.groupBy("city").agg(
                F.when(is_done, ledger.DONE).otherwise(ledger.FAILED).alias("status"),
                F.count("*").alias("payloads"),
                F.count_if(F.col("status") != archive.ACCEPTED).alias("rejected"),
                F.lit(error).cast("string").alias("error"),
            )
            ledger.record(entries_df, ledger_dir)


def _estimate_batch_count(spark: SparkSession, data_dir: str) -> int:
    return max(
        2,
        math.ceil(
            files.size(spark, table_path(data_dir, "archive_payloads"))
            / INGEST_BATCH_BYTES
        ),
    )


def _load_pending(
    spark: SparkSession,
    data_dir: str,
    output: Output,
    ledger_dir: str,
    waves: int,
    last: int,
) -> None:
    """Load the first ``last`` batches, skipping cities marked as done in the ledger."""
    completed_df = (
        ledger.read_latest_entries(spark, ledger_dir)
        .filter(F.col("status") == ledger.DONE)
        .select("city")
    )
    completed_lookup, catalog = run_concurrently(
        spark,
        partial(Lookup.computed, completed_df),
        partial(read_catalog, spark, data_dir),
    )
    payloads_df = read_table(spark, data_dir, "archive_payloads").select(
        *INPUT_COLUMNS["archive_payloads"]
    )
    scheduled_df = payloads_df.withColumn(
        "wave", F.pmod(F.xxhash64("city"), F.lit(waves))
    ).filter(F.col("wave") < last)
    failures = []
    with temporary_tables(spark):
        pending_df = materialize(
            completed_lookup.join(scheduled_df, ["city"], ["payload_id"], "left_anti"),
            "pending",
            ["wave"],
        )
        for batch_id in sorted(pending_df.agg(F.collect_set("wave")).first()[0]):
            try:
                _load_batch(
                    spread(pending_df.filter(F.col("wave") == batch_id)),
                    catalog,
                    output,
                    ledger_dir,
                )
            except _SPARK_EXCEPTIONS as exc:
                _log.exception("Wave %d failed; its cities stay pending", batch_id)
                failures.append(exc)
    if failures:
        raise RuntimeError(
            f"{len(failures)} of {waves} waves failed; run again to retry them"
        ) from failures[0]


def load_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
    waves: int | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Load both grains for every city not marked as done in the ledger, and return a status report for all cities.

    ``waves`` is the number of batches, by default sized to about ``INGEST_BATCH_BYTES`` each, so an interruption
    loses at most one batch. Partially written cities are overwritten. Cities that fail to write or have no usable
    payloads are marked as failed and retried on the next run. ``stop_after`` ends the run after that many batches.
    """
    output = Output(spark, output_dir)
    waves = waves or _estimate_batch_count(spark, data_dir)
    ledger_dir = ledger_dir or output.path("ledger")
    _load_pending(
        spark,
        data_dir,
        output,
        ledger_dir,
        waves,
        waves if stop_after is None else stop_after,
    )
    count_dfs = [
        ledger.read_latest_entries(spark, ledger_dir).selectExpr(
            "*", "0L AS hourly_rows", "0L AS daily_rows"
        )
    ]
    for grain in GRAINS:
        if files.exists(spark, output.path(grain.name)):
            written_df = station_csv.read_per_station(
                spark, grain, output.path(grain.name)
            )
            count_dfs.append(written_df.selectExpr("city", f"1L AS {grain.name}_rows"))
    count_columns = ("payloads", "rejected", "hourly_rows", "daily_rows")
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns
    )
    city_totals_df = (
        union_all(count_dfs)
        .groupBy("city")
        .agg(F.max("status").alias("recorded"), *sum_exprs)
    )
    is_done = f"recorded = '{ledger.DONE}' AND hourly_rows + daily_rows > 0"
    return city_totals_df.selectExpr(
        "city",
        f"IF({is_done}, '{ledger.DONE}', '{ledger.FAILED}') AS status",
        *count_columns,
    )


def resume_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Load the archive in two passes: stop after half the batches, then resume from the ledger."""
    output = Output(spark, output_dir)
    batch_count = _estimate_batch_count(spark, data_dir)
    ledger_dir = ledger_dir or output.path("ledger")
    _load_pending(
        spark, data_dir, output, ledger_dir, batch_count, last=batch_count // 2
    )
    return load_archive(spark, data_dir, output.folder, ledger_dir, batch_count)


def _write_parsed_lines(parsed: DataFrame, grain: Grain, output: Output) -> DataFrame:
    lines_df = materialize(parsed, "lines")
    readings_df, _ = run_concurrently(
        output.spark,
        partial(
            output.write, f"{grain.name}_readings", station_csv.accepted_lines(lines_df)
        ),
        partial(
            output.write,
            f"rejected_{grain.name}_lines",
            station_csv.rejected_lines(lines_df),
        ),
    )
    return readings_df


def load_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grain: Grain = DAILY,
) -> DataFrame:
    """Load a directory of station CSV files into one typed table, quarantining invalid lines."""
    parsed = station_csv.parse_lines(station_csv.read_lines(spark, data_dir), grain)
    return _write_parsed_lines(parsed, grain, Output(spark, output_dir))


def _load_downloads(
    spark: SparkSession, data_dir: str, grain: Grain, output_dir: str | None
) -> DataFrame:
    output = Output(spark, output_dir)
    downloads_df = read_table(spark, data_dir, "station_csv_files").filter(
        F.col("grain") == grain.name
    )
    landing_dir = output.path(f"{grain.name}_landing")
    with_names = station_csv.land_files(downloads_df, landing_dir)
    parsed = station_csv.parse_lines(
        station_csv.read_lines(spark, landing_dir), grain, with_names
    )
    return _write_parsed_lines(parsed, grain, output)


def load_daily_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the downloaded daily CSV files and load them into one table, allowing for differing headers."""
    return _load_downloads(spark, data_dir, DAILY, output_dir)


def load_hourly_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the downloaded hourly CSV files and load them into one table, allowing for differing headers."""
    return _load_downloads(spark, data_dir, HOURLY, output_dir)


def union_daily_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all stored and archived daily readings by column name, with a ``source`` column for lineage."""
    archive_df = archive.readings(parsed_payloads(spark, data_dir, DAILY), DAILY).drop(
        "position"
    )
    return union_labelled(
        "source",
        {"stored": read_observations(spark, data_dir, DAILY), "archive": archive_df},
    )


def export_station_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest readings as CSV per grain and city, and return a manifest built from the written files."""
    output = Output(spark, output_dir)

    def repartition_for_export(df: DataFrame, series: Series) -> DataFrame:
        return station_csv.repartition_by_time_range(df) if series.block_span else df

    def export_grain(grain: Grain) -> None:
        readings_df = deduplicate_series(
            read_observations(spark, data_dir, grain), grain, repartition_for_export
        )
        station_csv.write_per_station(
            nullify_non_finite(readings_df, grain.measures),
            grain,
            output.path(grain.name),
        )

    def build_manifest(grain: Grain) -> DataFrame:
        null_count_expr = " + ".join(f"int({name} IS NULL)" for name in grain.measures)
        return (
            station_csv.read_per_station(spark, grain, output.path(grain.name))
            .groupBy("city")
            .agg(
                F.count("*").alias("row_count"),
                F.sum(F.expr(null_count_expr)).alias("empty_cells"),
                F.min("time").cast("timestamp_ntz").alias("first_time"),
                F.max("time").cast("timestamp_ntz").alias("last_time"),
            )
        )

    run_concurrently(spark, *(partial(export_grain, grain) for grain in GRAINS))
    return union_grains(build_manifest)
