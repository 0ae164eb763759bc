"""Read downloaded station CSV files with varying headers, and export per-station CSV files."""

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.text import (
    as_code,
    csv_fields,
    folder_name,
    parse_number,
    parse_time,
)
from stationcast.grains import Grain
from stationcast.operators.lookup import Lookup
from stationcast.operators.reshape import spread, estimate_task_count
from stationcast.runtime import files
from stationcast.runtime.session import batched_file_listing
from stationcast.sources.tables import to_schema_ddl

STATION_FOLDER = "station"

# Adds ``file_name`` to a DataFrame with one row per ``path``.
FileNameResolver = Callable[[DataFrame], DataFrame]

# RFC 4180 quoting, with whitespace preserved and microsecond-precision timestamps.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def repartition_by_time_range(rows: DataFrame) -> DataFrame:
    """Range-partition by city and time, so that a large station is split across several tasks."""
    return rows.repartitionByRange(estimate_task_count(rows), "city", "time")


def write_per_station(
    rows: DataFrame, grain: Grain, folder: str, keep_other_stations: bool = False
) -> None:
    """Write readings as CSV partitioned by station, overwriting each station's existing files.

    Each file is sorted by time. After :func:`repartition_by_time_range`, a station's file names sort by time too.
    """
    (
        rows.selectExpr(*grain.reading_types)
        .withColumn(STATION_FOLDER, folder_name(F.col("city")))
        .sortWithinPartitions(STATION_FOLDER, "time")
        .write.mode("overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_stations else "static"
        )
        .options(**_CSV_OPTIONS)
        .partitionBy(STATION_FOLDER)
        .csv(folder)
    )


def probe(spark: SparkSession, folder: str) -> None:
    """Check that ``folder`` is writable by having an executor write a dummy row. Raises if the write fails.

    The row goes to a new subdirectory that readers ignore, and only that subdirectory is deleted afterwards.
    """
    probe_path = posixpath.join(folder, f"_probe-{uuid.uuid4().hex}")
    spark.range(0, 1, numPartitions=1).write.csv(probe_path)
    fs, hadoop_path = files.locate(spark, probe_path)
    fs.delete(hadoop_path, True)


def read_per_station(spark: SparkSession, grain: Grain, folder: str) -> DataFrame:
    """Read the output of :func:`write_per_station`, failing on a header mismatch or a malformed line."""
    reader = spark.read.schema(
        to_schema_ddl(grain.reading_types | {STATION_FOLDER: "string"})
    )
    with batched_file_listing(spark):
        df = reader.options(
            **_CSV_OPTIONS, multiLine="true", enforceSchema="false", mode="FAILFAST"
        ).csv(folder)
    # Names are never null, but the CSV reader parses empty strings as null.
    return df.drop(STATION_FOLDER).fillna("")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty lines of all files under ``folder``, each with its file's ``path``.

    ``place`` is the sort key for lines within a file, even when the file is split across tasks.
    """
    with batched_file_listing(spark):
        text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    lines = text_df.selectExpr(
        "_metadata.file_path AS path",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        r"regexp_replace(value, r'\A\x{FEFF}|\r\z', '') AS line",
    )
    return lines.filter("line <> ''")


def named_by_path(files: DataFrame) -> DataFrame:
    """Add ``file_name``, the URL-decoded basename of each ``path``."""
    return files.withColumn(
        "file_name",
        F.expr("url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"),
    )


def land_files(downloads_df: DataFrame, folder: str) -> FileNameResolver:
    """Write each download's ``content`` to a file, and return a resolver for the original file names.

    ``file_name`` is arbitrary input and may not be a valid path, so each file gets a subdirectory derived from it.
    """
    keyed_df = downloads_df.withColumn("download", folder_name(F.col("file_name")))
    spread(keyed_df.select("download", "content")).write.mode("overwrite").partitionBy(
        "download"
    ).text(folder)

    def resolve_file_names(files: DataFrame) -> DataFrame:
        landed_df = files.withColumn(
            "download", F.regexp_extract("path", "/download=([^/]+)/[^/]+$", 1)
        )
        return landed_df.join(keyed_df.select("download", "file_name"), "download")

    return resolve_file_names


def _parse_field(text: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return F.nullif(text, F.lit(""))
    if sql_type == "double":
        return parse_number(text)
    return (
        as_code(parse_number(text)) if sql_type == "int" else parse_time(text, sql_type)
    )


def parse_lines(
    lines: DataFrame, grain: Grain, resolve_file_names: FileNameResolver = named_by_path
) -> DataFrame:
    """Parse each line into typed columns, mapping fields by the names in its file's header.

    Spark's CSV reader maps all files by position, which would silently mix up reordered columns.
    Pass the result to :func:`accepted_lines` and :func:`rejected_lines`; the rejection reasons are
    'field_count', 'no_city' and 'bad_time'. ``lines`` is scanned twice.
    """
    types = grain.reading_types
    headers_df = resolve_file_names(
        lines.groupBy("path").agg(F.min_by("line", "place").alias("header"))
    )
    layouts_df = headers_df.withColumn("names", csv_fields(F.col("header"))).selectExpr(
        "path",
        "file_name",
        "header",
        "size(names) AS width",
        *(f"int(array_position(names, '{name}')) - 1 AS {name}_at" for name in types),
    )
    records_df = (
        Lookup.computed(layouts_df)
        .join(lines.drop("place"), ["path"], spread_by=["line"], how="inner")
        .withColumn("fields", csv_fields(F.col("line")))
        .withColumns(
            {
                name: _parse_field(F.expr(f"get(fields, {name}_at)"), sql_type)
                for name, sql_type in types.items()
            }
        )
    )
    reason = F.expr("""
        CASE WHEN size(fields) <> width THEN 'field_count'
             WHEN city IS NULL THEN 'no_city'
             WHEN time IS NULL THEN 'bad_time' END
        """)
    validated_df = records_df.withColumn("reason", reason)
    return validated_df.selectExpr(
        "file_name",
        *types,
        "reason",
        "IF(reason IS NULL, NULL, line) AS line",
        "line = header AS is_header",
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason", "line", "is_header")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return (file_name, reason, line) for each rejected line. Headers are included only where repeated."""
    columns = ["file_name", "reason", "line"]
    header_counts_df = parsed_df.filter("is_header").groupBy(*columns).count()
    repeated_headers_df = header_counts_df.withColumn(
        "copy", F.expr("explode(array_repeat(0, int(count) - 1))")
    )
    return (
        parsed_df.filter("reason IS NOT NULL AND NOT is_header")
        .select(*columns)
        .union(repeated_headers_df.select(*columns))
    )
