"""Parse raw responses from the readings archive: JSON bodies with a section of parallel arrays per grain."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.text import as_code, parse_time
from stationcast.grains import CODE_MEASURES, GRAINS, STATION_COLUMNS, Grain
from stationcast.operators.lookup import Lookup
from stationcast.operators.series import get_latest_records

ACCEPTED = "accepted"

# Spark's parser ignores trailing text after an object, so the body is wrapped in a two-element array. The second
# element holds a random sentinel (``_seal``) that a body cannot forge, which also names the array. Sections stay
# variants until validated. ``unread`` is the corrupt record column, set if even that fails, e.g. on a duplicate key.
_ENVELOPE_SCHEMA = "{seal} array<struct<hourly: variant, daily: variant, _seal: string>>, unread string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}
_SECTION_SCHEMA = "map<string, array<variant>>"


def _is_well_formed_sql(section: str, arrays: str) -> str:
    """Build a SQL predicate checking that the section is absent, null, or an object of equal-length arrays."""
    lengths = f"array_distinct(transform(map_values({arrays}), entries -> coalesce(array_size(entries), -1)))"
    has_equal_lengths = f"{arrays} IS NOT NULL AND size({lengths}) <= 1 AND NOT array_contains({lengths}, -1)"
    return f"({section} IS NULL OR is_variant_null({section}) OR {has_equal_lengths})"


def _is_unique_sql(section: str) -> str:
    """Build a SQL predicate checking that the section is not duplicated. Keys are parsed only if its name repeats."""
    keys = f"filter(json_object_keys(body), key -> key = '{section}')"
    return f"""(regexp_count(body, '"{section}"') <= 1 OR size({keys}) <= 1)"""


def _parse_section(grain: Grain) -> Column:
    """Parse the section into a struct of typed arrays: ``time`` and the grain's measures."""
    arrays = F.col(f"{grain.name}_arrays")
    times = F.transform(
        arrays["time"],
        lambda entry: parse_time(entry.try_cast("string"), grain.time_type),
    )
    # A plain cast would also coerce "12" and true to numbers.
    number_sql = "IF(schema_of_variant(entry) IN ('STRING', 'BOOLEAN'), NULL, try_cast(entry AS double))"
    measures = (
        F.expr(
            f"transform({grain.name}_arrays['{name}'], entry -> {number_sql}) AS {name}"
        )
        for name in grain.measures
    )
    return F.struct(times.alias("time"), *measures)


def parse_payloads(
    payloads_df: DataFrame, catalog: Lookup, grains: tuple[Grain, ...] = GRAINS
) -> DataFrame:
    """Validate and parse each payload. The result can be persisted so that the JSON is parsed only once.

    Adds the station columns and ``status``: the first match among 'http_error', 'unknown_city',
    'bad_json' and 'bad_section', otherwise 'accepted'. Accepted payloads get a column of typed
    arrays for each of ``grains`` and a null ``body``; rejected payloads keep their ``body``.
    """
    sentinel = f"seal_{uuid.uuid4().hex}"
    envelope = F.concat(
        F.lit(f'{{"{sentinel}":['), "body", F.lit(f',{{"_seal":"{sentinel}"}}]}}')
    )
    sections = {grain.name: f"get(json.{sentinel}, 0).{grain.name}" for grain in GRAINS}
    parsed_df = (
        catalog.join(payloads_df, ["city"], spread_by=["payload_id"])
        .withColumn(
            "json",
            F.from_json(
                envelope, _ENVELOPE_SCHEMA.format(seal=sentinel), _STRICT_JSON_OPTIONS
            ),
        )
        .withColumns(
            {
                f"{name}_arrays": F.expr(sql).try_cast(_SECTION_SCHEMA)
                for name, sql in sections.items()
            }
        )
    )
    checks = (
        f"{_is_well_formed_sql(sql, f'{name}_arrays')} AND {_is_unique_sql(name)}"
        for name, sql in sections.items()
    )
    well_formed = " AND ".join(["json.unread IS NULL", *checks])
    status = F.expr(f"""
        CASE WHEN NOT http_status <=> 200 THEN 'http_error'
             WHEN country IS NULL THEN 'unknown_city'
             WHEN get(json.{sentinel}, 0) IS NULL OR NOT get(json.{sentinel}, 1)._seal <=> '{sentinel}' THEN 'bad_json'
             WHEN NOT ({well_formed}) THEN 'bad_section'
             ELSE '{ACCEPTED}' END
        """)
    is_accepted = F.col("status") == ACCEPTED
    return parsed_df.withColumn("status", status).select(
        "payload_id",
        *STATION_COLUMNS,
        "fetched_at",
        "http_status",
        "status",
        F.when(~is_accepted, F.col("body")).alias("body"),
        *(
            F.when(is_accepted, _parse_section(grain)).alias(grain.name)
            for grain in grains
        ),
    )


def rejected_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected payloads in their original form, with the rejection reason in ``status``."""
    rejected_df = parsed_df.filter(F.col("status") != ACCEPTED)
    return rejected_df.select(
        "payload_id", "city", "fetched_at", "http_status", "body", "status"
    )


def reading_count(grain: Grain) -> Column:
    """Count the rows that :func:`readings` produces for a parsed payload."""
    return F.expr(f"bigint(coalesce(array_size(array_compact({grain.name}.time)), 0))")


def readings(parsed_df: DataFrame, grain: Grain) -> DataFrame:
    """Explode accepted payloads into one row per valid time, with its ``payload_id`` and ``position``."""
    exploded_df = parsed_df.selectExpr(
        "*", f"posexplode({grain.name}.time) AS (position, time)"
    ).filter("time IS NOT NULL")
    readings_df = exploded_df.selectExpr(
        *STATION_COLUMNS,
        f"'{grain.name}' AS data_type",
        "time",
        *(f"get({grain.name}.{name}, position) AS {name}" for name in grain.measures),
        "fetched_at",
        "payload_id",
        "position",
    )
    return readings_df.withColumns(
        {name: as_code(F.col(name)) for name in grain.measures if name in CODE_MEASURES}
    )


def deduplicate_readings(parsed_df: DataFrame, grain: Grain) -> DataFrame:
    """Keep the latest fetched reading per city and time, breaking ties by highest ``payload_id``, then ``position``."""
    latest_df = get_latest_records(
        readings(parsed_df, grain), newest_by=("fetched_at", "payload_id", "position")
    )
    return latest_df.drop("payload_id", "position")
