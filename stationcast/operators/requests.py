"""Resolve forecast requests to a station and the days and hours to forecast."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.calendar import is_on_the_hour
from stationcast.functions.text import parse_unpadded_date, normalize_search_text
from stationcast.grains import STATION_COLUMNS
from stationcast.operators.lookup import Lookup
from stationcast.operators.reshape import spread, union_all
from stationcast.runtime.local import run_concurrently

FORECAST_DAYS = 7
FORECAST_HOURS = 24

# Latest start date whose forecast week still ends in a four-digit year.
MAX_FIRST_DAY = "9999-12-25"


def match_station_names(search_terms: Lookup, stations: DataFrame) -> DataFrame:
    """Return the best ``station`` and its ``match_kind`` for each distinct ``text`` found in a station name.

    Exact matches rank above partial ones, and ties go to the lowest ordinal. To avoid a cross join,
    station names are exploded into substrings and equi-joined to the search terms. Substrings are
    generated only for lengths that occur among the terms, so the longest name bounds the number of lengths.
    """
    max_name_length = stations.agg(
        F.coalesce(F.max(F.length(F.lower("city"))), F.lit(0))
    ).scalar()
    lengths = (
        search_terms.table.filter(F.length("text") <= max_name_length)
        .agg(F.collect_set(F.length("text")))
        .first()[0]
    )
    lengths_sql = f"CAST(array({', '.join(map(str, lengths))}) AS array<int>)"
    station = F.struct(*STATION_COLUMNS).alias("station")
    names_df = spread(stations).select(
        F.lower("city").alias("name"), "ordinal", station
    )
    substrings_df = (
        names_df.withColumn("full", F.length("name"))
        .selectExpr(
            "*",
            f"explode(filter({lengths_sql}, size -> size BETWEEN 1 AND full OR size = full)) AS size",
        )
        .selectExpr("*", "explode(sequence(1, length(name) - size + 1)) AS start")
        .selectExpr(
            "substring(name, start, size) AS text",
            "size < length(name) AS is_partial",
            "ordinal",
            "station",
        )
    )

    def select_best_matches(candidates_df: DataFrame) -> DataFrame:
        return candidates_df.groupBy("text").agg(
            F.expr("min(struct(is_partial, ordinal, station)) AS best")
        )

    if search_terms.is_small:
        matches_df = select_best_matches(
            substrings_df.join(F.broadcast(search_terms.table), "text", "left_semi")
        )
    else:
        matches_df = select_best_matches(substrings_df).join(
            search_terms.table.hint("merge"), "text", "left_semi"
        )
    return matches_df.selectExpr(
        "text", "IF(best.is_partial, 'partial', 'exact') AS match_kind", "best.station"
    )


def resolve_stations(
    requests: DataFrame, stations: DataFrame, fallback: bool = True
) -> DataFrame:
    """Replace each request's free-text ``city`` with ``match_kind`` and the matching catalog station's columns.

    ``match_kind`` is 'exact' or 'partial', or 'invalid' for a null city. Text with no match gets the
    catalog's first station as 'fallback', or no station as 'unmatched' if ``fallback`` is disabled.
    Search terms are deduplicated before matching. ``requests`` is read twice.
    """
    normalized_df = requests.withColumn(
        "text", normalize_search_text(F.col("city"))
    ).drop("city")
    search_terms, first_station = run_concurrently(
        requests.sparkSession,
        partial(
            Lookup.computed,
            normalized_df.select("text").filter("text IS NOT NULL").distinct(),
        ),
        stations.orderBy("ordinal").first,
    )
    request_cols = [name for name in requests.columns if name != "city"]
    matched_df = Lookup.computed(match_station_names(search_terms, stations)).join(
        normalized_df, ["text"], spread_by=request_cols
    )
    is_valid = F.col("text").isNotNull()
    default_match_kind = F.when(
        is_valid, "fallback" if fallback else "unmatched"
    ).otherwise("invalid")
    default_station = first_station.asDict() if first_station and fallback else {}
    station_cols = (
        F.coalesce(
            F.col(f"station.{name}"), F.when(is_valid, F.lit(default_station.get(name)))
        ).alias(name)
        for name in STATION_COLUMNS
    )
    return matched_df.select(
        *request_cols,
        F.coalesce("match_kind", default_match_kind).alias("match_kind"),
        *station_cols,
    )


def first_day() -> Column:
    """Return the requested start date, defaulting to the day after receipt. Unparseable or out-of-range dates are null."""
    target_date = parse_unpadded_date(F.col("target_time"))
    next_day = F.date_add(F.col("received_at").cast("date"), 1)
    return F.when(F.col("target_time").isNull(), next_day).when(
        target_date <= F.lit(MAX_FIRST_DAY).cast("date"), target_date
    )


def with_cutoffs(requests: DataFrame) -> DataFrame:
    """Add ``first_day`` and the exclusive ``daily_cutoff`` and ``hourly_cutoff`` for a forecast's input readings.

    A reading is eligible only if it precedes both the request time and the forecast start date.
    """
    dated_df = requests.withColumn("first_day", first_day())
    cutoff_time = F.least("received_at", F.col("first_day").cast("timestamp_ntz"))
    daily_cutoff = cutoff_time.cast("date")
    hours = F.hour(cutoff_time) + (~is_on_the_hour(cutoff_time)).cast("int")
    hourly_cutoff = daily_cutoff.cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), hours
    )
    return dated_df.withColumns(
        {"daily_cutoff": daily_cutoff, "hourly_cutoff": hourly_cutoff}
    )


def asof_join_readings(cutoffs_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Add ``origin_time`` to each distinct (city, before): the time of the city's latest earlier reading, if any.

    Uses a union and a time-ordered window instead of a range join. Times must be dates or on-the-hour
    timestamps, which bounds the number of rows per city.
    """
    observed_df = readings_df.selectExpr("city", "time AS before", "time AS observed")
    window = Window.partitionBy("city").orderBy("before", F.asc_nulls_first("observed"))
    merged_df = union_all([cutoffs_df, observed_df]).withColumn(
        "origin_time", F.max("observed").over(window)
    )
    return merged_df.filter("observed IS NULL").drop("observed")


def explode_forecast_steps(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per forecast day and hour, or one 'rejected' row if its date is invalid."""
    steps = [("daily", day, 24 * day) for day in range(FORECAST_DAYS)]
    steps += [("hourly", hour, hour) for hour in range(FORECAST_HOURS)]
    structs_sql = ", ".join(
        f"struct('{kind}', {step}, {hours})" for kind, step, hours in steps
    )
    steps_sql = (
        f"IF(first_day IS NULL, array(struct('rejected', 0, 0)), array({structs_sql}))"
    )
    return (
        requests.withColumn("first_day", first_day())
        .selectExpr(
            "request_id", "first_day", f"inline({steps_sql}) AS (kind, step, hours)"
        )
        .selectExpr(
            "request_id",
            "kind",
            "step",
            "CAST(first_day AS timestamp_ntz) + make_dt_interval(0, hours) AS time",
        )
    )
