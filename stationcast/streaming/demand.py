"""Streaming aggregation of request counts per station and day."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.lookup import Lookup, join_large
from stationcast.operators.requests import resolve_stations
from stationcast.runtime.scratch import materialize
from stationcast.sources.monthly import MonthlyTable
from stationcast.streaming.runner import is_batch_committed

# Maps each match kind to its count column.
MATCH_COUNT_COLUMNS = {
    "exact": "exact_matches",
    "partial": "partial_matches",
    "fallback": "fallbacks",
}


def _append_new_requests(
    requests: DataFrame, batch_id: int, folder: str
) -> MonthlyTable:
    """Append the batch's unseen requests with a non-null city to the history table and return the table.

    A duplicate can arrive arbitrarily late but has the same ``received_at``, so deduplication scans only
    the batch's date range and shuffles only the matching requests.
    """
    history = MonthlyTable(
        requests.sparkSession, posixpath.join(folder, "history"), time="received_at"
    )
    if not is_batch_committed(history, batch_id):
        new_requests = (
            requests.filter("city IS NOT NULL")
            .select("request_id", "received_at", "city")
            .distinct()
        )
        if history.version:
            history.compact()
            incoming = Lookup.computed(new_requests)
            date_range = incoming.table.selectExpr(
                "date(min(received_at))", "date(max(received_at))"
            ).first()
            pruned_history = history.read(history.parts_of(incoming.table)).filter(
                F.to_date("received_at").between(*date_range)
            )
            duplicates = incoming.select("request_id").join(
                pruned_history, ["request_id"], ["received_at"], "left_semi"
            )
            new_requests = join_large(
                incoming.table, duplicates, ["request_id"], "left_anti"
            )
        history.append(new_requests, batch=batch_id)
    return history


def _resolve_stations(
    request_counts: DataFrame, stations: DataFrame, folder: str
) -> Lookup:
    """Return a lookup from raw ``city`` to ``station`` and ``match_kind``, resolving only unseen values."""
    cache = MonthlyTable(
        request_counts.sparkSession, posixpath.join(folder, "resolved"), time=None
    )
    raw_cities = Lookup.computed(request_counts.select("city").distinct())

    def read_cached_matches() -> DataFrame:
        return raw_cities.join(cache.read(), ["city"], ["station"], "left_semi")

    unresolved = raw_cities.table
    if cache.version:
        unresolved = materialize(
            join_large(unresolved, read_cached_matches(), ["city"], "left_anti"),
            "texts",
        )
    if not cache.version or not unresolved.isEmpty():
        cache.compact()
        matched = resolve_stations(
            unresolved.withColumn("typed", F.col("city")), stations
        )
        cache.append(
            matched.selectExpr("typed AS city", "city AS station", "match_kind")
        )
    return Lookup.stored(read_cached_matches())


def open_demand_table(spark: SparkSession, folder: str) -> MonthlyTable:
    return MonthlyTable(spark, posixpath.join(folder, "demand"), time="received_date")


def apply_batch(
    stations: DataFrame, requests: DataFrame, batch_id: int, folder: str
) -> None:
    """Deduplicate requests against earlier batches and add the new ones to the stored counts."""
    demand = open_demand_table(requests.sparkSession, folder)
    if is_batch_committed(demand, batch_id):
        return
    history = _append_new_requests(requests, batch_id, folder)
    received_date = F.col("received_at").cast("date").alias("received_date")
    months = history.last_parts
    request_counts = (
        history.read_last()
        .groupBy("city", received_date)
        .agg(F.count("*").alias("requests"))
    )
    match_count_exprs = (
        f"IF(match_kind = '{kind}', requests, 0) AS {name}"
        for kind, name in MATCH_COUNT_COLUMNS.items()
    )
    matched = (
        _resolve_stations(request_counts, stations, folder)
        .join(request_counts, ["city"], ["received_date"])
        .filter("station IS NOT NULL")
    )
    counts = matched.selectExpr(
        "station AS city", "received_date", "requests", *match_count_exprs
    )
    if demand.version:
        counts = counts.unionByName(demand.read(months))
    totals = (
        F.sum(name).alias(name) for name in ("requests", *MATCH_COUNT_COLUMNS.values())
    )
    demand.replace(
        counts.groupBy("city", "received_date").agg(*totals), months, batch=batch_id
    )
