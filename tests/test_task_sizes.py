"""Tests that cleaning scales by adding tasks, keeping the number of rows per task bounded."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stationcast.grains import HOURLY
from stationcast.operators import reshape, series
from stationcast.operators.gaps import fill_gaps
from tests.builders import FETCHED_AT, hour, table


@pytest.mark.parametrize(
    ("stations", "readings"), [(200, 11), (1, 2201)], ids=["ordinary", "busy"]
)
def test_gap_filling_bounds_rows_per_task(spark, monkeypatch, stations, readings):
    monkeypatch.setattr(series, "BUSY_ROWS", 60)
    monkeypatch.setattr(reshape, "TASK_ROWS", 100)
    keys = [
        (f"c{city_index}", n) for city_index in range(stations) for n in range(readings)
    ]
    rows = [
        (city, hour(24 * n), FETCHED_AT, None if n % 2 else float(n))
        for city, n in keys
    ]
    raw_df = table(
        spark,
        rows,
        "city string, time timestamp_ntz, fetched_at timestamp_ntz, x double",
    )
    filled_df = series.deduplicate_series(
        raw_df, HOURLY, lambda df, spec: fill_gaps(df, spec, interpolate=["x"])
    )
    actual = filled_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.city, row.time, row.x) for row in actual) == sorted(
        (city, hour(24 * n), n) for city, n in keys
    )
    assert max(Counter(row.task for row in actual).values()) <= 2 * reshape.TASK_ROWS
