"""Tests that gap filling and windows match a sequential reference, however each series is partitioned."""

from collections import Counter
from itertools import accumulate

import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from stationcast.grains import HOURLY
from stationcast.operators import series as series_module
from stationcast.operators.gaps import fill_gaps
from stationcast.operators.samples import map_samples
from stationcast.operators.series import (
    BLOCK,
    POSITION,
    Series,
    deduplicate_series,
    with_row_number,
)
from stationcast.operators.windows import Windows
from stationcast.sources.tables import read_observations
from tests.builders import day, hour, table
from tests.support import Expected, assert_same_rows, column

WHOLE = Series(block_span=None)
IN_BLOCKS = Series(block_span=1)

# One city's readings as (hours since the previous reading, value) pairs. Values are often null.
STEPS = st.lists(
    st.tuples(st.integers(1, 60), st.none() | st.integers(-50, 50)),
    min_size=1,
    max_size=30,
)


@pytest.mark.parametrize("series", [WHOLE, IN_BLOCKS])
def test_gaps_are_filled_by_position_not_by_elapsed_time(spark, series):
    values = zip((0, 1, 2, 30, 31, 90), (None, 1, None, None, 7, None))
    df = table(
        spark,
        [("A", day(n), x, x) for n, x in values],
        "city string, time date, x double, code int",
    )
    filled_df = fill_gaps(df, series, interpolate=["x"], carry=["code"])
    assert column(filled_df, "x") == [1, 1, 3, 5, 7, 7]
    assert column(filled_df, "code") == [1, 1, 1, 1, 7, 7]


@given(st.lists(STEPS, min_size=8, max_size=12))
@example(
    [
        [(1, None)] * 3,
        [(30, 5)],
        [(30, None), (30, None), (30, 2), (1, None), (50, None), (50, 9)],
    ]
)
def test_gap_filling_across_blocks_matches_pandas_per_city(spark, cities):
    rows, expected_dfs = [], []
    for city_index, steps in enumerate(cities):
        times = [hour(offset - 100) for offset in accumulate(step for step, _ in steps)]
        rows += [
            (f"c{city_index}", time, value, value)
            for time, (_, value) in zip(times, steps)
        ]
        values = pd.Series([value for _, value in steps], dtype=float)
        filled_columns = {
            "x": values.interpolate(limit_direction="both"),
            "y": values.ffill().bfill(),
        }
        expected_dfs.append(
            pd.DataFrame({"city": f"c{city_index}", "time": times, **filled_columns})
        )
    raw_df = table(
        spark, rows[::-1], "city string, time timestamp_ntz, x double, y double"
    )
    assert_same_rows(
        fill_gaps(raw_df, IN_BLOCKS, interpolate=["x"], carry=["y"]),
        pd.concat(expected_dfs),
    )


def test_rows_are_numbered_across_blocks(spark):
    df = table(
        spark,
        [(city, hour(7 * n)) for n in range(-9, 9) for city in "AB"],
        "city string, time timestamp_ntz",
    )
    assert column(with_row_number(df, IN_BLOCKS).where("city = 'B'"), POSITION) == list(
        range(1, 19)
    )


def test_burst_of_readings_is_split_across_blocks(spark, as_if_huge):
    times = [hour(n * 1e-7) for n in range(1000)] + [
        hour(24 * n) for n in range(1, 100)
    ]
    df = table(
        spark, [("A", time) for time in times], "city string, time timestamp_ntz"
    )
    blocks = column(Series().fitted_to(df).with_blocks(df), BLOCK)
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) <= series_module.BUSY_ROWS


def test_deduplicates_when_skewed_station_count_exceeds_limit(
    spark, awkward_dir, as_if_huge, monkeypatch
):
    monkeypatch.setattr(series_module, "MAX_LISTED", 1)
    latest_df = deduplicate_series(
        read_observations(spark, awkward_dir, HOURLY), HOURLY
    )
    assert_same_rows(latest_df, Expected(awkward_dir).table("latest_hourly_rows"))


@pytest.mark.parametrize("series", [WHOLE, IN_BLOCKS])
@pytest.mark.parametrize(("length", "horizon"), [(1, 0), (7, 1), (24, 13)])
def test_windows_match_slices_of_each_series(
    spark, as_if_huge, series, length, horizon
):
    sizes = {
        "long": 95,
        "just enough": length + horizon,
        "one short": length + horizon - 1,
    }
    rows = [(city, hour(n * n), n) for city, size in sizes.items() for n in range(size)]
    windows = Windows(
        table(spark, rows, "city string, time timestamp_ntz, n int"),
        series,
        length,
        horizon,
    )
    expected_rows = [
        {
            "city": city,
            "time": hour(n * n),
            "inputs": list(range(n - horizon + 1))[-length:],
            "target": n,
        }
        for city, size in sizes.items()
        for n in range(length + horizon - 1, size)
    ]
    assert_same_rows(
        windows.select({"inputs": windows.history("n"), "target": windows.target("n")}),
        expected_rows,
    )


def test_rejects_zero_length_window(spark):
    with pytest.raises(ValueError, match="length"):
        Windows(spark.range(1), WHOLE, length=0)


def test_map_samples_requires_one_output_row_per_sample(spark):
    samples_df = spark.sql(
        "SELECT id, array(id, 2 * id) AS inputs FROM range(0, 4, 1, 1)"
    )
    sums_df = map_samples(
        samples_df,
        lambda batch: batch.assign(inputs=batch.inputs.map(sum)),
        "id long, inputs long",
    )
    assert column(sums_df, "inputs", order="id") == [0, 3, 6, 9]
    with pytest.raises(Exception, match="turned 4 samples into 1"):
        map_samples(
            samples_df, lambda batch: batch.head(1), samples_df.schema
        ).collect()
