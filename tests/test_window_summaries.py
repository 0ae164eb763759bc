"""Test that daily summaries match SQL sliding aggregates across chunk and batch boundaries without running them."""

from dataclasses import replace

import numpy as np
import pytest

from stationcast.grains import DAILY
from stationcast.operators import samples
from stationcast.operators.series import POSITION, Series
from stationcast.operators.windows import Windows
from tests.builders import day, table
from tests.support import get_executed_plan

GROUPS = samples.FEATURE_GROUPS[DAILY.name]


@pytest.fixture
def short_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def random_windows(spark, length):
    """Build windows over two versions of three series with random nulls. One has an outage; one spans under a week."""
    rng = np.random.default_rng(5)
    feature_cols = [*GROUPS["numerical"], *GROUPS["cyclical"], *GROUPS["flags"]]
    rows = [
        (
            city,
            day(n),
            n,
            0,
            n,
            "winter",
            *(
                None if 19 < n < 29 or rng.random() < 0.1 else rng.normal()
                for _ in feature_cols
            ),
        )
        for city, num_days in (("A", 45), ("B", 5), ("C", 18))
        for n in rng.permutation(num_days).tolist()
    ]
    schema = f"city string, time date, {POSITION} bigint, city_id int, country_id int, season string"
    windows = Windows(
        table(
            spark,
            rows,
            ", ".join([schema, *(f"{name} double" for name in feature_cols)]),
        ),
        Series(),
        length,
    )
    versions_expr = "posexplode(array(latitude, 2 * latitude)) AS (version, latitude)"
    return windows.then(
        lambda df: df.selectExpr("* EXCEPT (latitude)", versions_expr), ["version"]
    )


@pytest.mark.parametrize(("length", "block_span"), [(7, 7), (3, None), (1, 7)])
def test_daily_summary_matches_sliding_aggregates_without_window_sums(
    spark, as_if_huge, short_batches, length, block_span
):
    windows = replace(
        random_windows(spark, length), series=Series(block_span=block_span)
    )
    rolling_sum, sum_of_squares = (
        windows.rolling("sum", expr) for expr in ("latitude", "latitude * latitude")
    )
    expected_exprs = {
        "version": "version",
        "country_id": windows.first("country_id"),
        "means[0]": f"{rolling_sum} / {length}",
        "deviations[0]": f"sqrt(({length} * {sum_of_squares} - {rolling_sum} * {rolling_sum}) / {length * max(length - 1, 1)})",
        "latest[0]": "latitude",
        "changes[0]": f"latitude - {windows.first('latitude')}",
        "cyclical_means[0]": f"{windows.rolling('sum', GROUPS['cyclical'][0])} / {length}",
        "element_at(flag_means, -1)": f"{windows.rolling('sum', GROUPS['flags'][-1])} / {length}",
    }
    summary_df = samples.daily_summary(windows, {"version": "version"}).selectExpr(
        "city", "time", *expected_exprs
    )
    assert "sum(" not in get_executed_plan(summary_df)
    actual_rows, expected_rows = (
        sorted(df.collect(), key=lambda row: row[:3])
        for df in (summary_df, windows.select(expected_exprs))
    )
    assert actual_rows == expected_rows and len(actual_rows) == 2 * sum(
        max(num_days - length, 0) for num_days in (45, 5, 18)
    )
