import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.operators import metrics
from stationcast.operators.histogram import residual_histogram
from stationcast.operators.history import with_early_stopping
from stationcast.operators.ranking import exact_quantile
from stationcast.plans.evaluation import approx_error_quantiles, approx_event_auc
from tests.builders import table
from tests.support import assert_quantile, column, pairwise_auc, records


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small tables keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def event_pairs(spark, groups):
    rows = [
        (name, int(a), float(p), int(p >= 0.5))
        for name, pairs in groups.items()
        for a, p in zip(*pairs)
    ]
    return table(
        spark, rows, "name string, actual int, probability double, predicted int"
    )


def index_by_name(df):
    return {row["name"]: row for row in records(df)}


def test_event_metrics_match_known_confusion_matrix(spark):
    counts = [16468, 442, 42, 982]
    pairs_df = event_pairs(
        spark,
        {"snow": (np.repeat([0, 0, 1, 1], counts), np.repeat([0, 1, 0, 1], counts))},
    )
    row = metrics.event_metrics(pairs_df, ["name"]).first()
    scores = [row.accuracy, row.precision_score, row.recall, row.f1]
    assert scores == pytest.approx([0.973, 0.6896, 0.959, 0.8023], abs=1e-4)


def test_exact_and_approximate_auc_match_pairwise_definition(spark, many_slices):
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=900)
    groups = {
        "spread": (labels, (rng.random(900) + 0.3 * labels) / 1.3),
        "tied": (labels, rng.integers(4, size=900) / 4),
        "crowded": (labels, 0.3 + 1e-7 * (rng.random(900) + 0.5 * labels)),
        "one class": (np.ones(5), rng.random(5)),
    }
    pairs_df = event_pairs(spark, groups)
    exact = index_by_name(metrics.event_metrics(pairs_df, ["name"]))
    estimated = index_by_name(metrics.approximate_auc(pairs_df, ["name"]))
    assert (
        exact["one class"]["auc"]
        is estimated["one class"]["auc"]
        is estimated["one class"]["max_error"]
        is None
    )
    for name in ("spread", "tied", "crowded"):
        expected_auc = pairwise_auc(*groups[name])
        assert exact[name]["auc"] == pytest.approx(expected_auc, abs=1e-12)
        assert (
            abs(estimated[name]["auc"] - expected_auc) - 1e-12
            <= estimated[name]["max_error"]
            <= 0.01
        )


def test_missing_class_appears_in_confusion_matrix_but_not_report(spark):
    pairs_df = event_pairs(spark, {"dry": ([0, 0], [0.1, 0.2])})
    assert sorted(
        row["row_count"]
        for row in records(metrics.confusion_matrix(pairs_df, ["name"]))
    ) == [0, 0, 0, 2]
    assert column(
        metrics.classification_report(pairs_df, ["name"]), "label", order="label"
    ) == ["0", "macro", "weighted"]


@pytest.mark.parametrize("level", [0.5, 0.99])
def test_quantiles_are_exact(spark, many_slices, level):
    rng = np.random.default_rng(2)
    groups = {
        "large": rng.normal(size=30_000),
        "tied": rng.integers(3, size=5000),
        "two": [1, 5],
        "one": [4],
    }
    df = table(
        spark,
        [(name, float(x)) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    actual = dict(exact_quantile(df, ["name"], F.col("x"), level, "quantile").collect())
    assert actual == pytest.approx(
        {name: np.quantile(values, level) for name, values in groups.items()}, abs=1e-12
    )


def test_histogram_edges(spark, as_if_huge):
    groups = {"spread": [0, 1 - 1e-12, 1, 2 - 1e-6, 4], "equal": [3, 3]}
    rows = [(name, 0.0, float(x)) for name, values in groups.items() for x in values]
    bins_df = residual_histogram(
        table(spark, rows, "name string, actual double, predicted double"),
        ["name"],
        bins=4,
    )
    assert column(bins_df.filter("name = 'spread'"), "row_count", order="bin") == [
        1,
        3,
        0,
        1,
    ]
    assert column(bins_df.filter("name = 'equal'"), "row_count", order="bin") == [
        0,
        0,
        2,
        0,
    ]
    assert column(bins_df.filter("name = 'equal'"), "lower_edge", order="bin") == [
        2.5,
        2.75,
        3,
        3.25,
    ]


def test_regression_metrics_handle_constant_zero_actuals(spark):
    pairs_df = table(
        spark, [(0.0, 1.0), (0.0, -3.0)], "actual double, predicted double"
    )
    assert records(metrics.regression_metrics(pairs_df, [])) == [
        {"n": 2, "mae": 2, "rmse": 5**0.5, "r2": 0, "mape": None}
    ]


def test_early_stopping_treats_tied_and_invalid_losses_as_no_improvement(
    spark, as_if_huge
):
    losses = {1: None, 2: 5.0, 4: 5.0, 5: -math.inf, 7: math.nan, 8: 1.0}
    history_df = table(
        spark,
        [("run", *entry) for entry in losses.items()] * 2,
        "run string, epoch int, val_loss double",
    )
    result = with_early_stopping(history_df, F.lit(3)).toArrow()
    assert column(result, "stale_epochs", order="epoch") == [1, 0, 1, 2, 3, 0]
    assert column(result, "best_epoch", order="epoch") == [None, 2, 2, 2, 2, 8]
    assert {(row["stop_epoch"], row["kept_epoch"]) for row in records(result)} == {
        (7, 2)
    }


def test_monthly_approximate_auc_is_within_error_bound(spark, data_dir, expected):
    pairs = expected.frame("event_pairs")
    groups = pairs.groupby(
        ["model", "event", pairs.time.map(lambda time: time.replace(day=1))]
    )
    estimates = records(approx_event_auc(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups.get_group((row["model"], row["event"], row["month_start"]))
        expected_auc = pairwise_auc(group.actual, group.probability)
        assert (row["n"], row["positives"], row["auc"] is None) == (
            len(group),
            group.actual.sum(),
            expected_auc is None,
        )
        assert (
            expected_auc is None
            or abs(row["auc"] - expected_auc) - 1e-12 <= row["max_error"] <= 0.01
        )


def test_error_quantiles_are_within_rank_error_bound(spark, data_dir, expected):
    pairs = expected.frame("hourly_pairs")
    groups = (
        (pairs.predicted - pairs.actual)
        .abs()
        .groupby([pairs.measure, pairs.time.dt.hour])
    )
    estimates = records(approx_error_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        errors = groups.get_group((row["measure"], row["hour"])).to_numpy()
        assert row["n"] == len(errors)
        for percentile in (50, 90, 99):
            assert_quantile(row[f"p{percentile}"], errors, percentile / 100)


def test_probabilities_are_ranked_in_small_partitions(spark, many_slices, monkeypatch):
    rng = np.random.default_rng(7)
    partition_sizes = []
    original_with_wins = metrics._with_wins
    probs = np.append(rng.random(2000), [-math.inf, -3, 0, 1, 7, math.inf])
    labels = rng.random(len(probs)) < probs

    def spy_with_wins(df, partition_cols, *args):
        partition_sizes.append(df.groupBy(*partition_cols).count())
        return original_with_wins(df, partition_cols, *args)

    monkeypatch.setattr(metrics, "_with_wins", spy_with_wins)
    auc = (
        metrics.event_metrics(event_pairs(spark, {"rain": (labels, probs)}), ["name"])
        .first()
        .auc
    )
    assert auc == pytest.approx(
        (probs[labels, None] > probs[~labels]).mean(), abs=1e-12
    )
    assert partition_sizes[0].agg(F.max("count")).first()[0] < 10
