"""Tests that distributed model fits match a NumPy reference solution on SQL-generated features."""

from datetime import date

import numpy as np
import pytest

from stationcast.grains import DAILY, EVENT_TASKS, HOURLY, VALUE_TASKS
from stationcast.models import linear, matrices, regression
from stationcast.models.store import ModelStore
from stationcast.plans import linear as jobs
from stationcast.plans import sql
from stationcast.plans.features import build_daily_features, build_hourly_features
from stationcast.sources.tables import read_table
from tests.builders import day, reading, table, write_observations
from tests.support import (
    Expected,
    assert_same_rows,
    get_executed_plan,
    frame,
    pairwise_auc,
    records,
    regression_metrics,
)


@pytest.fixture(scope="module")
def features(expected):
    return expected.frame("build_daily_features")


@pytest.fixture(scope="module")
def inputs(expected):
    return expected.table("daily_model_inputs").column_names[3:]


def examples(features, inputs, label, split, horizon):
    """Return the design matrix (intercept column last), the labels and the target rows for a split and horizon."""
    rows = features[features.split == split]
    targets = rows.groupby("city")[["city", "time", label]].shift(-horizon).dropna()
    return (
        np.column_stack([rows.loc[targets.index, inputs], np.ones(len(targets))]),
        targets[label].to_numpy(float),
        targets,
    )


def fit_ridge(design, labels):
    """Fit ridge regression as least squares with one L2 penalty row per non-intercept coefficient."""
    penalty_rows = np.eye(design.shape[1])[:-1]
    return np.linalg.lstsq(
        np.vstack([design, penalty_rows]),
        np.append(labels, np.zeros(len(penalty_rows))),
    )[0]


def fit_logistic(design, labels):
    """Fit class-balanced, L2-regularized logistic regression by iteratively reweighted least squares."""
    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        variance = np.maximum(probs * (1 - probs), 1e-12)
        scale = np.sqrt(weights * variance)
        coefficients = fit_ridge(
            design * scale[:, None],
            scale * (design @ coefficients + (labels - probs) / variance),
        )
    return coefficients


def held_out_scores(features, inputs, task, horizon):
    train, test = (
        examples(features, inputs, linear.TASKS[task], split, horizon)[:2]
        for split in ("train", "test")
    )
    counts = {"status": "ok", "train_rows": len(train[1]), "test_rows": len(test[1])}
    if task in VALUE_TASKS:
        return counts | regression_metrics(test[1], test[0] @ fit_ridge(*train))
    logits = test[0] @ fit_logistic(*train)
    actual = test[1]
    f1 = 2 * (actual * (logits > 0)).sum() / (actual.sum() + (logits > 0).sum())
    return counts | {
        "accuracy": ((logits > 0) == actual).mean(),
        "f1": f1,
        "auc": pairwise_auc(actual, logits),
    }


def test_daily_models_match_reference_and_reload(
    spark, data_dir, features, inputs, tmp_path
):
    summary = {
        row["task"]: row
        for row in records(jobs.train_daily_linear_tasks(spark, data_dir, tmp_path))
    }
    assert summary.keys() == linear.TASKS.keys()
    for task, row in summary.items():
        expected_scores = held_out_scores(features, inputs, task, horizon=0)
        assert {name: row[name] for name in expected_scores} == pytest.approx(
            expected_scores, abs=1e-6
        )
    assert (
        list(ModelStore(spark, tmp_path).all_linear()["daily", "wind", 0].coefficients)
        == inputs
    )
    for row in records(
        jobs.evaluate_linear_models(spark, data_dir, model_dir=str(tmp_path))
    ):
        assert (row["r2"], row["auc"]) == pytest.approx(
            (summary[row["task"]]["r2"], summary[row["task"]]["auc"])
        )


def test_hourly_event_models_match_reference(spark, small_dir):
    features = Expected(small_dir).frame("build_hourly_features")
    excluded = (*EVENT_TASKS.values(), *linear.LEAKAGE_COLUMNS["hourly"])
    inputs = [name for name in features.select_dtypes("number") if name not in excluded]
    summary = records(jobs.train_hourly_event_models(spark, small_dir))
    assert (len(inputs), len(summary)) == (52, 3)
    for row in summary:
        expected_scores = held_out_scores(features, inputs, row["task"], horizon=1)
        expected_scores["test_positives"] = examples(
            features, inputs, EVENT_TASKS[row["task"]], "test", 1
        )[1].sum()
        assert row == pytest.approx(expected_scores | {"task": row["task"]}, abs=1e-4)


def test_next_day_rain(spark, data_dir, features, inputs):
    coefficients = fit_logistic(*examples(features, inputs, "is_rainy", "train", 1)[:2])
    design, labels, targets = examples(features, inputs, "is_rainy", "test", 1)
    predictions = frame(jobs.fit_next_day_rain(spark, data_dir))
    assert (predictions.time.tolist(), predictions.actual.tolist()) == (
        targets.time.tolist(),
        labels.tolist(),
    )
    np.testing.assert_allclose(
        predictions.probability, 1 / (1 + np.exp(-design @ coefficients)), atol=1e-6
    )
    assert (predictions.predicted == (predictions.probability > 0.5)).all()


def test_week_ahead_coefficients(spark, data_dir, features, inputs):
    expected_rows = []
    for task, label in VALUE_TASKS.items():
        for horizon in range(1, 8):
            design, labels, _ = examples(features, inputs, label, "train", horizon)
            metadata = {"task": task, "horizon": horizon, "examples": len(labels)}
            for feature, value in zip(
                [*inputs, "intercept"], fit_ridge(design, labels)
            ):
                expected_rows.append(
                    metadata | {"feature": feature, "coefficient": value}
                )
    coefficients_df = jobs.fit_week_ahead_ridge(spark, data_dir)
    assert_same_rows(coefficients_df, expected_rows, tolerance=1e-5)
    assert (
        len(linear.from_table(coefficients_df)["daily", "wind", 3].coefficients) == 25
    )


def test_backtest_refits_features_and_model_before_each_quarter(
    spark, data_dir, expected, inputs
):
    fold_bounds = [*(date(2024, month, 1) for month in (1, 4, 7, 10)), date(2025, 1, 1)]
    label = "temperature_2m_mean"
    cleaned = expected.frame("clean_daily_observations")
    expected_rows = []
    for start, end in zip(fold_bounds, fold_bounds[1:]):
        statement = sql.build_statement("build_daily_features").replace(
            "2024-01-01", str(start)
        )
        features = (
            expected.connection.sql(f"{statement} ORDER BY city, time")
            .to_arrow_table()
            .to_pandas()
        )
        train = examples(features, inputs, label, "train", 1)[:2]
        design, labels, _ = examples(
            features[features.time < end], inputs, label, "test", 1
        )
        label_std = cleaned[label][cleaned.time < start].std(ddof=0)
        scores = regression_metrics(
            label_std * labels, label_std * (design @ fit_ridge(*train))
        )
        expected_rows.append(
            {"fold_start": start, "train_rows": len(train[1]), "test_rows": len(labels)}
            | scores
        )
    assert_same_rows(
        jobs.backtest_ridge_by_quarter(spark, data_dir), expected_rows, tolerance=1e-6
    )


def test_single_class_task_fails_without_affecting_others(spark, tmp_path):
    rows = [
        reading(DAILY, "A", day(n), precipitation_sum=n % 3, rain_sum=n % 3)
        for n in range(-20, 5)
    ]
    folder = write_observations(tmp_path, DAILY, rows)
    summary_df = jobs.train_daily_linear_tasks(
        spark, folder, tmp_path, tasks=["rain", "snow", "wind"], skip_values=True
    )
    actual = {
        row.task: (row.status, row.train_rows, row.test_rows, row.f1 is None)
        for row in summary_df.collect()
    }
    assert actual == {"rain": ("ok", 20, 5, False), "snow": ("failed", 20, 5, True)}
    with pytest.raises(ValueError, match="No linear model for snow"):
        jobs.score_linear_models(spark, folder)
    assert jobs.score_linear_models(spark, folder, model_dir=folder).count() == 5


def test_horizon_is_persisted_and_retraining_one_task_preserves_others(
    spark, small_dir, awkward_dir, tmp_path
):
    def collect_scores(report_df):
        return {row.task: row.r2 or row.auc for row in report_df.collect()}

    initial = collect_scores(
        jobs.train_daily_linear_tasks(spark, small_dir, tmp_path, horizon=1)
    )
    assert collect_scores(
        jobs.evaluate_linear_models(spark, small_dir, model_dir=str(tmp_path))
    ) == pytest.approx(initial)
    jobs.train_daily_linear_tasks(
        spark, awkward_dir, tmp_path, tasks=["wind"], horizon=1
    )
    retrained = collect_scores(
        jobs.evaluate_linear_models(spark, small_dir, model_dir=str(tmp_path))
    )
    assert retrained.pop("wind") < initial.pop("wind")
    assert retrained == pytest.approx(initial)


def test_each_saved_model_is_evaluated_at_its_own_horizon(spark, small_dir, tmp_path):
    expected = Expected(small_dir)
    model_dir = str(tmp_path / "models")
    feature_dir = str(tmp_path / "features")
    features = expected.frame("build_daily_features")
    inputs = expected.table("daily_model_inputs").column_names[3:]
    report = records(jobs.evaluate_saved_models(spark, small_dir, model_dir))
    assert len(report) == 49 + 1 + 3
    for row in (row for row in report if row["grain"] == "daily"):
        expected_scores = held_out_scores(features, inputs, row["task"], row["horizon"])
        assert row["n"] == expected_scores["test_rows"]
        assert all(
            row[name] == pytest.approx(expected_scores.get(name), abs=1e-5)
            for name in list(row)[4:]
        )

    build_daily_features(spark, small_dir, feature_dir), build_hourly_features(
        spark, small_dir, feature_dir
    )
    assert_same_rows(
        jobs.evaluate_saved_models(spark, feature_dir, model_dir=model_dir),
        report,
        tolerance=1e-6,
    )
    snow_df = jobs.score_linear_models(
        spark, feature_dir, model_dir=model_dir, tasks=["snow"], grain=HOURLY
    )
    accuracy = next(row["accuracy"] for row in report if row["task"] == "snow")
    assert snow_df.selectExpr("avg(int(actual = predicted))").first()[
        0
    ] == pytest.approx(accuracy)


def test_solver_failure_is_isolated_to_its_task(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_solve, calls = np.linalg.solve, []

    def flaky_solve(matrix, rhs):
        calls.append(len(rhs))
        if calls.count(len(rhs)) == 1:
            raise np.linalg.LinAlgError("Singular matrix")
        is_second_ridge = (len(rhs), calls.count(25)) == (25, 2)
        return original_solve(matrix, rhs) * (np.nan if is_second_ridge else 1)

    monkeypatch.setattr(np.linalg, "solve", flaky_solve)
    jobs.train_daily_linear_tasks(
        spark,
        awkward_dir,
        tmp_path,
        tasks=["rain", "snow", "temp_max", "temp_min", "wind"],
    )
    failures = {
        row.task: row.failure
        for row in read_table(spark, str(tmp_path), "training_summary").collect()
    }
    assert (
        "Singular" in failures["rain"]
        and "Singular" in failures["temp_max"]
        and "finite" in failures["temp_min"]
    )
    assert [key.task for key in ModelStore(spark, tmp_path).all_linear()] == [
        "snow",
        "wind",
    ]


def test_scoring_reports_missing_feature(spark):
    with pytest.raises(ValueError, match="elevation is absent"):
        linear.score(
            spark.range(1),
            {jobs.WEEK_AHEAD_KEYS[0]: linear.LinearModel(0, {"elevation": 1})},
            keep=(),
        )


def test_tree_aggregation_handles_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(matrices, "FAN_IN", 3)
    rows = [
        (2023.0, x, None if x == 3 else 1e6 + (x or 0) ** 2)
        for x in (None, 1.0, 2.0, 3.0, 5.0, 8.0)
    ]
    train_df = table(spark, rows, "year double, x double, y double").repartition(11)
    fit = regression.fit_ridge(train_df, ["year", "x"], [{"y": "y"}])["y"]
    labelled_rows = np.array([(x or 0, 1, y) for _, x, y in rows if y])
    slope, intercept = fit_ridge(labelled_rows[:, :2], labelled_rows[:, 2])
    assert fit.examples == 5
    assert dict(fit.model.terms()) == {
        "year": 0,
        "x": pytest.approx(slope),
        "intercept": pytest.approx(intercept),
    }


def test_lost_cache_blocks_are_restored_from_checkpoint(spark):
    with matrices.Matrices.of(
        spark.range(5000).repartition(3), "array(rand())"
    ).cached() as cached:
        initial_sum = cached.sum(np.sum)
        spark.catalog.clearCache()
        assert cached.sum(np.sum) == initial_sum
        assert "Exchange" not in get_executed_plan(cached.table)
