"""Tests that penalty search matches explicit refitting and calibrated probabilities match observed event rates."""

import math
from datetime import date

import numpy as np
import pytest

from stationcast.grains import DAILY, VALUE_TASKS
from stationcast.models.penalties import search_penalties
from stationcast.models.store import ModelStore
from stationcast.operators import calibration
from stationcast.plans.linear import train_daily_linear_tasks
from stationcast.plans.tuning import calibrate_event_models, tune_ridge_penalties
from stationcast.runtime.scratch import materialize
from stationcast.sources.tables import read_table
from tests.builders import day, table
from tests.support import column
from tests.test_linear import examples, fit_ridge

PREDICTIONS_SCHEMA = "task string, probability double, actual int"


def test_single_pass_validation_errors_match_quarterly_refits(
    spark, data_dir, expected, tmp_path
):
    features = expected.frame("build_daily_features")
    inputs = expected.table("daily_model_inputs").column_names[3:]
    penalties = (0.1, 30.0, 1e4)
    cutoffs = (date(2023, 7, 1), date(2023, 10, 1), date(2024, 1, 1))
    trials = tune_ridge_penalties(
        spark, data_dir, tmp_path, horizon=2, penalties=penalties, folds=2
    ).collect()
    store = ModelStore(spark, tmp_path)
    assert {key.task for key in store.all_linear()} == set(VALUE_TASKS)
    for key, model in store.all_linear().items():
        design, labels, target_rows = examples(features, inputs, key.column, "train", 2)
        times, (_, divisor) = target_rows.time.to_numpy(), store.feature_model(
            key
        ).scaler.offset_and_divisor(key.column)
        folds = [
            (times < start, (times >= start) & (times < end))
            for start, end in zip(cutoffs, cutoffs[1:])
        ]

        def refit(rows, penalty):
            """Fit ridge with ``penalty`` by dividing the inputs by its square root and using a penalty of 1."""
            scale = np.append(np.full(len(inputs), penalty**-0.5), 1)
            return scale * fit_ridge(design[rows] * scale, labels[rows])

        expected_rmse = {}
        for penalty in penalties:
            errors = np.concatenate(
                [
                    labels[val] - design[val] @ refit(train, penalty)
                    for train, val in folds
                ]
            )
            expected_rmse[penalty] = divisor * np.sqrt(np.mean(errors**2))
        task_trials, best = [row for row in trials if row.task == key.task], min(
            expected_rmse, key=expected_rmse.get
        )
        assert {
            row.penalty: row.validation_rmse for row in task_trials
        } == pytest.approx(expected_rmse, rel=1e-6)
        assert [
            (row.penalty, row.validation_rows) for row in task_trials if row.chosen
        ] == [(best, len(errors))]
        np.testing.assert_allclose(
            model.as_vector(inputs), refit(slice(None), best), atol=1e-4
        )


def test_uses_default_penalty_without_validation_data(spark):
    rows = [(day(n), float(n), 2.0 * n) for n in range(9)] + [(day(200), 1.0, None)]
    one_quarter_df = table(spark, rows, "time date, x double, y double")
    search = search_penalties(one_quarter_df, ["x"], {"line": "y"})["line"]
    assert (
        search.penalty,
        search.rows,
        search.fit.examples,
        set(search.errors.values()),
    ) == (1, 0, 9, {None})
    assert search.fit.model.coefficients["x"] == pytest.approx(2 * 60 / 61)
    assert search_penalties(one_quarter_df.filter("x < 0"), ["x"], {"line": "y"})[
        "line"
    ].fit.failure
    with pytest.raises(ValueError, match="above 0"):
        search_penalties(one_quarter_df, ["x"], {"line": "y"}, penalties=[0.0])


def test_calibration_pools_decreasing_rates_and_fills_empty_bins(spark):
    outcomes = {
        0.2: [0, 0, 0, 1],
        0.3: [1, 1],
        0.45: [0, 0, 0],
        1.0: [1],
        None: [1],
        math.nan: [1],
        1.5: [0],
    }
    rows = [
        ("rain", probability, actual)
        for probability, labels in outcomes.items()
        for actual in labels
    ]
    predictions_df = table(
        spark, [*rows, ("rain", 0.7, None), ("snow", 0.9, 0)], PREDICTIONS_SCHEMA
    )
    curves = materialize(
        calibration.fit_calibration_curves(predictions_df, ["task"], 10), "curves"
    )
    assert dict(curves.collect()) == {
        "rain": [0.25] * 3 + [0.4] * 6 + [1.0],
        "snow": [0.0] * 10,
    }

    cases = [
        ("rain", 0.0),
        ("rain", 0.3),
        ("rain", 1.0),
        ("rain", None),
        ("rain", math.nan),
        ("hail", 0.5),
    ]
    test_df = table(
        spark,
        [(n, *row) for n, row in enumerate(cases)],
        "time int, task string, probability double",
    )
    assert column(calibration.calibrate(test_df, curves, ["time"]), "calibrated") == [
        0.25,
        0.4,
        1.0,
        None,
        None,
        None,
    ]
    assert (
        calibration.fit_calibration_curves(
            table(spark, [], PREDICTIONS_SCHEMA), ["task"], 10
        ).collect()
        == []
    )


def test_calibration_reduces_overprediction_of_rare_events(spark, data_dir, tmp_path):
    train_daily_linear_tasks(spark, data_dir, tmp_path, ["severe"], horizon=1)
    calibrate_event_models(spark, data_dir, tmp_path, str(tmp_path), ["severe"])
    (gain,) = read_table(spark, str(tmp_path), "calibration_gain").collect()
    assert gain.calibrated_brier < gain.brier
    assert (
        abs(gain.mean_calibrated - gain.observed_rate)
        < abs(gain.mean_probability - gain.observed_rate) / 3
    )


def test_rejects_wrong_task_type_before_reading_data(spark):
    with pytest.raises(ValueError, match="not rain"):
        tune_ridge_penalties(spark, "absent", tasks=["wind", "rain"])
    with pytest.raises(ValueError, match="Choose events"):
        calibrate_event_models(spark, "absent", tasks=["wind"])
