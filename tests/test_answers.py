"""Forecasts match exact ridge solutions and use only data available at request time. Requests are synthetic."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from stationcast.grains import EVENT_TASKS, HOURLY
from stationcast.models import linear
from stationcast.models.features import FeatureSet
from stationcast.models.hour_pairs import HourPairs, hourly_model_keys
from stationcast.models.store import ModelStore
from stationcast.operators.forecasts import HOURLY_LIMITS
from stationcast.plans import answers
from stationcast.plans.linear import (
    WEEK_AHEAD_KEYS,
    evaluate_hours_ahead,
    train_and_save,
)
from tests.builders import (
    hour,
    reading,
    write_observations,
    write_stations,
    write_table,
)
from tests.support import Expected, assert_same_rows, frame, records, regression_metrics
from tests.test_linear import fit_ridge

MEASURES = list(HOURLY.targets)

REQUESTS_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, city string, target_time string"
)


class ReferenceForecaster:
    def __init__(self, folder):
        self.source = Expected(folder)
        self.features = self.source.frame("build_hourly_features").assign(intercept=1.0)
        excluded_columns = (*EVENT_TASKS.values(), *linear.LEAKAGE_COLUMNS["hourly"])
        self.inputs = [
            name
            for name in self.features.select_dtypes("number")
            if name not in excluded_columns
        ]
        train_pdf = self.source.frame("clean_hourly_observations")[
            self.features.split == "train"
        ][MEASURES]
        self.mean = train_pdf.mean()
        self.std = train_pdf.std(ddof=0)

    def pairs(self, split, horizon, measure):
        rows = self.features[self.features.split == split]
        labels = pd.DataFrame(
            {
                "city": rows.city,
                "time": rows.time - timedelta(hours=horizon),
                "label": rows[measure],
            }
        )
        examples = rows.merge(labels)
        return examples[self.inputs].to_numpy(float), examples.label.to_numpy()


@pytest.fixture(scope="module")
def by_hand(small_dir):
    return ReferenceForecaster(small_dir)


@pytest.fixture(scope="module")
def model_dir(spark, small_dir, tmp_path_factory):
    store = ModelStore(spark, tmp_path_factory.mktemp("models"))
    for keys in WEEK_AHEAD_KEYS, hourly_model_keys():
        train_and_save(store, small_dir, keys)
    return store.folder


def test_hour_pairs_match_exact_horizon_across_arrow_batches(spark, awkward_dir):
    reference = ReferenceForecaster(awkward_dir)
    features = FeatureSet.from_observations(spark, awkward_dir, HOURLY)
    keys = [key for key in hourly_model_keys(200) if key.horizon in (1, 7, 21, 42, 200)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        fits = HourPairs(features, keys).fit()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {key.horizon for key, fit in fits.items() if fit.model} == {21, 42, 200}
    for key, fit in fits.items():
        design, labels = reference.pairs("train", key.horizon, key.task)
        assert fit.examples == len(labels)
        if fit.model:
            assert dict(fit.model.terms()) == pytest.approx(
                dict(zip(reference.inputs, fit_ridge(design, labels))), abs=1e-5
            )


def test_hourly_forecast_origin_is_last_full_hour_before_request(
    spark, small_dir, model_dir, by_hand
):
    result_df = answers.forecast_requested_hours(spark, small_dir, model_dir=model_dir)
    origins = by_hand.source.table("requested_hour_origins")
    assert_same_rows(result_df.select(*origins.column_names), origins)
    actual = frame(result_df).merge(
        by_hand.features.rename(columns={"time": "origin_time"}), how="left"
    )
    for measure in MEASURES:
        assert actual[f"pred_{measure}"].notna().equals(actual.horizon <= 48)
        for horizon in 1, 17, 48:
            rows = actual[actual.horizon == horizon]
            coefficients = fit_ridge(*by_hand.pairs("train", horizon, measure))
            expected = (
                rows[by_hand.inputs] @ coefficients * by_hand.std[measure]
                + by_hand.mean[measure]
            )
            assert len(rows)
            np.testing.assert_allclose(
                rows[f"pred_{measure}"],
                expected.clip(*HOURLY_LIMITS.get(measure, ())),
                atol=1e-5,
            )


def test_error_metrics_by_horizon_match_reference(spark, small_dir, model_dir, by_hand):
    report_df = evaluate_hours_ahead(spark, small_dir, model_dir=model_dir)
    persistence_errors = by_hand.source.table("hourly_persistence_errors")
    assert_same_rows(
        report_df.select(*persistence_errors.column_names), persistence_errors
    )
    for row in records(report_df.where("horizon IN (1, 12)")):
        train_data = by_hand.pairs("train", row["horizon"], row["measure"])
        design, labels = by_hand.pairs("test", row["horizon"], row["measure"])
        expected = regression_metrics(
            *by_hand.std[row["measure"]]
            * np.array([labels, design @ fit_ridge(*train_data)])
        )
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, abs=1e-6
        )
        assert row["skill"] == pytest.approx(1 - row["mae"] / row["persistence_mae"])


def test_request_after_last_observation_returns_complete_document(
    spark, small_dir, model_dir, by_hand, tmp_path
):
    last_days = (
        by_hand.source.frame("clean_daily_observations").groupby("city").time.max()
    )
    city = (
        by_hand.features.groupby("city")
        .time.max()[lambda times: times.index.isin(last_days.index)]
        .idxmax()
    )
    cutoff = (
        by_hand.features[by_hand.features.city == city]
        .time.max()
        .normalize()
        .to_pydatetime()
    )
    connection = Expected(small_dir).connection
    for name in "daily_observations", "hourly_observations":
        connection.sql(f"FROM {name} WHERE time < '{cutoff}'").write_parquet(
            str(tmp_path / f"{name}.parquet")
        )
    connection.sql("FROM stations").write_parquet(str(tmp_path / "stations.parquet"))
    within_horizon, beyond_horizon = (
        str(cutoff.date() + timedelta(days=days)) for days in (4, 30)
    )
    requests = [
        (cutoff, city, str(cutoff.date())),
        (cutoff, city, within_horizon),
        (cutoff, city, beyond_horizon),
        (cutoff, city, "?"),
        (cutoff, None, None),
    ]
    folder = write_table(
        tmp_path,
        "forecast_requests",
        [(n, *request) for n, request in enumerate(requests)],
        REQUESTS_SCHEMA,
    )

    same_day, later, *others = sorted(
        answers.issue_forecast_documents(spark, folder, model_dir=model_dir).collect()
    )
    assert [row.status for row in (same_day, later, *others)] == [
        "ok",
        "ok",
        "no_forecast",
        "bad_date",
        "no_station",
    ]
    assert [
        len(steps)
        for steps in (same_day.daily, same_day.hourly, later.daily, later.hourly)
    ] == [7, 24, 3, 0]
    assert (
        same_day.current == same_day.hourly[0]
        and same_day.current.time == cutoff
        and len(same_day.feature_importance) == 10
    )
    assert all(
        step.condition and step.alert_level for step in same_day.daily + same_day.hourly
    )

    daily_pdf, hourly_pdf = (
        frame(job(spark, folder, model_dir=model_dir).where("request_id = 0"))
        for job in (answers.forecast_requested_days, answers.forecast_requested_hours)
    )
    assert [
        step.temperature_max for step in same_day.daily
    ] == daily_pdf.temp_max.round(1).tolist()
    assert [
        step.temperature for step in same_day.hourly
    ] == hourly_pdf.pred_temperature_2m.round(1).tolist()
    assert same_day.daily[0].humidity == round(
        hourly_pdf.pred_relative_humidity_2m.mean(), 1
    )
    outlook_pdf = frame(answers.issue_week_outlook(spark, folder, model_dir=model_dir))
    assert (
        outlook_pdf[outlook_pdf.city == city].temperature_max.tolist()
        == daily_pdf.temp_max.round(1).tolist()
    )
    assert set(outlook_pdf.groupby("city").horizon.agg(tuple)) == {tuple(range(1, 8))}


def test_hourly_forecast_keeps_origin_without_training_rows_and_raises_on_missing_model(
    spark, small_dir, tmp_path
):
    # This request time falls in the DST gap of the session time zone.
    received_at = datetime(2024, 3, 31, 2, 0, 1)
    times = [
        hour(0),
        received_at.replace(second=0),
        received_at.replace(second=0, microsecond=5),
        received_at.replace(hour=3),
    ]
    write_observations(tmp_path, HOURLY, [reading(HOURLY, "A", time) for time in times])
    write_table(
        tmp_path,
        "forecast_requests",
        [(1, received_at, "a", None), (2, times[1], "a", None)],
        REQUESTS_SCHEMA,
    )
    result_df = answers.forecast_requested_hours(
        spark, write_stations(tmp_path, "A"), longest_horizon=30
    ).where("step = 0")
    actual = [
        (row.origin_time, row.horizon, row.pred_precipitation)
        for row in sorted(result_df.collect())
    ]
    assert actual == [(times[1], 22, None), (times[0], 24 * 91, None)]
    with pytest.raises(ValueError, match="No linear model for temperature_2m"):
        answers.forecast_requested_hours(spark, str(tmp_path), model_dir=small_dir)
