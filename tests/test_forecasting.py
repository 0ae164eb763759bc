"""Tests that forecasts match the backtest for the same day or hour, and that jobs chain through stored tables."""

import math
import re
import shutil
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from stationcast.grains import DAILY, VALUE_TASKS
from stationcast.models.features import FeatureSettings, Period
from stationcast.plans import forecasting
from stationcast.plans.answers import forecast_requested_days
from stationcast.plans.cleaning import clean_daily_observations
from stationcast.plans.evaluation import event_metrics
from stationcast.plans.features import build_daily_features
from stationcast.plans.samples import daily_wide_features
from stationcast.sources.tables import read_table, table_path
from tests.builders import day, make_dirty_readings, reading, write_observations
from tests.support import Expected, assert_same_rows, get_executed_plan, frame, records
from tests.test_linear import examples, fit_ridge

MODEL_TABLES = ("linear_coefficients", "network_weights")


def copy_tables(folder, source_dir, *names):
    folder.mkdir(exist_ok=True)
    for name in names:
        shutil.copyfile(table_path(source_dir, name), table_path(str(folder), name))
    return str(folder)


def test_streaming_forecast_matches_batch_forecast(spark, small_dir, tmp_path):
    stream_forecast = frame(
        forecasting.forecast_streamed_hours(spark, small_dir, tmp_path)
    )
    batch_forecast = frame(forecasting.forecast_next_hour(spark, small_dir, tmp_path))
    windows = records(Expected(small_dir).table("stream_latest_windows"))
    measures_by_city = {
        row["city"]: list(row.values())[7:] for row in windows if row["ready"]
    }
    valid_cities = [
        city
        for city, measures in measures_by_city.items()
        if [None] * 24 not in measures
    ]
    assert len(valid_cities) > 5
    assert_same_rows(
        stream_forecast, batch_forecast[batch_forecast.city.isin(valid_cities)]
    )


def test_predicts_new_downloads_from_saved_artifacts_only(spark, small_dir, tmp_path):
    model_dir = copy_tables(tmp_path / "models", small_dir, *MODEL_TABLES)
    baseline = frame(forecasting.predict_new_downloads(spark, small_dir, model_dir))
    download_dir = copy_tables(
        tmp_path / "delivery", small_dir, "archive_payloads", "stations"
    )
    assert_same_rows(
        forecasting.predict_new_downloads(spark, download_dir, model_dir=model_dir),
        baseline,
    )

    readings = [
        reading(DAILY, **row)
        for row in records(Expected(small_dir).table("ingest_daily_archive"))
    ]
    raw_dir = write_observations(tmp_path / "raw", DAILY, readings)
    period = Period(day(-20), day(200))
    cleaned = Expected(raw_dir).frame("clean_daily_observations")
    assert (
        baseline[["city", "time"]].values.tolist()
        == cleaned.groupby("city").tail(-7)[["city", "time"]].values.tolist()
    )
    in_period = baseline[(baseline.time >= period.start) & (baseline.time < period.end)]
    assert 0 < len(in_period) < len(baseline)
    assert_same_rows(
        forecasting.predict_daily_history(
            spark, raw_dir, model_dir=model_dir, period=period
        ),
        in_period,
    )
    with pytest.raises(FileNotFoundError, match="feature_settings"):
        forecasting.forecast_next_day(spark, raw_dir, model_dir=small_dir)


def test_forecast_is_empty_without_training_rows(spark, small_dir, tmp_path):
    write_observations(
        tmp_path, DAILY, [reading(DAILY, "A", day(offset)) for offset in range(9)]
    )
    assert (
        forecasting.forecast_next_day(
            spark, copy_tables(tmp_path, small_dir, *MODEL_TABLES)
        ).count()
        == 0
    )


def test_forecast_origin_is_latest_observed_day_before_request(
    spark, data_dir, expected
):
    features = expected.frame("build_daily_features")
    inputs = expected.table("daily_model_inputs").column_names[3:]
    observations = expected.frame("clean_daily_observations").merge(
        expected.frame("daily_derived_features")
    )
    train = observations[features.split == "train"]
    design = np.column_stack([features[inputs], np.ones(len(features))])

    def fit_coefficients(label, horizon):
        return fit_ridge(*examples(features, inputs, label, "train", horizon)[:2])

    predictions = {
        (task, horizon): train[label].std(ddof=0)
        * design
        @ fit_coefficients(label, horizon)
        + train[label].mean()
        for task, label in VALUE_TASKS.items()
        for horizon in range(1, 8)
    }
    row_index = {
        city: dict(zip(rows.time, rows.index))
        for city, rows in features.groupby("city")
    }
    city_by_request = {
        row["request_id"]: row["city"]
        for row in records(expected.table("resolve_request_stations"))
    }
    requests = records(pq.read_table(table_path(data_dir, "forecast_requests")))
    received_at = {row["request_id"]: row["received_at"] for row in requests}
    expected_rows = []
    for row in records(expected.table("expand_request_calendar")):
        if row.pop("kind") == "daily" and (city := city_by_request[row["request_id"]]):
            target_date = row["time"].date()
            cutoff = min(
                received_at[row["request_id"]].date(),
                target_date - timedelta(days=row["step"]),
            )
            origin = max(
                (obs_date for obs_date in row_index.get(city, ()) if obs_date < cutoff),
                default=None,
            )
            horizon = origin and (target_date - origin).days
            forecast = {
                task: values[row_index[city][origin]]
                for (task, h), values in predictions.items()
                if h == horizon
            }
            metadata = {
                "city": city,
                "time": target_date,
                "origin_time": origin,
                "horizon": horizon,
            }
            expected_rows.append(row | metadata | dict.fromkeys(VALUE_TASKS) | forecast)
    assert {row["wind"] is None for row in expected_rows} == {True, False}
    assert_same_rows(
        forecast_requested_days(spark, data_dir), expected_rows, tolerance=1e-4
    )


def test_jobs_reuse_stored_cleaned_table_and_push_down_date_filter(
    spark, small_dir, tmp_path
):
    expected = Expected(small_dir)
    folder = copy_tables(tmp_path, small_dir, "daily_forecasts")
    clean_daily_observations(spark, small_dir, folder)
    for job in build_daily_features, daily_wide_features, event_metrics:
        assert_same_rows(job(spark, folder), expected.table(job.__name__))
    plan = get_executed_plan(event_metrics(spark, folder))
    assert re.search(
        r"FileScan .*temperature_2m_min.*DataFilters: .*time#\d+ >= 2024-", plan
    )


def test_rejects_features_with_mismatched_scaling(
    spark, small_dir, awkward_dir, tmp_path
):
    model_dir = copy_tables(tmp_path / "models", small_dir, *MODEL_TABLES)
    feature_dir = str(tmp_path / "tables")
    build_daily_features(spark, awkward_dir, model_dir)
    build_daily_features(
        spark, awkward_dir, feature_dir, FeatureSettings(scaling="minmax")
    )
    assert_same_rows(
        *(
            forecasting.forecast_next_day(spark, path, model_dir=model_dir)
            for path in (model_dir, awkward_dir)
        )
    )
    with pytest.raises(ValueError, match="other ids or scales"):
        forecasting.forecast_next_day(spark, feature_dir, model_dir=model_dir)


def test_drops_only_rows_with_invalid_coordinates_without_window_gaps(
    spark, tmp_path, as_if_huge
):
    rows = make_dirty_readings(
        DAILY, {"A": [day(offset) for offset in range(-60, 20)], "B": [day(-1)]}
    )
    bad_coords = {
        day(-50): {"latitude": math.nan},
        day(-31): {"longitude": math.inf},
        day(-30): {"latitude": -math.inf},
    }
    folder = write_observations(
        tmp_path, DAILY, [row | bad_coords.get(row["time"], {}) for row in rows]
    )
    assert (
        clean_daily_observations(spark, folder, tmp_path / "out")
        .filter("city = 'A'")
        .count()
        == 77
    )
    assert (
        read_table(spark, str(tmp_path / "out"), "daily_repairs").first().rows_dropped
        >= 3
    )
    assert_same_rows(
        daily_wide_features(spark, folder),
        Expected(folder).table("daily_wide_features"),
    )
