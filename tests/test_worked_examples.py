"""Test edge cases against hand-calculated values, independently of the reference SQL used to validate the jobs."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stationcast.functions import probability
from stationcast.grains import DAILY, HOURLY
from stationcast.models import linear
from stationcast.operators import features, forecasts, metrics, profiling, samples
from stationcast.operators.series import Series
from stationcast.operators.windows import Windows
from tests.builders import day, hour, observation_schema, reading, table
from tests.support import column


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def readings(spark, grain, rows):
    return table(spark, rows, observation_schema(grain))


def test_profiling_detects_missing_outlier_infinite_and_constant_values(spark):
    rows = [(-50, None, 7), (50, math.nan, 7), (50.1, 0, None), (math.inf, -0.1, 7)]
    df = table(spark, rows, "temperature_2m double, rain double, cloud_cover double")
    assert collect_sorted_tuples(profiling.missing_profile(df)) == [
        ("cloud_cover", 1, 25, 2),
        ("rain", 2, 50, 1),
    ]
    assert collect_sorted_tuples(profiling.outlier_counts(df)) == [
        ("rain", 1, 0, 1),
        ("temperature_2m", 0, 2, 2),
    ]
    assert collect_sorted_tuples(profiling.quality_report(df)) == [
        ("cloud_cover", 4, 1, 0, True),
        ("rain", 4, 2, 0, False),
        ("temperature_2m", 4, 0, 1, False),
    ]


def test_summary_and_coverage_handle_duplicates_and_cross_block_gaps(spark):
    rows = [
        ("A", hour(0), 1),
        ("A", hour(0), 1),
        ("A", hour(400), 5),
        ("B", hour(1), 5),
    ]
    df = table(spark, rows, "city string, time timestamp_ntz, rain double")
    assert collect_sorted_tuples(profiling.dataset_summary(df, ["rain"])) == [
        ("rain", 4, 2, hour(0), hour(400), 3, 2)
    ]
    assert collect_sorted_tuples(profiling.coverage_report(df, Series.of(HOURLY))) == [
        ("A", 3, 2, hour(0), hour(400), 1_440_000),
        ("B", 1, 1, hour(1), hour(1), None),
    ]


def test_extreme_days_exclude_out_of_range_values_and_break_ties_by_day_and_city(spark):
    cases = [("C", 0, -50.1), ("B", 1, -50), ("A", 1, -50), ("Z", 0, -50), ("D", 0, 3)]
    daily_df = readings(
        spark,
        DAILY,
        [
            reading(DAILY, city, day(n), temperature_2m_min=min_temp)
            for city, n, min_temp in cases
        ],
    )
    coldest_df = profiling.extreme_days(daily_df, 3).where("ranking = 'coldest'")
    assert column(coldest_df, "city", order="place") == ["Z", "A", "B"]


def test_calendar_features_at_year_boundaries(spark):
    timestamps_df = table(
        spark,
        [(datetime(2023, 1, 1, 4),), (datetime(2024, 12, 31, 18),)],
        "time timestamp_ntz",
    )
    first, last = features.with_calendar_features(timestamps_df, HOURLY).collect()
    assert first[1:12] == (2023, 1, 1, 4, 1, 6, 1, 52, 1, "night", "winter")
    assert last[1:12] == (2024, 12, 31, 18, 366, 1, 4, 1, 0, "evening", "winter")
    assert (
        first.month_sin,
        first.hour_cos,
        last.month_cos,
        last.hour_sin,
    ) == pytest.approx((0.5, 0.5, 1, -1))
    # The cyclical encoding uses a 365-day period even in leap years, so day 366 encodes the same as day 1.
    assert (first.day_of_year_sin, last.day_of_year_sin) == pytest.approx(
        (0.0172134, 0.0172134), abs=1e-7
    )


def test_apparent_temperatures_wind_components_and_region_flags_at_thresholds(spark):
    columns = (
        "temperature_2m",
        "wind_speed_10m",
        "wind_gusts_10m",
        "wind_direction_10m",
        "latitude",
        "longitude",
    )
    cases = [
        (10, 1, 3, 90, 55, 0),
        (10.1, 0, 0.5, 0, -55.1, 0),
        (27, 2, 30, 180, 45, -10),
        (30, 1, 1, 0, 35, 35.1),
    ]
    rows = [
        reading(
            HOURLY, "A", hour(0), relative_humidity_2m=0, **dict(zip(columns, case))
        )
        for case in cases
    ]
    result_pdf = features.with_derived(readings(spark, HOURLY, rows), HOURLY).toPandas()
    assert result_pdf.wind_chill.tolist() == pytest.approx(
        [13.12 + 6.215 - 11.37 + 3.965, 10.1, 27, 30]
    )
    assert result_pdf.heat_index.tolist() == pytest.approx(
        [10, 10.1, 27, -8.784695 + 48.3418233 - 11.077281]
    )
    assert result_pdf.gust_factor.tolist() == pytest.approx([3, 5, 10, 1])
    assert [*result_pdf.wind_u, *result_pdf.wind_v] == pytest.approx(
        [-1, 0, 0, 0, 0, 0, 2, -1]
    )
    assert (
        result_pdf.is_high_latitude.tolist(),
        result_pdf.is_mediterranean.tolist(),
    ) == ([0, 1, 0, 0], [0, 0, 1, 0])


def test_lag_rolling_delta_and_cross_features_over_seven_day_window(spark):
    rows = [
        reading(
            DAILY,
            "A",
            day(54 + n),
            temperature_2m_mean=n + 1,
            precipitation_sum=2**n,
            wind_speed_10m_max=9,
        )
        for n in range(8)
    ]
    features_df = features.with_derived(
        features.with_calendar_features(readings(spark, DAILY, rows), DAILY), DAILY
    )
    windows = Windows(
        features_df.selectExpr("*", "0 AS city_id", "0 AS country_id"),
        Series(block_span=None),
        7,
    )
    expected_stddev = math.sqrt(28 / 6)
    ((_, time, *wide_features),) = windows.select(samples.daily_wide(windows)).collect()
    assert time == day(61)
    assert wide_features[:14] == pytest.approx(
        [7, 6, 64, 32, 9, 50, 10, 4, expected_stddev, 6, 127, 112, 1, 6]
    )
    assert wide_features[14:] == [3 * 64, 50 * 7, 0, 9, 0, 0, 64, 3]
    summary = samples.daily_summary(windows).first()
    assert [summary[name][4] for name in samples.SUMMARY_COLUMNS[:4]] == pytest.approx(
        [4, expected_stddev, 7, 6]
    )
    assert (summary.deviations[0], summary.season_id) == (0, 1)


def test_hourly_wide_features_use_last_input_row_without_target_leakage(spark):
    measurements = (
        {"pressure_msl": 1000 + n, "temperature_2m": n, "wind_speed_10m": 2 * n}
        for n in range(25)
    )
    rows = [
        reading(HOURLY, "A", hour(n), **overrides)
        for n, overrides in enumerate(measurements)
    ]
    features_df = features.with_derived(
        features.with_calendar_features(readings(spark, HOURLY, rows), HOURLY), HOURLY
    )
    encoded_df = features_df.selectExpr(
        "*", *(f"0 AS {name}_id" for name in HOURLY.categories)
    )
    windows = Windows(encoded_df, Series(block_span=None), 24)
    (sample,) = samples.network_inputs(windows, HOURLY).collect()
    assert (sample.time, len(sample.wide), sample.wide[:7]) == (
        hour(24),
        21,
        [1023, 23, 46, 2024, 1, 1, 23],
    )


def test_sigmoid_probabilities_at_midpoint_and_one_scale_unit_above(spark):
    amount_probs = (
        probability.amount_probability(F.lit(value), "sigmoid") for value in (0.0, 10.0)
    )
    windy_probs = (
        probability.windy_probability(F.lit(value), "sigmoid") for value in (5.0, 20.0)
    )
    assert tuple(
        spark.range(1).select(*amount_probs, *windy_probs).first()
    ) == pytest.approx((0.5, 0.7310586) * 2)


def test_residuals_are_actual_minus_predicted(spark):
    predictions_df = table(spark, [(1, 2), (5, 2)], "actual double, predicted double")
    assert collect_sorted_tuples(metrics.residual_statistics(predictions_df, [])) == [
        (2, 3, 2, 2, 0, 1, 2, -1, 3)
    ]


def test_feature_importance_is_normalized_abs_coefficient_times_stddev(spark):
    coefficients = [
        ("wind", "a", -3),
        ("wind", "b", 0.5),
        ("wind", "c", 99),
        ("wind", "intercept", 7),
    ]
    training_df = table(spark, [(0, 0, 1), (2, 4, 1)], "a double, b double, c double")
    importance_df = linear.feature_importance(
        table(spark, coefficients, "task string, feature string, coefficient double"),
        training_df,
    )
    assert collect_sorted_tuples(
        importance_df.select("feature", "importance", "place")
    ) == [("a", 0.75, 1), ("b", 0.25, 2), ("c", 0, 3)]


def test_reconciliation_requires_all_24_on_the_hour_readings(spark):
    hourly_rows = [
        reading(HOURLY, "A", hour(n), temperature_2m=n) for n in (*range(47), 23.5)
    ]
    daily_rows = [reading(DAILY, "A", day(n)) for n in range(2)]
    result_df = profiling.reconcile_grains(
        readings(spark, HOURLY, hourly_rows), readings(spark, DAILY, daily_rows)
    )
    assert collect_sorted_tuples(result_df) == [("A", day(0), 22, -1, 10.5, 23, 23, 0)]


def test_skill_score_requires_previous_calendar_day_and_nonzero_baseline_error(spark):
    wind_readings = [("A", 0, 2), ("A", 1, 6), ("A", 3, 9), ("B", 0, 4), ("B", 1, 4)]
    daily_df = readings(
        spark,
        DAILY,
        [
            reading(DAILY, city, day(n), wind_speed_10m_max=speed)
            for city, n, speed in wind_readings
        ],
    )
    actuals_df = forecasts.get_actuals_with_baselines(daily_df, ["wind"])
    predictions_df = actuals_df.selectExpr(
        "city", "actual_wind AS actual", "baseline_wind AS baseline", "5D AS predicted"
    )
    assert collect_sorted_tuples(
        metrics.skill_over_baseline(predictions_df, ["city"])
    ) == [("A", 1, 1, 4, 0.75), ("B", 1, 1, 0, None)]
