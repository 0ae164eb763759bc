import math
from datetime import date, datetime

import numpy as np
import pytest

from stationcast.grains import WEATHER_CODE, DAILY, HOURLY
from stationcast.operators import cleaning, profiling, reshape
from stationcast.plans import cleaning as jobs
from stationcast.plans.profiling import approx_measure_profile
from stationcast.sources.tables import read_observations, read_table
from tests.builders import (
    day,
    hour,
    observation_schema,
    reading,
    table,
    write_observations,
    write_table,
)
from tests.support import assert_quantile, column, records


def test_fill_rule_is_chosen_by_first_matching_keyword():
    names = (
        "apparent_temperature",
        "rain_sum",
        "wind_gusts_10m",
        WEATHER_CODE,
        "cloud_cover",
        "wind_temperature",
    )
    assert cleaning.columns_for_fill_rule("zero", names) == ["rain_sum"]
    assert cleaning.columns_for_fill_rule("carry", names) == [
        "wind_gusts_10m",
        WEATHER_CODE,
    ]
    assert cleaning.columns_for_fill_rule("interpolate", names) == [
        "apparent_temperature",
        "cloud_cover",
        "wind_temperature",
    ]


def test_cleaning_job_imputes_before_clipping_and_reports_repairs(spark, tmp_path):
    # The note column holds deliberately garbled, synthetic text (mojibake).
    rows = [
        reading(
            DAILY,
            "A",
            day(0),
            temperature_2m_max=0,
            rain_sum=-3,
            visibility=2,
            note="Ã¤Ã¶",
        ),
        reading(DAILY, "A", day(1), temperature_2m_max=math.inf, note="Ã¼"),
        reading(DAILY, "A", day(2), temperature_2m_max=80, visibility=4),
        reading(DAILY, "B", day(0), wind_speed_10m_max=None, rain_sum=-1),
    ]
    schema = (
        f"{observation_schema(DAILY)}, visibility double, note string, uv_index double"
    )
    cleaned_df = jobs.clean_daily_observations(
        spark, write_table(tmp_path, "daily_observations", rows, schema), tmp_path
    )
    assert column(cleaned_df, "temperature_2m_max") == [0, 40, 50]
    stored_df = read_table(spark, str(tmp_path), "cleaned_daily")
    assert stored_df.columns == [*DAILY.cleaned_columns, "visibility", "in_year"]
    assert column(stored_df, "visibility") == [2, 3, 4]
    assert read_table(spark, str(tmp_path), "daily_repairs").first().asDict() == {
        "rows_read": 4,
        "rows_dropped": 1,
        "values_floored": 1,
        "values_clipped": 1,
        "noise_columns": {
            "data_type": "constant",
            "note": "garbled",
            "uv_index": "empty",
        },
    }
    missing_counts = dict(
        read_table(spark, str(tmp_path), "daily_missing_values")
        .filter("missing > 0")
        .collect()
    )
    assert missing_counts == {
        "temperature_2m_max": 1,
        "wind_speed_10m_max": 1,
        "visibility": 2,
    }


def test_cleaning_empty_table_overwrites_previous_output(spark, tmp_path):
    for name, rows in (("full", [reading(DAILY, "A", day(0))]), ("empty", [])):
        folder = write_observations(tmp_path / name, DAILY, rows)
        assert jobs.clean_daily_observations(
            spark, folder, tmp_path / "out"
        ).count() == len(rows)


def test_validation_routes_each_distinct_row_to_one_output(
    spark, awkward_dir, tmp_path
):
    quarantined_count = jobs.validate_hourly_observations(
        spark, awkward_dir, tmp_path
    ).count()
    verdict_counts = dict(
        read_table(spark, str(tmp_path), "validated_hourly")
        .groupBy("verdict")
        .count()
        .collect()
    )
    assert verdict_counts["quarantined"] == quarantined_count
    assert (
        sum(verdict_counts.values())
        == read_observations(spark, awkward_dir, HOURLY).distinct().count()
    )


def test_validation_reports_all_missing_and_mistyped_columns(spark, awkward_dir):
    raw_df = read_observations(spark, awkward_dir, HOURLY)
    with pytest.raises(
        ValueError, match="pressure_msl is absent; precipitation is string, not double"
    ):
        cleaning.validate(
            raw_df.drop("pressure_msl").withColumn("precipitation", raw_df.city), HOURLY
        )


def test_drops_noise_and_duplicate_columns(spark, small_dir):
    df = spark.sql(
        "SELECT id AS a, 7 AS a, 1 AS kept, IF(id = 0, NULL, 0D) AS `st.uck`, map(id, 1) AS m FROM range(3)"
    )
    informative_df, drop_reasons = profiling.drop_noise(df, keep=["kept"])
    assert (informative_df.columns, drop_reasons) == (
        ["a", "kept", "m"],
        {"st.uck": "constant"},
    )
    assert column(informative_df, "a", order="a") == [0, 1, 2]
    assert jobs.drop_hourly_noise_columns(spark, small_dir).columns == [
        *HOURLY.cleaned_columns,
        "fetched_at",
    ]


def test_split_date_bound_includes_whole_day(spark):
    df = table(spark, [(hour(n),) for n in (-25, -24, -1, 0, 24)], "time timestamp_ntz")
    assert column(reshape.with_split(df), "split") == ["train"] * 3 + ["test"] * 2
    assert column(reshape.with_split(df, day(1), date(2023, 12, 31)), "split") == [
        "train"
    ] * 3 + ["test"]
    assert column(reshape.with_split(df, day(1), datetime(2023, 12, 31)), "split") == [
        "train"
    ] * 2 + ["test"]


def test_sampling_is_deterministic_across_partitioning_and_input_size(spark):
    df = spark.range(20_000)

    def sample_ids(source_df, **options):
        return set(
            column(
                reshape.sample_rows(source_df, 0.1, keys=["id"], **options),
                "id",
                order="id",
            )
        )

    sample = sample_ids(df)
    assert 1800 < len(sample) < 2200
    assert sample == sample_ids(df.repartition(3)) != sample_ids(df, seed=1)
    assert sample_ids(spark.range(100)) == {row_id for row_id in sample if row_id < 100}


def test_approximate_profile_is_within_error_bounds(spark, data_dir, expected):
    raw_by_country = dict(
        list(
            expected.connection.sql("FROM hourly_observations").df().groupby("country")
        )
    )
    profile = records(approx_measure_profile(spark, data_dir))
    assert len(profile) == sum(
        np.isfinite(pdf[list(HOURLY.quantities)]).any().sum()
        for pdf in raw_by_country.values()
    )
    for row in profile:
        values = raw_by_country[row["country"]][row["measure"]].to_numpy()
        values = values[np.isfinite(values)]
        assert (row["n"], row["minimum"], row["maximum"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row["distinct_values"] == pytest.approx(
            len(np.unique(values)), rel=0.1, abs=2
        )
        for name, quantile in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            assert_quantile(row[name], values, quantile)
