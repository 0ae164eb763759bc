"""Reads of a stored cleaned table reflect later changes to the raw table."""

import shutil

import pyarrow.parquet as pq
import pytest

from stationcast.grains import DAILY
from stationcast.models.features import FeatureSet
from stationcast.plans.cleaning import clean_daily_observations
from stationcast.plans.profiling import severe_days_by_season
from stationcast.plans.updates import refresh_cleaned_daily
from stationcast.sources import cleaned
from stationcast.sources.cleaned import read_cleaned
from tests.builders import (
    arrow_table,
    day,
    make_dirty_readings,
    observation_schema,
    reading,
    write_observations,
)
from tests.support import Expected, assert_same_rows

INITIAL_READINGS = make_dirty_readings(
    DAILY, {city: [day(n) for n in range(-30, 10, 2)] for city in "ABC"}
)
LATE_READINGS = [
    reading(DAILY, city, day(n), temperature_2m_mean=30.0)
    for city in "AD"
    for n in (-21, 3, 40)
]


def write_landing_file(folder, filename, rows):
    path = folder / "daily_observations.parquet" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, observation_schema(DAILY)), path)
    return path


def build_expected(tmp_path, rows):
    return Expected(write_observations(tmp_path / "expected", DAILY, rows))


@pytest.fixture
def cleaned_again(monkeypatch):
    """Record which cities are re-cleaned on each read."""
    calls, original_clean = [], cleaned.clean

    def spy_clean(raw_df, grain):
        calls.append(
            "".join(
                sorted(row.city for row in raw_df.select("city").distinct().collect())
            )
        )
        return original_clean(raw_df, grain)

    monkeypatch.setattr(cleaned, "clean", spy_clean)
    return calls


@pytest.mark.parametrize(
    ("job", "target"),
    [
        (clean_daily_observations, "raw"),
        (clean_daily_observations, "apart"),
        (refresh_cleaned_daily, "apart"),
    ],
)
def test_recleans_only_cities_in_added_files(
    spark, tmp_path, cleaned_again, job, target
):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / target)
    write_landing_file(raw_dir, "first.parquet", INITIAL_READINGS)
    job(spark, str(raw_dir), output_dir)
    write_landing_file(raw_dir, "late [1] 50%.parquet", LATE_READINGS)
    expected = build_expected(tmp_path, INITIAL_READINGS + LATE_READINGS)
    assert_same_rows(
        severe_days_by_season(spark, output_dir),
        expected.table("severe_days_by_season"),
    )
    assert cleaned_again == ["AD"]
    job(spark, str(raw_dir), output_dir)
    assert_same_rows(
        read_cleaned(spark, output_dir, DAILY),
        expected.table("clean_daily_observations"),
    )
    assert cleaned_again == ["AD"]


def test_modified_or_deleted_files_trigger_full_reclean_unless_source_is_missing(
    spark, tmp_path, cleaned_again
):
    folder = str(tmp_path)
    late_file = write_landing_file(tmp_path, "late.parquet", LATE_READINGS)
    write_landing_file(tmp_path, "first.parquet", INITIAL_READINGS)
    stored = clean_daily_observations(spark, folder, folder).toArrow()
    write_landing_file(tmp_path, late_file.name, LATE_READINGS[:1])
    features_df = FeatureSet.from_observations(spark, folder, DAILY).rows()
    assert_same_rows(
        features_df,
        build_expected(tmp_path, INITIAL_READINGS + LATE_READINGS[:1]).table(
            "build_daily_features"
        ),
    )
    late_file.unlink()
    assert_same_rows(
        read_cleaned(spark, folder, DAILY),
        build_expected(tmp_path, INITIAL_READINGS).table("clean_daily_observations"),
    )
    shutil.rmtree(late_file.parent)
    assert_same_rows(read_cleaned(spark, folder, DAILY), stored)
    assert cleaned_again == ["ABC", "ABC"]


def test_recleans_raw_table_when_source_manifest_is_missing(
    spark, tmp_path, cleaned_again
):
    write_landing_file(tmp_path, "first.parquet", INITIAL_READINGS)
    stored = clean_daily_observations(spark, str(tmp_path), tmp_path).toArrow()
    (tmp_path / "cleaned_daily.parquet" / "_source.json").unlink()
    shutil.rmtree(tmp_path / "cleaned_daily.parquet" / "in_year=2024")
    assert_same_rows(read_cleaned(spark, str(tmp_path), DAILY), stored)
    assert cleaned_again == ["ABC"]
