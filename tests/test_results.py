"""Tests that every job with a reference SQL query returns the same rows as that query."""

import pytest

from stationcast.cli import discover_jobs
from stationcast.plans import sql
from tests.support import Expected, assert_same_rows

JOBS = discover_jobs()

# Dividing by scaled values close to zero magnifies the rounding error of their mean.
TOLERANCES = {"evaluate_linear_models": 1e-6}


@pytest.mark.parametrize("name", sorted(sql.names() & JOBS.keys()))
def test_job_matches_reference_sql(spark, data_dir, expected, name):
    assert_same_rows(
        JOBS[name](spark, data_dir), expected.table(name), TOLERANCES.get(name, 1e-9)
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_daily_observations",
        "clean_hourly_observations",
        "hourly_last_step_features",
        "hourly_window_samples",
    ],
)
def test_large_table_code_paths_match_reference_sql(
    spark, awkward_dir, as_if_huge, name
):
    assert_same_rows(JOBS[name](spark, awkward_dir), Expected(awkward_dir).table(name))
