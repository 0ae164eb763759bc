"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

from stationcast.grains import HOURLY
from stationcast.plans import evaluation, inputs, profiling, samples
from tests.support import get_executed_plan


def get_shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?|, \d+$", "", keys)
        for keys in re.findall(r"- Exchange \w+partitioning\((.*?)\)", plan)
    ]


def test_unskewed_stations_are_cleaned_and_aggregated_in_one_shuffle_and_sort(
    spark, small_dir
):
    plan = get_executed_plan(profiling.severe_days_by_season(spark, small_dir))
    assert get_shuffle_keys(plan) == ["city"]
    assert plan.count(" Sort ") == 1 and "Python" not in plan


def test_skewed_station_is_deduplicated_map_side_then_partitioned_by_time(
    spark, awkward_dir, as_if_huge
):
    plan = get_executed_plan(inputs.cleaned(spark, awkward_dir, HOURLY))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "city, _block" in get_shuffle_keys(plan)
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (2, 1)


def test_hourly_windows_shuffle_once_by_chunk(spark, small_dir):
    plan = get_executed_plan(samples.hourly_window_samples(spark, small_dir))
    assert get_shuffle_keys(plan) == ["city, split, _chunk"]
    assert plan.count(" Sort ") == 1


def test_scans_prune_unused_columns(spark, small_dir):
    plan = get_executed_plan(profiling.station_coverage(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert set(schemas) == {"city:string,time:timestamp_ntz", "city:string,time:date"}


def test_exact_auc_avoids_single_partition_stages(spark, small_dir):
    plan = get_executed_plan(evaluation.event_metrics(spark, small_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)
