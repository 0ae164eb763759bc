"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

import os
import re
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationcast.grains import HOURLY
from stationcast.plans.streams import stream_archive_ingest, stream_latest_windows
from stationcast.sources.tables import read_catalog, read_table, table_path
from stationcast.streaming import demand, errors, ingest, latest, rollup
from stationcast.streaming.runner import append_to_history, start, get_affected_days
from tests.builders import day, hour, reading, table, write_observations, write_stations
from tests.support import Expected, assert_same_rows, column, get_executed_plan, records
from tests.test_ingest import ONE_DAY_BODY, write_payloads


def shuffled_stream(spark, folder, table_name, landing_dir):
    """Stream the table's rows in random order from two files, with an empty file between them."""
    rows = pq.read_table(table_path(folder, table_name))
    first_half, second_half = np.array_split(
        np.random.default_rng(3).permutation(len(rows)), 2
    )
    (landing_dir / table_name).mkdir()
    for file_index, row_indices in enumerate((first_half, first_half[:0], second_half)):
        path = landing_dir / table_name / f"{file_index}.parquet"
        pq.write_table(rows.take(row_indices), path)
        os.utime(path, (file_index + 1, file_index + 1))
    reader = spark.readStream.schema(read_table(spark, folder, table_name).schema)
    return reader.option("maxFilesPerTrigger", 1).parquet(str(landing_dir / table_name))


def run_with_crash_and_restart(stream, handler, folder):
    """Fail after the last batch is written but before it is committed to the checkpoint, then restart."""
    batch_ids = []

    def crashing_handler(batch_df, batch_id, path):
        handler(batch_df, batch_id, path)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1, 2]:
            raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        start(stream, crashing_handler, str(folder)).awaitTermination()
    start(stream, crashing_handler, str(folder)).awaitTermination()
    assert batch_ids == [0, 1, 2, 2]


def test_archive_ingest(spark, data_dir, expected, tmp_path):
    payloads = shuffled_stream(spark, data_dir, "archive_payloads", tmp_path)
    run_with_crash_and_restart(
        payloads, partial(ingest.apply_batch, read_catalog(spark, data_dir)), tmp_path
    )
    expected_audit = expected.table("stream_archive_ingest")
    assert_same_rows(ingest.read_audit(spark, str(tmp_path)), expected_audit)
    readings_df = read_table(spark, str(tmp_path), "daily_readings").drop(
        "batch", "position"
    )
    assert_same_rows(
        readings_df,
        records(expected.table("archived_daily_readings").drop_columns("position")),
    )
    rejected_count = sum(row["status"] != "accepted" for row in records(expected_audit))
    assert read_table(spark, str(tmp_path), "quarantine").count() == rejected_count


def test_daily_rollup(spark, awkward_dir, tmp_path):
    run_with_crash_and_restart(
        shuffled_stream(spark, awkward_dir, "hourly_observations", tmp_path),
        rollup.apply_batch,
        tmp_path,
    )
    expected_rows = Expected(awkward_dir).table("stream_daily_rollup")
    assert_same_rows(
        rollup.open_daily_table(spark, str(tmp_path)).read(), expected_rows
    )


def test_latest_windows(spark, awkward_dir, tmp_path):
    run_with_crash_and_restart(
        shuffled_stream(spark, awkward_dir, "hourly_observations", tmp_path),
        latest.apply_batch,
        tmp_path,
    )
    expected_rows = Expected(awkward_dir).table("stream_latest_windows")
    assert_same_rows(latest.read_windows(spark, str(tmp_path)), expected_rows)
    assert latest.open_state_table(spark, str(tmp_path)).read().count() <= 24 * len(
        expected_rows
    )


def test_forecast_errors(spark, small_dir, tmp_path):
    streams = (
        shuffled_stream(spark, small_dir, name, tmp_path)
        for name in ("daily_forecasts", "daily_observations")
    )
    run_with_crash_and_restart(
        errors.union_streams(*streams), errors.apply_batch, tmp_path
    )
    expected_rows = Expected(small_dir).table("stream_forecast_errors")
    assert_same_rows(errors.read_errors(spark, str(tmp_path)), expected_rows)


def test_request_demand(spark, data_dir, expected, tmp_path):
    requests = shuffled_stream(spark, data_dir, "forecast_requests", tmp_path)
    run_with_crash_and_restart(
        requests,
        partial(demand.apply_batch, read_table(spark, data_dir, "stations")),
        tmp_path,
    )
    assert_same_rows(
        demand.open_demand_table(spark, str(tmp_path)).read(),
        expected.table("stream_request_demand"),
    )


def test_multi_file_table_is_streamed_in_place_and_rerun_reads_only_new_files(
    spark, awkward_dir, tmp_path
):
    rows = pq.read_table(table_path(awkward_dir, "hourly_observations"))
    source_dir = tmp_path / "hourly_observations.parquet"
    source_dir.mkdir()
    for file_index, row_indices in enumerate(np.array_split(np.arange(len(rows)), 3)):
        pq.write_table(rows.take(row_indices), source_dir / f"{file_index}.parquet")
        if file_index:
            windows_df = stream_latest_windows(
                spark, str(tmp_path), tmp_path / "out", batches=2
            )
    assert_same_rows(windows_df, Expected(awkward_dir).table("stream_latest_windows"))
    assert latest.open_state_table(spark, str(tmp_path / "out")).version == 3
    assert not (tmp_path / "out" / "landing").exists()


def test_table_growing_from_single_file_is_ingested_exactly_once(spark, tmp_path):
    payloads_dir = write_payloads(tmp_path / "all", *[("A", 200, ONE_DAY_BODY)] * 9)
    payloads = pq.read_table(table_path(payloads_dir, "archive_payloads"))
    folder = write_stations(tmp_path, "A")
    source_dir = tmp_path / "archive_payloads.parquet"
    source_dir.mkdir()
    for file_index in range(3):
        pq.write_table(
            payloads.slice(3 * file_index, 3), source_dir / f"{file_index}.parquet"
        )
        audit_df = stream_archive_ingest(spark, folder, tmp_path / "out")
        assert column(audit_df, "payload_id", order="payload_id") == list(
            range(3 * file_index + 3)
        )


def test_old_windows_expire_and_modified_single_file_source_is_rejected(
    spark, tmp_path
):
    rows = [reading(HOURLY, "A", hour(n)) for n in range(30)]
    folder = write_observations(tmp_path, HOURLY, rows)
    for _ in range(2):
        assert (
            stream_latest_windows(spark, folder, tmp_path / "out", batches=5)
            .first()
            .ready
        )
    assert len(list((tmp_path / "out" / "latest" / "data").iterdir())) == 2
    with pytest.raises(ValueError, match="was replaced"):
        stream_latest_windows(
            spark, write_observations(tmp_path, HOURLY, rows[1:]), tmp_path / "out"
        )


def test_window_group_limit_is_applied_before_single_shuffle(spark, awkward_dir):
    plan = get_executed_plan(
        latest.latest_readings(read_table(spark, awkward_dir, "hourly_observations"))
    )
    _, pre_shuffle_plan = plan.split("- Exchange")
    assert re.search(r"WindowGroupLimit .*dense_rank.* 24, Partial", pre_shuffle_plan)


def test_single_row_batch_reads_only_its_partition_and_day(spark, tmp_path):
    rows = [(f"city {city}", day(n)) for city in range(20) for n in range(90)]
    for batch_id, batch in enumerate([rows, rows[40:41]]):
        history = append_to_history(
            table(spark, batch, "city string, time date"),
            batch_id,
            str(tmp_path),
            city_buckets=4,
        )
    _, affected_df = get_affected_days(history)
    assert affected_df.collect() == [rows[40]] * 2
    assert (
        len(history.read().inputFiles()),
        sum("history" in path for path in affected_df.inputFiles()),
    ) == (13, 2)
    assert "2024-02-10" in get_executed_plan(affected_df).split("DataFilters")[1]
