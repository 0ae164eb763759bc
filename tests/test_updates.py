import math
from datetime import datetime

import pytest

from stationcast.grains import DAILY
from stationcast.plans import inputs, updates
from stationcast.runtime import files
from stationcast.sources.monthly import MonthlyTable, Retention
from tests.builders import day, reading, table, write_observations
from tests.support import Expected, assert_same_rows, column, records


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def make_df(*pairs):
        return table(
            spark,
            [(day(offset), value) for offset, value in pairs],
            "time date, value int",
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    MonthlyTable(spark, str(tmp_path)).replace(make_df((0, 1), (1, 1), (40, 1)))
    monthly_table = MonthlyTable(spark, str(tmp_path))
    updates_df = make_df((1, 2), (2, 2))
    february_files = monthly_table.read(["2024-02-01"]).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish_json", raise_interrupt)
        monthly_table.upsert(
            updates_df, updates_df.select("time"), monthly_table.parts_of(updates_df)
        )
    concurrent_writer = MonthlyTable(spark, str(tmp_path))
    assert column(concurrent_writer.read(), "value") == [1, 1, 1]
    monthly_table.upsert(
        updates_df, updates_df.select("time"), monthly_table.parts_of(updates_df)
    )
    assert column(monthly_table.read(), "value") == [1, 2, 2, 1]
    assert monthly_table.read(["2024-02-01"]).inputFiles() == february_files
    with pytest.raises(FileExistsError):
        concurrent_writer.append(updates_df)


def test_compaction_preserves_rows_and_batch_id_and_supersedes_old_folders(
    spark, tmp_path
):
    monthly_table = MonthlyTable(spark, str(tmp_path))
    for batch_id, offset in enumerate((0, 1, 2, 40)):
        monthly_table.append(
            table(spark, [(day(offset), batch_id)], "time date, value int"),
            batch=batch_id,
        )
    assert monthly_table.superseded() == []
    monthly_table.compact(max_folders=2)
    assert (column(monthly_table.read(), "value"), monthly_table.note) == (
        [0, 1, 2, 3],
        {"batch": 3},
    )
    assert (
        len(monthly_table.read().inputFiles()),
        len(monthly_table.superseded()),
    ) == (2, 3)


def test_retention_deletes_only_expired_files_written_in_its_scope(spark, tmp_path):
    def overwrite_partitions(*offsets):
        df = table(
            spark,
            [(day(offset), monthly_table.version) for offset in offsets],
            "time date, value int",
        )
        monthly_table.replace(df, monthly_table.parts_of(df))
        return monthly_table.read()

    monthly_table = MonthlyTable(spark, str(tmp_path))
    earlier_run_df = overwrite_partitions(0)
    with Retention(versions=2).applied():
        *_, previous_df, current_df = [
            overwrite_partitions(0, 40),
            overwrite_partitions(0),
            overwrite_partitions(0),
            overwrite_partitions(0),
        ]
    assert [
        column(df, "value") for df in (earlier_run_df, previous_df, current_df)
    ] == [[0], [3, 1], [4, 1]]
    assert len(list(tmp_path.glob("data/*/*/*.parquet"))) == 4


def test_upsert_daily_observations_is_idempotent(spark, small_dir, tmp_path):
    first_df, second_df = (
        updates.upsert_daily_observations(spark, small_dir, tmp_path) for _ in range(2)
    )
    assert_same_rows(second_df.drop("action"), first_df.drop("action"), tolerance=0)
    assert (
        set(column(second_df, "action")) == {"kept"} != set(column(first_df, "action"))
    )


def _expected_changes(old, new):
    old, new = (
        {(row["city"], row["time"]): row for row in records(snapshot)}
        for snapshot in (old, new)
    )
    for key, row in (old | new).items():
        if key not in old or key not in new:
            yield row | {"change": "inserted" if key in new else "deleted"}
        elif any(
            not math.isclose(row[name], old[key][name], rel_tol=0, abs_tol=1e-9)
            for name in DAILY.measures
        ):
            yield row | {"change": "updated"}


def test_incremental_refresh_matches_full_recompute(
    spark, data_dir, expected, tmp_path
):
    new = expected.table("clean_daily_observations")
    old = Expected(data_dir, daily_observations="fetched_at < '2024-07-01'").table(
        "clean_daily_observations"
    )
    assert_same_rows(
        updates.refresh_cleaned_daily(spark, data_dir, tmp_path),
        _expected_changes(old, new),
    )
    assert updates.refresh_cleaned_daily(spark, data_dir, tmp_path).count() == 0
    cleaned_table = MonthlyTable(spark, str(tmp_path / "cleaned_daily"))
    assert cleaned_table.version == 2
    assert_same_rows(cleaned_table.read(), new)


def test_late_arriving_rows_update_imputed_values_and_can_delete_a_city(
    spark, tmp_path
):
    late_arrival = {"fetched_at": datetime(2024, 7, 1)}
    rows = [
        reading(DAILY, "refilled", day(0), temperature_2m_max=0),
        reading(DAILY, "refilled", day(1), temperature_2m_max=None),
        reading(DAILY, "refilled", day(90), temperature_2m_max=8, **late_arrival),
        reading(DAILY, "removed", day(200), temperature_2m_max=5),
        reading(DAILY, "removed", day(200), wind_speed_10m_max=None, **late_arrival),
        reading(DAILY, "untouched", day(0)),
    ]
    changes_df = updates.refresh_cleaned_daily(
        spark, write_observations(tmp_path, DAILY, rows), tmp_path
    )
    assert column(changes_df, "change") == ["updated", "inserted", "deleted"]
    assert column(changes_df, "temperature_2m_max") == [4, 8, 5]
    assert set(
        column(MonthlyTable(spark, str(tmp_path / "cleaned_daily")).read(), "city")
    ) == {"refilled", "untouched"}


def test_refresh_detects_changes_regardless_of_fetch_time(spark, tmp_path):
    rows = [reading(DAILY, city, day(0)) for city in ("A", "B", "withdrawn")]
    updates.refresh_cleaned_daily(
        spark, write_observations(tmp_path / "1", DAILY, rows), tmp_path
    )
    late_rows = [
        reading(DAILY, "A", day(1)),
        reading(DAILY, "B", day(1), fetched_at=datetime(2024, 2, 1)),
    ]
    input_dir = write_observations(tmp_path / "2", DAILY, rows[:2] + late_rows)
    changes_df = updates.refresh_cleaned_daily(spark, input_dir, tmp_path)
    assert column(changes_df, "change", order="city") == [
        "inserted",
        "inserted",
        "deleted",
    ]
    assert updates.refresh_cleaned_daily(spark, input_dir, tmp_path).count() == 0
    assert_same_rows(
        inputs.cleaned(spark, str(tmp_path), DAILY),
        Expected(input_dir).table("clean_daily_observations"),
    )
