import csv
import math
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from stationcast.grains import DAILY, GRAINS, HOURLY
from stationcast.plans import ingest
from stationcast.sources import ledger, station_csv
from stationcast.sources.tables import read_table
from tests.builders import FETCHED_AT, day, write_stations, write_table
from tests.support import Expected, assert_same_rows, column, records

PAYLOADS_SCHEMA = "payload_id bigint, city string, fetched_at timestamp_ntz, http_status int, body string"

ONE_DAY_BODY = '{"daily": {"time": ["2024-01-01"], "rain_sum": [1]}}'


def write_payloads(folder, *payloads):
    """Write the stations and the (city, status, body) payloads, with sequential IDs and the same fetch timestamp."""
    write_stations(folder, "A", "B", "C", "D")
    rows = [
        (payload_id, city, FETCHED_AT, status, body)
        for payload_id, (city, status, body) in enumerate(payloads)
    ]
    return write_table(folder, "archive_payloads", rows, PAYLOADS_SCHEMA)


def get_csv_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.csv")}


def test_quarantines_invalid_payloads_with_first_rejection_reason(spark, tmp_path):
    # Synthetic payloads that are deliberately invalid.
    expected_reasons = {
        ("nowhere", None, None): "http_error",
        ("A", 429, ONE_DAY_BODY): "http_error",
        ("a", 200, "<html>"): "unknown_city",
        **{
            ("A", 200, body): "bad_json"
            for body in (
                None,
                "",
                "null",
                f"[{ONE_DAY_BODY}]",
                ONE_DAY_BODY[:-1],
                f"{ONE_DAY_BODY} x",
            )
        },
        ("A", 200, ONE_DAY_BODY.replace('"', "'")): "bad_json",
        ("A", 200, f'{ONE_DAY_BODY},"x":1'): "bad_json",
        ("A", 200, f'1,"body":{ONE_DAY_BODY}'): "bad_json",
        ("A", 200, f"{ONE_DAY_BODY},{ONE_DAY_BODY}"): "bad_json",
        ("A", 200, f'{{}}],"parts":[{ONE_DAY_BODY}'): "bad_json",
        ("A", 200, f'{ONE_DAY_BODY},{{"_seal":"guess"}}]}}'): "bad_json",
        (
            "A",
            200,
            '{"daily": {"time": ["2024-01-01"], "rain_sum": [1], "rain_sum": [2]}}',
        ): "bad_section",
        ("A", 200, '{"daily": {"time": ["2024-01-01"]}, "daily": {}}'): "bad_section",
        ("A", 200, '{"daily": []}'): "bad_section",
        ("A", 200, '{"daily": "{}"}'): "bad_section",
        (
            "A",
            200,
            '{"daily": {"time": ["2024-01-01"], "extra": [1, 2]}}',
        ): "bad_section",
        (
            "A",
            200,
            '{"daily": {"time": ["2024-01-01"], "rain_sum": "[1]"}}',
        ): "bad_section",
        (
            "A",
            200,
            '{"daily": {"time": ["2024-01-01"]}, "hourly": {"time": null}}',
        ): "bad_section",
    }
    empty = [
        ("A", 200, body)
        for body in (
            "{}",
            ' {"daily": null, "hourly": {}}\n',
            '{"daily": {"rain_sum": [1]}}',
        )
    ]
    assert (
        ingest.ingest_daily_archive(
            spark, write_payloads(tmp_path, *expected_reasons, *empty), tmp_path
        ).count()
        == 0
    )
    rejected_df = read_table(spark, str(tmp_path), "rejected_payloads")
    assert {
        (row.city, row.http_status, row.body): row.status
        for row in rejected_df.collect()
    } == expected_reasons


def test_parses_only_numeric_values_and_deduplicates_to_latest_record(
    spark, tmp_path, as_if_huge
):
    times = '"2024-01-01", "2024-01-02", "2024-01-03", "2024-02-30", null, 20240104, "2024-01-05", "2024-01-05"'
    body = f'{{"latitude": 1, "daily": {{"rain_sum": [null, "2", true, 4, 5, 6, 7, 8e-1], "time": [{times}]}}}}'
    folder = write_payloads(tmp_path, ("B", 200, ONE_DAY_BODY), ("B", 200, body))
    readings_df = ingest.ingest_daily_archive(spark, folder)
    assert column(readings_df, "rain_sum") == [None, None, None, 0.8]
    assert_same_rows(readings_df, Expected(folder).table("ingest_daily_archive"))


def test_rerun_overwrites_only_partitions_of_input_cities(spark, tmp_path):
    output = tmp_path / "out"
    ingest.ingest_daily_archive(
        spark,
        write_payloads(
            tmp_path / "1", ("A", 200, ONE_DAY_BODY), ("B", 200, ONE_DAY_BODY)
        ),
        output,
    )
    updated_body = ONE_DAY_BODY.replace("[1]", "[2]")
    ingest.ingest_daily_archive(
        spark, write_payloads(tmp_path / "2", ("B", 200, updated_body)), output
    )
    assert column(
        station_csv.read_per_station(spark, DAILY, str(output / "daily")),
        "rain_sum",
        order="city",
    ) == [1, 2]


def test_load_recovers_from_failed_wave_and_corrupt_ledger(
    spark, data_dir, tmp_path, monkeypatch
):
    expected = Expected(data_dir)
    original_record = ledger.record
    calls = []

    def fail_first_call(entries, folder):
        calls.append(folder)
        if len(calls) == 1:
            raise PySparkException("lost after writing, before the ledger")
        original_record(entries, folder)

    monkeypatch.setattr(ledger, "record", fail_first_call)
    with pytest.raises(RuntimeError, match="1 of 2 waves failed"):
        ingest.load_archive(spark, data_dir, tmp_path)
    initial_mtimes = get_csv_mtimes(tmp_path)
    assert_same_rows(
        ingest.load_archive(spark, data_dir, tmp_path),
        expected.table("resume_archive_ingest"),
    )
    resumed_mtimes = get_csv_mtimes(tmp_path)
    assert (
        initial_mtimes.items() & resumed_mtimes.items()
        and initial_mtimes.items() - resumed_mtimes.items()
    )
    ingest.load_archive(spark, data_dir, tmp_path)
    assert get_csv_mtimes(tmp_path) == resumed_mtimes

    for ledger_file in (tmp_path / "ledger").glob("*.json"):
        ledger_file.write_bytes(b'{"city": \x00\xff')
    assert_same_rows(
        ingest.load_archive(spark, data_dir, tmp_path, waves=1),
        expected.table("resume_archive_ingest"),
    )
    for grain in GRAINS:
        written_df = station_csv.read_per_station(
            spark, grain, str(tmp_path / grain.name)
        )
        assert_same_rows(written_df, expected.table(f"ingest_{grain.name}_archive"))


def test_city_write_failure_is_isolated_and_retried_on_next_run(
    spark, tmp_path, monkeypatch
):
    cities = "ABCDEFGH"
    original_write = station_csv.write_per_station
    folder = write_payloads(tmp_path, *((city, 200, ONE_DAY_BODY) for city in cities))
    write_stations(tmp_path, *cities)

    def failing_write(df, *args, **kwargs):
        if not df.where("city = 'C'").isEmpty():
            raise PySparkException("no permission for this folder")
        original_write(df, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(station_csv, "write_per_station", failing_write)
        report_df = ingest.load_archive(spark, folder, tmp_path)
        first_run = {
            row.city: (row.status, row.daily_rows) for row in report_df.collect()
        }
    assert first_run == dict.fromkeys(cities, ("done", 1)) | {"C": ("failed", 0)}
    assert (
        column(ingest.load_archive(spark, folder, tmp_path), "status", order="city")
        == ["done"] * 8
    )


def fail_writes_for_cities(cities, monkeypatch):
    """Patch the writer to fail whenever its input contains a row for any of ``cities``."""
    original_write = ingest._write_readings

    def failing_write(parsed_df, grain, output):
        if not parsed_df.where(parsed_df.city.isin(cities)).isEmpty():
            raise PySparkException("no permission for this folder")
        if grain == DAILY:
            original_write(parsed_df, grain, output)

    monkeypatch.setattr(ingest, "_write_readings", failing_write)


def test_remaining_cities_load_despite_many_write_failures(
    spark, tmp_path, monkeypatch
):
    cities = [f"City {index}" for index in range(60)]
    folder = write_payloads(tmp_path, *((city, 200, ONE_DAY_BODY) for city in cities))
    write_stations(tmp_path, *cities)
    fail_writes_for_cities(cities[:25], monkeypatch)
    report_df = ingest.load_archive(spark, folder, tmp_path, waves=1)
    actual = {row.city: (row.status, row.daily_rows) for row in report_df.collect()}
    assert actual == dict.fromkeys(cities[:25], ("failed", 0)) | dict.fromkeys(
        cities[25:], ("done", 1)
    )
    assert (
        spark.read.json(str(tmp_path / "ledger"))
        .where("error LIKE 'no permission%'")
        .count()
        == 25
    )
    assert not list(tmp_path.rglob("_probe*"))


def test_unwritable_target_aborts_wave_but_keeps_written_groups(
    spark, tmp_path, monkeypatch
):
    folder = write_payloads(tmp_path, *((city, 200, ONE_DAY_BODY) for city in "ABCD"))
    city_hashes_df = read_table(spark, folder, "archive_payloads").selectExpr(
        "city", "xxhash64(city) AS place"
    )
    *written_cities, last_city = column(city_hashes_df, "city", order="place")
    fail_writes_for_cities([last_city], monkeypatch)
    (tmp_path / "hourly").write_text("A file is in the way of the folder.")
    with pytest.raises(RuntimeError, match="1 of 1 waves failed"):
        ingest.load_archive(spark, folder, tmp_path, waves=1)
    ledger_df = ledger.read_latest_entries(spark, str(tmp_path / "ledger"))
    assert dict(ledger_df.select("city", "status").collect()) == dict.fromkeys(
        written_cities, "done"
    )


def _read_field(text, data_type):
    formats = {
        "date": (r"\d{4}-\d\d-\d\d", date),
        "timestamp_ntz": (r"\d{4}-\d\d-\d\dT\d\d:\d\d", datetime),
    }
    try:
        if data_type in formats:
            return (
                formats[data_type][1].fromisoformat(text)
                if re.fullmatch(formats[data_type][0], text)
                else None
            )
        return (
            (text or None)
            if data_type == "string"
            else None if math.isnan(float(text)) else float(text)
        )
    except ValueError:
        return None


def _read_file(file_name, content, grain):
    lines = [
        line.removesuffix("\r") for line in content.removeprefix("\ufeff").split("\n")
    ]
    header, *data_rows = [next(csv.reader([line])) for line in lines if line] or [[]]
    for fields in data_rows:
        raw_row = dict(zip(header[::-1], fields[::-1]))
        row = {
            name: _read_field(raw_row.get(name, ""), data_type)
            for name, data_type in grain.reading_types.items()
        }
        if len(fields) == len(header) and row["city"] and row["time"]:
            yield {"file_name": file_name} | row


@pytest.mark.parametrize(
    ("job", "grain"),
    [(ingest.load_daily_csv_files, DAILY), (ingest.load_hourly_csv_files, HOURLY)],
)
def test_csv_load_matches_stdlib_reader(spark, data_dir, expected, job, grain):
    downloads = expected.connection.sql(
        f"FROM station_csv_files WHERE grain = '{grain.name}'"
    )
    expected_rows = [
        row
        for name, _, content in downloads.fetchall()
        for row in _read_file(name, content, grain)
    ]
    df = job(spark, data_dir)
    assert_same_rows(
        df.withColumns({name: df[name].cast("double") for name in grain.measures}),
        expected_rows,
    )


def test_load_csv_folder_handles_malformed_files(spark, tmp_path, as_if_huge):
    # Synthetic files that are deliberately malformed.
    contents = {
        "a+b [1].csv": '\ufeff\r\ntime,city,rain_sum,rain_sum\r\n2024-01-01,"Ä, ""B""",1,2\r\n\r\n2024-01-02,,1,2\r\n',
        "b.csv": "city,x,time\nB,1,2024-01-03\ncity,x,time\nB,1\nB,1,2024-02-30\nB,1,2024-01-03",
        "split.csv": "time,city\n" + "2024-01-09,C\n" * 999,
        "empty.csv": "",
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = ingest.load_csv_folder(spark, str(tmp_path / "in"), tmp_path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        df,
        [
            row
            for name, content in contents.items()
            for row in _read_file(name, content, DAILY)
        ],
    )
    rejected_df = read_table(spark, str(tmp_path), "rejected_daily_lines")
    assert column(rejected_df, "reason", order="line") == [
        "no_city",
        "field_count",
        "bad_time",
        "bad_time",
    ]


def test_csv_export_round_trips_and_is_sorted_by_time(
    spark, small_dir, awkward_dir, tmp_path
):
    ingest.export_station_csv(spark, small_dir, tmp_path)
    manifest = records(ingest.export_station_csv(spark, awkward_dir, tmp_path))
    for grain in GRAINS:
        expected_rows = Expected(awkward_dir).table(f"finite_{grain.name}_rows")
        exported_df = station_csv.read_per_station(
            spark, grain, str(tmp_path / grain.name)
        )
        assert_same_rows(exported_df.drop("data_type"), expected_rows, tolerance=0)
        city_groups = expected_rows.to_pandas(date_as_object=False).groupby("city")
        assert {
            tuple(row.values())[1:] for row in manifest if row["grain"] == grain.name
        } == {
            (city, len(rows), rows.isna().sum().sum(), rows.time.min(), rows.time.max())
            for city, rows in city_groups
        }
        for partition_dir in (tmp_path / grain.name).glob("station=*"):
            contents = (
                path.read_text(encoding="utf-8")
                for path in sorted(partition_dir.glob("*.csv"))
            )
            times = [
                row["time"]
                for text in contents
                for row in csv.DictReader(text.splitlines(keepends=True))
            ]
            assert times == sorted(times)


def test_read_table_reports_missing_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stations"):
        read_table(spark, str(tmp_path), "stations")
    write_table(tmp_path, "daily_forecasts", [("A", day(0))], "city string, time date")
    with pytest.raises(ValueError, match="model is absent"):
        read_table(spark, str(tmp_path), "daily_forecasts")
