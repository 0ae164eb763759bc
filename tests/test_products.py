from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from stationcast.operators import products, requests
from stationcast.plans import products as jobs
from stationcast.sources.tables import read_table
from tests.builders import day, hour, table, write_stations
from tests.support import Expected, assert_same_rows, column, records


@pytest.mark.parametrize("is_huge", [False, True])
def test_resolves_requested_city_names_to_stations(spark, tmp_path, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    folder = write_stations(
        tmp_path,
        "First",
        "Upper Ålvik",
        "Ålviken",
        "Ålvik",
        "ÅLVIK",
        "Лесное",
        "50% (a.b)",
    )
    cases = {
        " åLVIK\u3000\n": ("exact", "Ålvik"),
        "ålv": ("partial", "Upper Ålvik"),
        "ЛЕС": ("partial", "Лесное"),
        "% (A.": ("partial", "50% (a.b)"),
        **dict.fromkeys(
            ["alvik", "upper  ålvik", ".*", "_", " ", "x" * 5000], ("fallback", "First")
        ),
        None: ("invalid", None),
    }
    requests_df = table(spark, enumerate(cases), "request_id bigint, city string")

    def resolve(**options):
        resolved_df = requests.resolve_stations(
            requests_df, read_table(spark, folder, "stations"), **options
        )
        return [(row.match_kind, row.city) for row in sorted(resolved_df.collect())]

    strict_matches = [
        ("unmatched", None) if kind == "fallback" else (kind, city)
        for kind, city in cases.values()
    ]
    assert resolve() == list(cases.values())
    assert resolve(fallback=False) == strict_matches


def test_parses_requested_dates(spark):
    cases = {
        None: day(1),
        "2024-3-31": date(2024, 3, 31),
        "0001-01-01": date.min,
        "9999-12-25": date(9999, 12, 25),
    }
    cases |= dict.fromkeys(
        [
            "9999-12-26",
            "0000-01-01",
            "2023-02-29",
            "2024-01-01\n",
            "２０２４-01-01",
            "24-01-01",
            "",
        ]
    )
    rows = [(request_id, hour(23.9), text) for request_id, text in enumerate(cases)]
    requests_df = table(
        spark, rows, "request_id bigint, received_at timestamp_ntz, target_time string"
    )
    assert column(
        requests_df.withColumn("day", requests.first_day()), "day", order="request_id"
    ) == list(cases.values())
    hourly_df = requests.explode_forecast_steps(requests_df).filter(
        "request_id = 1 AND kind = 'hourly'"
    )
    assert column(hourly_df, "time") == [datetime(2024, 3, 31, n) for n in range(24)]


def test_snow_requires_winter_northern_station_and_cold_day(spark):
    rows = [
        ("snowy", day(0), 49, 0),
        ("south", day(1), 48, 0),
        ("mild", day(2), 49, 3),
        ("march", day(60), 49, 0),
    ]
    forecast = table(
        spark, rows, "city string, time date, latitude double, temp_max double"
    ).selectExpr(
        "*",
        "-4D AS temp_min",
        "-2D AS temp_mean",
        "1.8D AS precipitation",
        "36D AS wind",
        "double(NULL) AS humidity",
    )
    outlook = products.with_alerts(products.daily_outlook(forecast))
    assert column(outlook, "condition") == ["Heavy Snow", *["Light Rain"] * 3]
    assert records(outlook.filter("city = 'snowy'").drop("city", "time")) == [
        {
            "temperature_max": 0,
            "temperature_min": -4,
            "temperature_mean": -2,
            "apparent_temperature": -3.5,
            "humidity": None,
            "precipitation": 1.8,
            "rain_amount": 1.26,
            "snow_amount": 1.08,
            "wind_speed": 10,
            "rain_probability": 0.3,
            "snow_probability": 0.6,
            "severe_probability": 0.12,
            "condition": "Heavy Snow",
            "alert_level": "danger",
            "rain_risk": "low",
            "severe_alert": True,
        }
    ]


def test_on_the_hour_humidity_determines_fog_on_calm_days(spark):
    rows = [
        ("A", hour(n), value) for n, value in ((0, 90), (0.5, 0), (23, 100), (24, 85))
    ]
    hourly_df = table(
        spark, rows, "city string, time timestamp_ntz, pred_relative_humidity_2m double"
    )
    humidity_df = products.daily_humidity(hourly_df)
    daily_df = table(spark, [("A", day(n)) for n in range(3)], "city string, time date")
    calm_df = daily_df.selectExpr(
        "*", "50D AS latitude", *(f"0D AS {task}" for task in products.DAILY_TASKS)
    )
    outlook = products.daily_outlook(
        calm_df.join(humidity_df, ["city", "time"], "left")
    )
    assert (column(outlook, "humidity"), column(outlook, "condition")) == (
        [95, 85, None],
        ["Fog", "Mist", "Sunny"],
    )


def test_outlooks_include_every_forecast(spark, small_dir):
    source = Expected(small_dir)
    blended_df = source.frame("blend_daily_forecasts").query(
        "task in @products.DAILY_TASKS"
    )
    daily_df = blended_df.pivot(
        index=["city", "time"], columns="task", values="blended"
    ).reset_index()
    outlook = jobs.daily_outlook(spark, small_dir).selectExpr(
        "city", "time", "temperature_max AS temp_max"
    )
    assert_same_rows(outlook, daily_df[["city", "time", "temp_max"]], tolerance=0.0501)
    hourly_df = source.frame("postprocess_hourly_forecasts")
    hourly_df["apparent_temperature"] = (
        hourly_df.pred_temperature_2m - 0.12 * hourly_df.pred_wind_speed_10m / 3.6
    )
    hourly_df["rain_probability"] = (hourly_df.pred_precipitation / 1.5).clip(
        upper=0.95
    )
    columns = ["city", "time", "apparent_temperature", "rain_probability"]
    assert_same_rows(
        jobs.hourly_outlook(spark, small_dir).select(columns),
        hourly_df[columns],
        tolerance=0.0501,
    )


def test_documents_match_per_request_lookup(spark, data_dir, expected):
    outlooks = defaultdict(dict)
    for kind, job in (("daily", jobs.daily_outlook), ("hourly", jobs.hourly_outlook)):
        for row in records(job(spark, data_dir)):
            outlooks[kind, row.pop("city")][row["time"]] = row
    calendar = records(expected.table("expand_request_calendar"))
    start_times = {
        row["request_id"]: row["time"] for row in calendar if not row["step"]
    }
    weights = expected.frame("ensemble_weights", ["task", "model"]).query(
        "method == 'r2'"
    )
    weights = records(
        weights.loc[
            weights.task.isin(products.DAILY_TASKS), ["task", "model", "weight"]
        ]
    )
    importances = expected.frame("linear_feature_importance", ["task", "feature"])
    importances = (
        importances[importances.task.isin(products.DAILY_TASKS)]
        .groupby("feature")
        .importance.mean()
        .round(6)
    )
    explanation = {
        "model_weights": weights,
        "feature_importance": records(importances.nlargest(10).reset_index()),
    }
    expected_rows = []
    for row in records(expected.table("resolve_request_stations")):
        start, forecasts = start_times[row["request_id"]], {"daily": [], "hourly": []}
        if start:
            forecasts["daily"] = [
                outlooks["daily", row["city"]].get(start.date() + timedelta(days=n))
                for n in range(7)
            ]
            forecasts["hourly"] = [
                outlooks["hourly", row["city"]].get(start + timedelta(hours=n))
                for n in range(24)
            ]
        forecasts = {
            kind: list(filter(None, entries)) for kind, entries in forecasts.items()
        }
        errors = {
            "no_station": not row["city"],
            "bad_date": not start,
            "no_forecast": not any(forecasts.values()),
        }
        current = next(iter(forecasts["hourly"]), None)
        extra_fields = {
            "first_day": start and start.date(),
            "current": current,
        } | explanation
        expected_rows.append(
            row
            | forecasts
            | extra_fields
            | {"status": next(filter(errors.get, errors), "ok")}
        )
    assert {row["status"] for row in expected_rows} == {
        "no_station",
        "bad_date",
        "no_forecast",
        "ok",
    }
    assert_same_rows(jobs.forecast_documents(spark, data_dir), expected_rows)
