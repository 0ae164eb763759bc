import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stationcast.functions import calendar, conditions, numeric, probability, text
from tests.builders import hour, table
from tests.support import column


def apply_to_values(spark, function, values, data_type="double"):
    """Apply a column function to each value or tuple of arguments and return the results in input order."""
    rows = [
        (index, *(value if isinstance(value, tuple) else [value]))
        for index, value in enumerate(values)
    ]
    input_cols = [f"x{index}" for index in range(len(rows[0]) - 1)]
    input_df = table(
        spark,
        rows,
        ", ".join(["i int", *(f"{name} {data_type}" for name in input_cols)]),
    )
    return column(
        input_df.select("i", function(*map(F.col, input_cols)).alias("y")),
        "y",
        order="i",
    )


def test_finite_and_clamp_handle_out_of_range_values_and_preserve_nulls(spark):
    assert apply_to_values(
        spark, numeric.finite, [1.5, None, math.nan, math.inf, -math.inf]
    ) == [1.5, None, None, None, None]
    assert apply_to_values(
        spark, lambda x: numeric.clamp(x, 0, 1), [-1, 0.5, 2, None]
    ) == [0, 0.5, 1, None]


def test_level_bins_are_right_inclusive(spark):
    assert apply_to_values(
        spark, lambda x: numeric.level(x, (5, 15)), [5, 5.001, 15, 15.001, None]
    ) == [0, 1, 1, 2, None]


@pytest.mark.parametrize(
    ("function", "inputs", "chances"),
    [
        (
            probability.amount_probability,
            [-1, 0, 0.05, 0.1, 1, 5, 10, 99],
            [0, 0, 0.25, 0.505, 0.55, 0.75, 1, 1],
        ),
        (
            probability.windy_probability,
            [-1, 0, 3, 5, 10, 15, 25],
            [0, 0, 0.18, 0.3, 0.5333, 0.7667, 1],
        ),
        (
            probability.freezing_probability,
            [5, 0, -5, 20, 1e9, -1e9],
            [0.2689, 0.5, 0.7311, 0.018, 0, 1],
        ),
        (
            probability.severe_probability,
            [(5, 5, 0), (15, 10, 5), (25, 20, 15), (5, None, 0)],
            [0.15, 0.5, 0.95, None],
        ),
    ],
)
def test_probabilities(spark, function, inputs, chances):
    assert apply_to_values(spark, function, inputs) == pytest.approx(chances, abs=1e-4)


def test_rejects_unknown_conversion_method(spark):
    with pytest.raises(ValueError, match="smooth"):
        probability.amount_probability(F.lit(1), method="smooth")


def test_maps_hours_to_day_periods(spark):
    periods = apply_to_values(
        spark,
        calendar.day_period,
        [hour(offset) for offset in range(24)],
        "timestamp_ntz",
    )
    lengths = [
        ("night", 5),
        ("morning", 3),
        ("forenoon", 4),
        ("afternoon", 5),
        ("evening", 3),
        ("night", 4),
    ]
    assert periods == [name for name, length in lengths for _ in range(length)]


def test_every_condition_is_reachable_and_has_an_alert_level(spark):
    # Temperature, precipitation, rain probability, snow probability, humidity, wind and hour.
    cases = {
        "Heavy Snow": (0, 0.4, 0.9, 0.6, 60, 10, 12),
        "Snow": (1, 0.3, 0.9, 0.4, 60, 10, 12),
        "Sleet": (3, 0.6, 0.9, 0.25, 60, 10, 12),
        "Thunderstorm": (16, 7.6, 0.9, 0, 60, 10, 12),
        "Heavy Rain": (15, 7.6, 0.9, 0, 60, 10, 12),
        "Moderate Rain": (15, 4, 0.9, 0, 60, 10, 12),
        "Rain": (15, 2.5, 0.9, 0, 60, 10, 12),
        "Light Rain": (15, 0.5, 0.1, 0, 99, 0, 12),
        "Drizzle": (15, 0.1, 0.6, 0, 60, 10, 12),
        "Fog": (15, 0, 0.35, 0, 89, 4, 12),
        "Mist": (15, 0, 0.4, 0, 95, 2, 12),
        "Overcast": (15, 0, 0.9, 0, 60, 10, 20),
        "Cloudy": (15, 0, 0.9, 0, 60, 10, 19),
        "Partly Cloudy": (40, 0.1, 0.5, 0, 60, 10, 12),
        "Scorching": (35, 0, 0.2, 0, 60, 10, 12),
        "Freezing": (-10.1, 0, 0, 0, 60, 10, 12),
        "Clear": (-10, 0, 0, 0, 60, 10, 21),
        "Sunny": (15, 0, 0, 0, 80, 0, 20),
    }
    assert apply_to_values(
        spark, conditions.condition, [*cases.values(), (None, 0, 0, 0, 60, 10, 12)]
    ) == [*cases, None]
    levels = dict(
        zip(
            [*cases, "Hail"],
            apply_to_values(spark, conditions.alert_level, [*cases, "Hail"], "string"),
        )
    )
    assert [label for label, level in levels.items() if level == "info"] == ["Hail"]
    assert [levels[label] for label in ("Clear", "Overcast", "Fog", "Sleet")] == list(
        conditions.ALERT_LEVELS
    )
    assert apply_to_values(
        spark, conditions.rain_risk, [0.3, 0.31, 0.6, 0.61, None]
    ) == ["low", "medium", "medium", "high", None]


def test_time_parsing_is_strict(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01",
        "0000-01-01",
        "2024-01-05T00:00",
        "",
    ]
    assert apply_to_values(
        spark, lambda x: text.parse_time(x, "date"), ["2024-02-29", *invalid], "string"
    ) == [
        date(2024, 2, 29),
        *[None] * len(invalid),
    ]
    timestamps = [
        "2024-03-31T02:30",
        "2024-01-01T24:00",
        "2024-01-01T10:00:00",
        "2024-01-01",
    ]
    parsed = apply_to_values(
        spark, lambda x: text.parse_time(x, "timestamp_ntz"), timestamps, "string"
    )
    assert parsed == [datetime(2024, 3, 31, 2, 30), None, None, None]


def test_parses_numbers_and_codes(spark):
    numbers = ["1.5", "-.5", "1e3", " 2 ", "-inf", "NaN", "n/a", "1d", "0x10", ""]
    assert apply_to_values(spark, text.parse_number, numbers, "string") == [
        1.5,
        -0.5,
        1000,
        2,
        -math.inf,
        *[None] * 5,
    ]
    assert apply_to_values(spark, text.as_code, [3.0, 3.5, 1e30, None]) == [
        3,
        None,
        None,
        None,
    ]


def test_csv_fields(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'in"side,"x",': ['in"side', "x", ""],
    }
    assert apply_to_values(spark, text.csv_fields, list(cases), "string") == list(
        cases.values()
    )


def test_folder_names_are_safe_and_distinct(spark):
    names = apply_to_values(
        spark,
        text.folder_name,
        ["a/b", "a b", "A/B", "Лес", "Луг", "", "x" * 999],
        "string",
    )
    assert len({name.lower() for name in names}) == len(names)
    assert all(name.isascii() and len(name) < 100 and "/" not in name for name in names)
