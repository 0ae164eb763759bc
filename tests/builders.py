"""Builders for small synthetic input tables. All locations and values are fictional."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from stationcast.grains import WEATHER_CODE, DAILY, HOURLY, Grain
from stationcast.sources.tables import table_path

FETCHED_AT = datetime(2024, 6, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(rows, schema: str) -> pa.Table:
    """A table from tuples or dicts and a schema such as 'city string, time date'."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark, rows, schema: str):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def day(offset: int) -> date:
    """Return the date ``offset`` days into the test period. Negative offsets fall in the training period."""
    return date(2024, 1, 1) + timedelta(days=offset)


def hour(offset: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=offset)


def observation_schema(grain: Grain) -> str:
    return (
        ", ".join(f"{name} {dtype}" for name, dtype in grain.reading_types.items())
        + ", fetched_at timestamp_ntz"
    )


def reading(grain: Grain, city: str, time, **values) -> dict:
    """Build a raw reading whose measures default to 1."""
    station = {"city": city, "country": "Norland", "latitude": 50.0, "longitude": 10.0}
    metadata = {"data_type": grain.name, "time": time, "fetched_at": FETCHED_AT}
    return station | metadata | dict.fromkeys(grain.measures, 1) | values


def make_dirty_readings(
    grain: Grain, times_by_city: dict[str, list], seed: int = 0
) -> list[dict]:
    """Generate shuffled random readings with nulls, long outages, out-of-range values, revisions and duplicates."""
    rng, rows = np.random.default_rng(seed), []
    edge_values = [None, None, None, math.nan, math.inf, -math.inf, -999.0, 999.0, -0.0]
    for city_index, (city, times) in enumerate(times_by_city.items()):
        location = {
            "country": f"Land {city_index % 2}",
            "latitude": 60.0 - 9 * city_index,
            "longitude": 7.0 * city_index,
        }
        outages = {
            name: rng.integers(len(times)) + np.array([0, len(times) // 3])
            for name in grain.measures
        }
        for index, time in enumerate(times):
            for revision in range(1 + (rng.random() < 0.1)):
                values = {
                    name: round(rng.uniform(-5, 40), 1) for name in grain.quantities
                }
                values |= {
                    name: edge_values[rng.integers(len(edge_values))]
                    for name in values
                    if rng.random() < 0.15
                }
                values |= (
                    {WEATHER_CODE: int(rng.choice([2, 10, 61]))}
                    if grain == HOURLY
                    else {}
                )
                values |= {
                    name: None
                    for name, (start, end) in outages.items()
                    if start <= index < end
                }
                fetched_at = FETCHED_AT + timedelta(
                    days=45 * revision + int(rng.integers(40))
                )
                rows += [
                    reading(
                        grain, city, time, **location, **values, fetched_at=fetched_at
                    )
                ] * (1 + (index % 17 == 0))
    return [rows[index] for index in rng.permutation(len(rows))]


def write_table(folder: Path, name: str, rows, schema: str) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), table_path(str(folder), name))
    return str(folder)


def write_observations(folder: Path, grain: Grain, rows) -> str:
    return write_table(
        folder, f"{grain.name}_observations", rows, observation_schema(grain)
    )


def write_stations(folder: Path, *cities: str) -> str:
    rows = [
        (ordinal, city, "Norland", 50.0 + ordinal, 10.0)
        for ordinal, city in enumerate(cities)
    ]
    schema = (
        "ordinal bigint, city string, country string, latitude double, longitude double"
    )
    return write_table(folder, "stations", rows[::-1], schema)


def write_edge_case_observations(folder: Path) -> str:
    """Write both grains with special-character names, dense and sparse stations, a dead sensor and very short series."""
    dst_start_offset = (datetime(2024, 3, 31) - hour(0)) / timedelta(hours=1)
    hours_by_city = {
        'Dense, "Upper"': [
            hour(-300 + i * 0.7) + timedelta(microseconds=i % 3) for i in range(900)
        ],
        "Sparse/Лес": [hour(-9000 + 200 * i) for i in range(80)],
        " padded\n[1]": [hour(dst_start_offset - 24 + i) for i in range(72)],
        "": [hour(-1), hour(0)],
    }
    days_by_city = {
        'Dense, "Upper"': [day(i) for i in range(-150, 100)],
        "Sparse/Лес": [day(-400 + 13 * i) for i in range(50)],
        " padded\n[1]": [day(i) for i in range(80, 100)],
        "": [day(-1), day(0)],
    }
    for grain, times, sensor in (
        (HOURLY, hours_by_city, "shortwave_radiation"),
        (DAILY, days_by_city, "shortwave_radiation_sum"),
    ):
        dead_sensor_rows = [
            reading(grain, "Dead sensor", time, **{sensor: None})
            for time in times["Sparse/Лес"]
        ]
        write_observations(
            folder, grain, make_dirty_readings(grain, times) + dead_sensor_rows
        )
    return str(folder)
