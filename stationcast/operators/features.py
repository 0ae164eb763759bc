"""Row-level features: calendar parts, indicator flags, binned levels and physical quantities."""

import operator
from collections.abc import Callable, Collection
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions import calendar, physics
from stationcast.functions.numeric import to_indicator, level
from stationcast.grains import DAILY, HOURLY, SEVERE_FLAG, SEVERITY_INDEX, Grain

# Period of each calendar cycle. Leap years are also treated as 365 days.
CYCLE_PERIODS = {"month": 12, "day_of_year": 365, "day_of_week": 7, "hour": 24}

# Upper bin edges of the wind levels in km/h, a coarse Beaufort scale.
WIND_LEVEL_EDGES = (6, 12, 20, 30, 40)


class Feature:
    """A derived feature, defined by a formula and its input columns."""

    def __init__(self, formula: Callable[..., Column], *inputs: str) -> None:
        self.formula = formula
        self.inputs = inputs

    @cached_property
    def column(self) -> Column:
        return self.formula(*map(F.col, self.inputs))


def above(column: str, threshold: float) -> Feature:
    return Feature(lambda value: to_indicator(value > threshold), column)


def below(column: str, threshold: float) -> Feature:
    return Feature(lambda value: to_indicator(value < threshold), column)


def levels(column: str, *edges: float) -> Feature:
    return Feature(lambda value: level(value, edges), column)


# Derived features in output column order. Thresholds and bin edges are in physical units.
DAILY_FEATURES = {
    "temperature_range": Feature(
        operator.sub, "temperature_2m_max", "temperature_2m_min"
    ),
    "is_freezing": below("temperature_2m_min", 0),
    "is_hot_day": above("temperature_2m_max", 30),
    "is_rainy": above("precipitation_sum", 0),
    "is_heavy_rain": above("precipitation_sum", 10),
    "precipitation_level": levels("precipitation_sum", 0.1, 2.5, 10, 25),
    "snow_sum": Feature(physics.solid_precipitation, "precipitation_sum", "rain_sum"),
    "is_snowy": Feature(physics.is_snowy, "precipitation_sum", "rain_sum"),
    "wind_level": levels("wind_speed_10m_max", *WIND_LEVEL_EDGES),
    "is_windy": above("wind_speed_10m_max", physics.WINDY_KMH),
    "radiation_level": levels("shortwave_radiation_sum", 5, 15),
    "is_sunny": above("shortwave_radiation_sum", 15),
    SEVERE_FLAG: Feature(
        physics.is_severe_day,
        "precipitation_sum",
        "wind_speed_10m_max",
        "temperature_2m_min",
    ),
    "feels_like_temperature": Feature(
        physics.feels_like, "temperature_2m_mean", "wind_speed_10m_max"
    ),
    "is_high_latitude": Feature(physics.is_high_latitude, "latitude"),
}

_SEVERITY_INPUTS = (
    "precipitation",
    "rain",
    "wind_speed_10m",
    "temperature_2m",
    "cloud_cover",
)

HOURLY_FEATURES = {
    "wind_chill": Feature(physics.wind_chill, "temperature_2m", "wind_speed_10m"),
    "heat_index": Feature(physics.heat_index, "temperature_2m", "relative_humidity_2m"),
    "is_freezing": below("temperature_2m", 0),
    "is_hot": above("temperature_2m", 35),
    "temperature_level": levels("temperature_2m", -10, 0, 10, 20, 30, 35),
    "is_rainy": above("precipitation", 0),
    "precipitation_intensity": levels("precipitation", 0.01, 2.5, 7.6, 25),
    "solid_precip": Feature(physics.solid_precipitation, "precipitation", "rain"),
    "is_snowy": Feature(physics.is_snowy, "precipitation", "rain"),
    "is_snow": above("snowfall", 0),
    "wind_level": levels("wind_speed_10m", *WIND_LEVEL_EDGES),
    "is_windy": above("wind_speed_10m", physics.WINDY_KMH),
    "is_strong_wind": above("wind_speed_10m", 30),
    "gust_factor": Feature(physics.gust_factor, "wind_gusts_10m", "wind_speed_10m"),
    "wind_u": Feature(physics.eastward_wind, "wind_speed_10m", "wind_direction_10m"),
    "wind_v": Feature(physics.northward_wind, "wind_speed_10m", "wind_direction_10m"),
    "humidity_level": levels("relative_humidity_2m", 30, 50, 70, 90),
    "is_dry": below("relative_humidity_2m", 30),
    "is_humid": above("relative_humidity_2m", 80),
    "pressure_level": levels("pressure_msl", 1000, 1010, 1020, 1030),
    "cloud_level": levels("cloud_cover", 10, 30, 60, 90),
    "is_clear": below("cloud_cover", 10),
    "is_overcast": above("cloud_cover", physics.OVERCAST_PERCENT),
    SEVERITY_INDEX: Feature(physics.severity_index, *_SEVERITY_INPUTS),
    SEVERE_FLAG: Feature(physics.is_severe_hour, *_SEVERITY_INPUTS),
    "is_high_latitude": Feature(physics.is_high_latitude, "latitude"),
    "is_mediterranean": Feature(physics.is_mediterranean, "latitude", "longitude"),
}

DERIVED_FEATURES = {DAILY.name: DAILY_FEATURES, HOURLY.name: HOURLY_FEATURES}


@cache
def calendar_parts(grain: Grain) -> dict[str, Column]:
    """Return calendar columns derived from ``time``. Weeks start on Monday (day 0) and use ISO 8601 numbering."""
    time = F.col("time")
    parts = {
        "year": F.year(time),
        "month": F.month(time),
        "day": F.dayofmonth(time),
        "hour": F.hour(time),
        "day_of_year": F.dayofyear(time),
        "day_of_week": F.weekday(time),
        "quarter": F.quarter(time),
        "week_of_year": F.weekofyear(time),
        "is_weekend": to_indicator(F.weekday(time) >= 5),
        "day_period": calendar.day_period(time),
        "season": calendar.season(time),
    }
    excluded = ("hour", "is_weekend", "day_period") if grain.time_type == "date" else ()
    return {name: part for name, part in parts.items() if name not in excluded}


@cache
def cyclical_parts(grain: Grain) -> dict[str, Column]:
    parts = calendar_parts(grain)
    return {
        f"{name}_{suffix}": encoding
        for name, period in CYCLE_PERIODS.items()
        if name in parts
        for suffix, encoding in zip(
            ("sin", "cos"), calendar.cyclical_encoding(parts[name], period), strict=True
        )
    }


def derived_feature_columns(
    grain: Grain, available_columns: Collection[str]
) -> dict[str, Column]:
    """Return the grain's derived features whose inputs are all in ``available_columns``."""
    features = DERIVED_FEATURES[grain.name].items()
    return {
        name: feature.column
        for name, feature in features
        if set(feature.inputs) <= set(available_columns)
    }


def with_calendar_features(
    rows: DataFrame, grain: Grain, cyclical: bool = True
) -> DataFrame:
    return rows.withColumns(
        calendar_parts(grain) | (cyclical_parts(grain) if cyclical else {})
    )


def with_derived(
    rows: DataFrame, grain: Grain, names: Collection[str] | None = None
) -> DataFrame:
    """Add the derived features listed in ``names``, or by default all whose input columns are in ``rows``."""
    if names is None:
        return rows.withColumns(derived_feature_columns(grain, rows.columns))
    return rows.withColumns(
        {
            name: feature.column
            for name, feature in DERIVED_FEATURES[grain.name].items()
            if name in names
        }
    )
