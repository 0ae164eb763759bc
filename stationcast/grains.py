"""Daily and hourly grain definitions for station data, and the valid physical ranges of their measures."""

from dataclasses import dataclass
from datetime import date

KEY_COLUMNS = ("city", "time")
STATION_COLUMNS = ("city", "country", "latitude", "longitude")

# Train/test cutoff: rows before this date are training data, and rows on or after it are test data.
TEST_START = date(2024, 1, 1)
SPLITS = ("train", "test")

# Column names for the hourly weather condition code and the two severe weather features.
WEATHER_CODE = "weather_code"
SEVERE_FLAG = "is_severe_weather"
SEVERITY_INDEX = "severe_weather_index"

# Measures that hold a categorical code instead of a quantity.
CODE_MEASURES = (WEATHER_CODE,)

Bounds = tuple[float | None, float | None]

# The physically valid range of each measure, inclusive. None means unbounded on that side.
BOUNDS: dict[str, Bounds] = {
    "temperature_2m": (-50, 50),
    "temperature_2m_max": (-50, 50),
    "temperature_2m_min": (-50, 50),
    "temperature_2m_mean": (-50, 50),
    "apparent_temperature": (-60, 60),
    "precipitation": (0, 500),
    "precipitation_sum": (0, 500),
    "rain": (0, 500),
    "rain_sum": (0, 500),
    "snowfall": (0, 200),
    "wind_speed_10m": (0, 200),
    "wind_speed_10m_max": (0, 200),
    "relative_humidity_2m": (0, 100),
    "cloud_cover": (0, 100),
    "pressure_msl": (900, 1100),
    "shortwave_radiation": (0, None),
    "shortwave_radiation_sum": (0, None),
}


@dataclass(frozen=True)
class Grain:
    """Schema and model configuration for one time granularity, daily or hourly.

    Attributes:
        measures: Measurement columns, in table order.
        required: Measures that must be present for a reading to pass validation.
        categories: Categorical columns, encoded as dense ids for the models.
        targets: Feature columns that the neural networks forecast, in output order.
        window_length: Number of input rows per forecast sample.
        patience: Number of epochs without improvement before early stopping.
        block_days: Maximum number of days that one task processes for a high-volume station.
    """

    name: str
    time_type: str
    measures: tuple[str, ...]
    required: tuple[str, ...]
    categories: tuple[str, ...]
    targets: tuple[str, ...]
    window_length: int
    patience: int
    block_days: int

    @property
    def quantities(self) -> tuple[str, ...]:
        """The numeric measures, excluding categorical codes."""
        return tuple(name for name in self.measures if name not in CODE_MEASURES)

    @property
    def reading_types(self) -> dict[str, str]:
        """The raw reading schema, as a mapping of column name to SQL type."""
        return {
            "city": "string",
            "country": "string",
            "latitude": "double",
            "longitude": "double",
            "data_type": "string",
            "time": self.time_type,
            **{
                name: "int" if name in CODE_MEASURES else "double"
                for name in self.measures
            },
        }

    @property
    def cleaned_columns(self) -> tuple[str, ...]:
        return (*STATION_COLUMNS, "time", *self.measures)


DAILY = Grain(
    name="daily",
    time_type="date",
    measures=(
        "temperature_2m_max",
        "temperature_2m_min",
        "temperature_2m_mean",
        "precipitation_sum",
        "rain_sum",
        "wind_speed_10m_max",
        "shortwave_radiation_sum",
    ),
    required=(
        "temperature_2m_max",
        "temperature_2m_min",
        "temperature_2m_mean",
        "precipitation_sum",
    ),
    categories=("city", "country"),
    targets=(
        "temperature_2m_max",
        "temperature_2m_min",
        "temperature_2m_mean",
        "temperature_range",
        "feels_like_temperature",
        "precipitation_sum",
        "rain_sum",
        "snow_sum",
        "wind_speed_10m_max",
    ),
    window_length=7,
    patience=8,
    block_days=3650,
)

HOURLY = Grain(
    name="hourly",
    time_type="timestamp_ntz",
    measures=(
        "temperature_2m",
        "apparent_temperature",
        "relative_humidity_2m",
        "pressure_msl",
        "precipitation",
        "rain",
        "snowfall",
        "cloud_cover",
        "wind_speed_10m",
        "wind_direction_10m",
        "wind_gusts_10m",
        "shortwave_radiation",
        WEATHER_CODE,
    ),
    required=(
        "temperature_2m",
        "relative_humidity_2m",
        "pressure_msl",
        "precipitation",
    ),
    categories=("city", "country", WEATHER_CODE),
    targets=(
        "temperature_2m",
        "precipitation",
        "wind_speed_10m",
        "apparent_temperature",
        "relative_humidity_2m",
    ),
    window_length=24,
    patience=10,
    block_days=7,
)

GRAINS = (HOURLY, DAILY)

# Maps each daily forecast task to its target column.
VALUE_TASKS = {
    "temp_mean": "temperature_2m_mean",
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "temp_range": "temperature_range",
    "temp_feels": "feels_like_temperature",
    "precipitation": "precipitation_sum",
    "wind": "wind_speed_10m_max",
}
AMOUNT_TASKS = {"rain_sum": "rain_sum", "snow_sum": "snow_sum"}
EVENT_TASKS = {"rain": "is_rainy", "snow": "is_snowy", "severe": SEVERE_FLAG}
TASK_COLUMNS = VALUE_TASKS | AMOUNT_TASKS | EVENT_TASKS

# The value tasks whose target column is measured rather than derived.
MEASURED_TASKS = {
    task: column for task, column in VALUE_TASKS.items() if column in DAILY.measures
}
