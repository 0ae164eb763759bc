"""Build model samples from windows: feature groups, lags, summary statistics and targets.

Most functions return SQL expressions keyed by column name, for :meth:`stationcast.operators.windows.Windows.select`.
The order of each list defines the model input order, so every saved model depends on it.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from stationcast.functions.calendar import DAY_PERIODS, SEASONS
from stationcast.grains import DAILY, HOURLY, KEY_COLUMNS, SEVERITY_INDEX, Grain
from stationcast.operators.features import (
    CYCLE_PERIODS,
    DAILY_FEATURES,
    HOURLY_FEATURES,
)
from stationcast.operators.windows import IS_SAMPLE, Windows
from stationcast.runtime.shipping import ship_package


def array_sql(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def _category_id_sql(column: str, names: Sequence[str]) -> str:
    return f"int(array_position({array_sql(map(repr, names))}, {column})) - 1"


SEASON_ID = _category_id_sql("season", SEASONS)
PERIOD_ID = _category_id_sql("day_period", DAY_PERIODS)

_DAILY_CALENDAR = (
    "year",
    "month",
    "day",
    "day_of_year",
    "day_of_week",
    "quarter",
    "week_of_year",
)
_HOURLY_CALENDAR = (
    "year",
    "month",
    "day",
    "hour",
    "day_of_year",
    "day_of_week",
    "quarter",
    "week_of_year",
)
_DAILY_LEVELS = tuple(name for name in DAILY_FEATURES if name.endswith("_level"))
_HOURLY_LEVELS = tuple(name for name in HOURLY_FEATURES if name.endswith("_level"))

# Continuous hourly features, in the hourly network's input order.
_HOURLY_CONTINUOUS = (
    "latitude",
    "longitude",
    "temperature_2m",
    "apparent_temperature",
    "relative_humidity_2m",
    "pressure_msl",
    "precipitation",
    "rain",
    "snowfall",
    "cloud_cover",
    "shortwave_radiation",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
    "wind_chill",
    "heat_index",
    "solid_precip",
    "gust_factor",
    "wind_u",
    "wind_v",
    "precipitation_intensity",
    SEVERITY_INDEX,
)


def _cyclical_column_names(calendar_cols: Collection[str]) -> tuple[str, ...]:
    return tuple(
        f"{name}_{suffix}"
        for name in CYCLE_PERIODS
        if name in calendar_cols
        for suffix in ("sin", "cos")
    )


# Feature columns by grain and input group.
FEATURE_GROUPS = {
    DAILY.name: {
        "categorical": tuple(f"{name}_id" for name in DAILY.categories),
        "numerical": (
            "latitude",
            "longitude",
            *DAILY.targets,
            "shortwave_radiation_sum",
            *_DAILY_LEVELS,
            *_DAILY_CALENDAR,
        ),
        "cyclical": _cyclical_column_names(_DAILY_CALENDAR),
        "flags": tuple(name for name in DAILY_FEATURES if name.startswith("is_")),
    },
    HOURLY.name: {
        "categorical": tuple(f"{name}_id" for name in HOURLY.categories),
        "numerical": (*_HOURLY_CONTINUOUS, *_HOURLY_LEVELS, *_HOURLY_CALENDAR),
        "cyclical": _cyclical_column_names(_HOURLY_CALENDAR),
        "flags": (
            "is_weekend",
            *(name for name in HOURLY_FEATURES if name.startswith("is_")),
        ),
    },
}

# The 21 inputs to the hourly model's wide (linear) component.
HOURLY_WIDE_FEATURES = (
    "pressure_msl",
    "temperature_2m",
    "wind_speed_10m",
    *_HOURLY_CALENDAR,
    *_HOURLY_LEVELS,
    SEASON_ID,
    PERIOD_ID,
    *FEATURE_GROUPS[HOURLY.name]["categorical"],
)

# Array columns that summarise a daily window, 103 values in total.
SUMMARY_COLUMNS = (
    "means",
    "deviations",
    "latest",
    "changes",
    "cyclical_means",
    "flag_means",
)

_DEEP_GROUPS = ("numerical", "cyclical", "flags")


def feature_groups(
    grain: Grain, available_cols: Collection[str] | None = None
) -> dict[str, str]:
    """Return SQL for a row's features as one array per group, plus its season ID and, for hourly data, period ID.

    If ``available_cols`` is given, other columns are skipped, e.g. when a feature stage is disabled.
    """
    group_exprs = {
        group: array_sql(
            name for name in names if available_cols is None or name in available_cols
        )
        for group, names in FEATURE_GROUPS[grain.name].items()
    }
    element_types = {
        "categorical": "int",
        "numerical": "double",
        "cyclical": "double",
        "flags": "int",
    }
    cast_exprs = {
        group: f"CAST({sql} AS array<{element_types[group]}>)"
        for group, sql in group_exprs.items()
    }
    return (
        cast_exprs
        | {"season_id": SEASON_ID}
        | ({} if grain.time_type == "date" else {"period_id": PERIOD_ID})
    )


def input_sequences(windows: Windows, grain: Grain) -> dict[str, str]:
    """Return SQL for each feature group as a sequence with one element per input row."""
    return {group: windows.history(sql) for group, sql in feature_groups(grain).items()}


def targets(windows: Windows, grain: Grain) -> dict[str, str]:
    return {"targets": array_sql(map(windows.target, grain.targets))}


def daily_wide(windows: Windows, month_col: str = "month") -> dict[str, str]:
    """Return SQL for the daily model's 22 wide (linear) features: lags, rolling statistics, deltas and crosses.

    ``month_col`` is the source column for the two month features. Override it for weights fitted on another column.
    """
    temp = "temperature_2m_mean"
    precip = "precipitation_sum"
    wind = "wind_speed_10m_max"
    return {
        "temp_lag1": temp,
        "temp_lag2": windows.ago(temp, 1),
        "precip_lag1": precip,
        "precip_lag2": windows.ago(precip, 1),
        "wind_lag1": wind,
        "latitude": "latitude",
        "longitude": "longitude",
        "temp_mean7": windows.rolling("avg", temp),
        "temp_std7": windows.rolling("stddev_samp", temp),
        "temp_mean3": windows.rolling("avg", temp, 3),
        "precip_sum7": windows.rolling("sum", precip),
        "precip_sum3": windows.rolling("sum", precip, 3),
        "temp_delta1": f"{temp} - {windows.ago(temp, 1)}",
        "temp_delta7": f"{temp} - {windows.first(temp)}",
        "month_precip": f"{month_col} * {precip}",
        "latitude_temp": f"latitude * {temp}",
        **{
            f"{season}_wind": f"IF(season = '{season}', {wind}, 0)"
            for season in SEASONS
        },
        "rainy_precip": f"is_rainy * {precip}",
        "month": month_col,
    }


def _compute_rolling_summaries(rows: pa.Array, n: int) -> list[pa.Array]:
    """Compute ``SUMMARY_COLUMNS`` for each ``n``-row window of ``_DEEP_GROUPS`` feature lists. Sums skip nulls, as in SQL."""
    flat_values = rows.flatten()
    num_windows = len(rows) - n + 1
    values = flat_values.fill_null(0).to_numpy().reshape(len(rows), -1)
    null_mask = (
        flat_values.is_null().to_numpy(zero_copy_only=False).reshape(values.shape)
    )
    group_offsets = np.cumsum(
        [0, *(len(FEATURE_GROUPS[DAILY.name][group]) for group in _DEEP_GROUPS)]
    )
    numerical, cyclical, flags = map(slice, group_offsets, group_offsets[1:])

    def get_shifted_views(matrix: np.ndarray) -> list[np.ndarray]:
        return [matrix[shift : shift + num_windows] for shift in range(n)]

    def to_list_array(matrix: np.ndarray, is_null: np.ndarray) -> pa.Array:
        offsets = np.arange(num_windows + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(matrix.ravel(), mask=is_null.ravel())
        )

    sums = sum(get_shifted_views(values))
    is_all_null = reduce(np.logical_and, get_shifted_views(null_mask))
    sum_squares = sum(get_shifted_views(np.square(values[:, numerical])))
    variance_numerator = n * sum_squares - np.square(sums[:, numerical])
    # The tolerance absorbs floating-point error in the sums, so constant windows have a variance of exactly 0.
    variance_numerator[
        (variance_numerator <= n * n / 1e15 * sum_squares) | np.isnan(sum_squares)
    ] = 0
    shifted_values = get_shifted_views(values[:, numerical])
    shifted_nulls = get_shifted_views(null_mask[:, numerical])
    return [
        to_list_array(sums[:, numerical] / n, is_all_null[:, numerical]),
        to_list_array(
            np.sqrt(variance_numerator / (n * max(n - 1, 1))), is_all_null[:, numerical]
        ),
        to_list_array(shifted_values[-1], shifted_nulls[-1]),
        to_list_array(
            shifted_values[-1] - shifted_values[0], shifted_nulls[-1] | shifted_nulls[0]
        ),
        to_list_array(sums[:, cyclical] / n, is_all_null[:, cyclical]),
        to_list_array(sums[:, flags] / n, is_all_null[:, flags]),
    ]


def daily_summary(
    windows: Windows, extra_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute ``extra_exprs`` and the daily model's deep (non-linear) inputs per sample: three IDs and ``SUMMARY_COLUMNS``.

    Spark recomputes sliding aggregates for every window frame, which is slow with dozens of them. Instead,
    Spark only sorts the rows, and each task computes rolling sums by adding shifted views of a whole batch.
    """
    n = windows.length
    passthrough_exprs = {
        **(extra_exprs or {}),
        "city_id": "city_id",
        "country_id": windows.first("country_id"),
        "season_id": SEASON_ID,
    }
    values_sql = array_sql(
        f"double({name})"
        for group in _DEEP_GROUPS
        for name in FEATURE_GROUPS[DAILY.name][group]
    )
    ordered_df = windows.in_order(passthrough_exprs | {"_values": values_sql})
    helper_cols = ["_values", IS_SAMPLE]
    fields = [
        *ordered_df.drop(*helper_cols).schema,
        *(StructField(name, ArrayType(DoubleType())) for name in SUMMARY_COLUMNS),
    ]

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookback_rows = None
        for batch in filter(len, batches):
            if lookback_rows is None:
                # No sample ends in a partition's first n - 1 rows, so the padding values don't affect the output.
                lookback_rows = batch["_values"].take(np.zeros(n - 1, np.int32))
            rows = pa.concat_arrays([lookback_rows, batch["_values"]])
            columns = [
                *batch.drop_columns(helper_cols).columns,
                *_compute_rolling_summaries(rows, n),
            ]
            yield pa.record_batch(columns, [field.name for field in fields]).filter(
                batch[IS_SAMPLE]
            )
            lookback_rows = rows[len(batch) :]

    ship_package(ordered_df.sparkSession)
    return ordered_df.mapInArrow(summarise_batches, StructType(fields))


def network_inputs(
    windows: Windows, grain: Grain, extra_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Return city, time, ``extra_exprs`` and the grain's ``ids``, ``deep`` and ``wide`` input arrays for each sample."""
    extra_exprs = dict(extra_exprs or {})
    if grain.time_type == "date":
        summary_df = daily_summary(
            windows, extra_exprs | {"wide": array_sql(daily_wide(windows).values())}
        )
        deep_sql = f"concat({', '.join(SUMMARY_COLUMNS)}) AS deep"
        return summary_df.selectExpr(
            *KEY_COLUMNS,
            *extra_exprs,
            "array(city_id, country_id, season_id) AS ids",
            deep_sql,
            "wide",
        )
    groups = FEATURE_GROUPS[HOURLY.name]
    input_exprs = {
        "ids": array_sql(
            [*groups["categorical"], "month", "hour", SEASON_ID, PERIOD_ID]
        ),
        "deep": array_sql(name for group in _DEEP_GROUPS for name in groups[group]),
        "wide": array_sql(HOURLY_WIDE_FEATURES),
    }
    return windows.select(extra_exprs | input_exprs).selectExpr(
        *KEY_COLUMNS, *extra_exprs, *input_exprs
    )


def horizon_targets(
    windows: Windows, columns: Sequence[str], max_horizon: int
) -> DataFrame:
    """Return one row per window and horizon from 1 to ``max_horizon``, with the target row's ``columns``."""
    lookahead_windows = replace(windows, horizon=0, lookahead=max_horizon)
    target_sql = f"struct(time AS target_time, {', '.join(columns)})"
    origins_df = lookahead_windows.select(
        {
            "later": array_sql(
                lookahead_windows.ahead(target_sql, h)
                for h in range(1, max_horizon + 1)
            )
        }
    )
    first_key, *other_keys = windows.series.keys
    return (
        origins_df.selectExpr("*", "posexplode(later) AS (step, target)")
        .where("target IS NOT NULL")
        .selectExpr(
            first_key,
            "time AS origin_time",
            "step + 1 AS horizon",
            *other_keys,
            "target.target_time",
            "datediff(target.target_time, time) AS days_ahead",
            *(f"target.{name}" for name in columns),
        )
    )


def map_samples(
    samples_df: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``func`` to pandas batches of samples. It must return one row per input row.

    If the logic can be written as Spark expressions, ``DataFrame.transform`` is faster.
    """

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            result = func(batch)
            if len(result) != len(batch):
                raise ValueError(
                    f"The sample function turned {len(batch)} samples into {len(result)}"
                )
            yield result

    return samples_df.mapInPandas(map_batches, schema)
