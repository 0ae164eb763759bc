"""Sliding-window samples and the model features derived from them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationcast.grains import DAILY, HOURLY, KEY_COLUMNS
from stationcast.models.features import FeatureSet
from stationcast.operators import samples
from stationcast.operators.reshape import with_split
from stationcast.operators.series import Series
from stationcast.operators.windows import Windows
from stationcast.plans.inputs import cleaned
from stationcast.sources.tables import Output

__all__ = [
    "daily_wide_features",
    "daily_window_samples",
    "daily_window_summary",
    "hourly_last_step_features",
    "hourly_window_samples",
    "multi_horizon_targets",
    "transform_window_samples",
]


def daily_window_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = DAILY.window_length,
    horizon: int = 1,
) -> DataFrame:
    """Build sliding windows of daily features with nine targets each, and write them per split."""
    features = FeatureSet.from_observations(spark, data_dir, DAILY)

    def build_samples(split: str) -> DataFrame:
        windows = features.windows(split, length, horizon)
        samples_df = windows.select(
            samples.input_sequences(windows, DAILY) | samples.targets(windows, DAILY)
        )
        return samples_df.withColumnRenamed("season_id", "season")

    return Output(spark, output_dir).write_splits("daily_samples", build_samples)


def hourly_window_samples(
    spark: SparkSession,
    data_dir: str,
    length: int = HOURLY.window_length,
    horizon: int = 1,
    full_inputs: bool = False,
) -> DataFrame:
    """Return one row per hourly input window, with the history and target of the five forecast measures.

    ``full_inputs`` adds all feature groups for every input row, which makes the output twelve times as large.
    """
    windows = FeatureSet.from_observations(spark, data_dir, HOURLY).windows(
        length=length, horizon=horizon
    )
    columns = {
        "first_input_time": windows.first("time"),
        "last_input_time": "time",
        "history": windows.history(samples.array_sql(HOURLY.targets)),
    }
    sequences = samples.input_sequences(windows, HOURLY) if full_inputs else {}
    return windows.select(columns | samples.targets(windows, HOURLY) | sequences)


def daily_wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 22 lag, rolling, difference and cross features for the daily model's wide (linear) component."""
    windows = FeatureSet.from_observations(spark, data_dir, DAILY).windows()
    return windows.select(samples.daily_wide(windows))


def daily_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each daily window into the 103 values and three IDs for the model's non-linear component."""
    return samples.daily_summary(
        FeatureSet.from_observations(spark, data_dir, DAILY).windows()
    )


def hourly_last_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 21 features for the hourly model's wide (linear) component from each window's last row."""
    windows = FeatureSet.from_observations(spark, data_dir, HOURLY).windows()
    return windows.select(
        {
            "last_input_time": "time",
            "wide": samples.array_sql(samples.HOURLY_WIDE_FEATURES),
        }
    )


def _build_unscaled_windows(spark: SparkSession, data_dir: str) -> Windows:
    daily_df = with_split(cleaned(spark, data_dir, DAILY, keep_position=True))
    return Windows(daily_df, Series.of(DAILY).within("split"), DAILY.window_length)


def multi_horizon_targets(
    spark: SparkSession, data_dir: str, horizons: int = 7
) -> DataFrame:
    """Label every daily window with the measures 1 to ``horizons`` rows ahead, for week-ahead models."""
    measures = [name for name in DAILY.measures if name in DAILY.targets]
    return samples.horizon_targets(
        _build_unscaled_windows(spark, data_dir), measures, horizons
    )


def centre_on_mean(windows: DataFrame) -> DataFrame:
    """Subtract the mean of each sample's inputs from its ``inputs`` and ``target``."""
    mean_sql = "aggregate(inputs, 0D, (total, value) -> total + value) / size(inputs)"
    return windows.selectExpr("*", f"{mean_sql} AS window_mean").selectExpr(
        *KEY_COLUMNS,
        "split",
        "window_mean",
        "transform(inputs, value -> value - window_mean) AS centred_inputs",
        "target - window_mean AS centred_target",
    )


def transform_window_samples(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[DataFrame], DataFrame] = centre_on_mean,
    measure: str = "temperature_2m_mean",
) -> DataFrame:
    """Apply a custom transform to the daily windows of one measure. Defaults to mean-centring each window.

    ``function`` receives samples of (city, time, split, inputs, target) in physical units. To use Python
    code, wrap it in :func:`stationcast.operators.samples.map_samples`.
    """
    windows = _build_unscaled_windows(spark, data_dir)
    return windows.select(
        {"inputs": windows.history(measure), "target": windows.target(measure)}
    ).transform(function)
