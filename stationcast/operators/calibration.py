"""Reliability curves and isotonic calibration for probability forecasts.

Inputs have a ``probability`` column and a binary (0 or 1) ``actual`` column. Each task pre-aggregates its rows
by group and bin before the shuffle, so a group of any size is reduced to at most one row per bin.
"""

from collections.abc import Sequence
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.grains import KEY_COLUMNS
from stationcast.operators.lookup import Lookup
from stationcast.operators.metrics import EPSILON
from stationcast.runtime.shipping import ship_package


def _probability_bin(num_bins: Column) -> Column:
    """Return the probability's equal-width bin index, or null outside [0, 1]. Boundary values go to the upper bin."""
    probability = F.col("probability")
    return F.when(
        probability.between(0, 1),
        F.least(F.floor(probability * num_bins + EPSILON), num_bins - 1).cast("int"),
    )


def compute_reliability_curve(
    predictions_df: DataFrame, group_cols: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute ``n``, ``positives``, ``mean_probability`` and ``observed_rate`` per group and non-empty ``bin``."""
    if num_bins < 1:
        raise ValueError(f"There must be at least one bin, not {num_bins}")
    binned_df = predictions_df.withColumn(
        "bin", _probability_bin(F.lit(num_bins))
    ).dropna(subset=["bin", "actual"])
    return binned_df.groupBy(*group_cols, "bin").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(actual = 1) AS positives"),
        F.expr("avg(probability) AS mean_probability"),
        F.expr("avg(actual) AS observed_rate"),
    )


def _fit_isotonic_rates(counts: Sequence[int], positives: Sequence[int]) -> np.ndarray:
    """Fit non-decreasing per-bin rates by isotonic regression, using the pool adjacent violators algorithm."""
    pools: list[tuple[int, ...]] = []
    for count, hits in zip(counts, positives, strict=True):
        width = 1
        while pools and pools[-1][1] * count > hits * pools[-1][0]:
            count, hits, width = map(add, pools.pop(), (count, hits, width))
        pools.append((count, hits, width))
    return np.array(
        [hits / count for count, hits, width in pools for _ in range(width)]
    )


def fit_calibration_curves(
    predictions_df: DataFrame, group_cols: Sequence[str], num_bins: int
) -> DataFrame:
    """Fit an isotonic calibration curve per group, returned as a ``chances`` array with one probability per bin.

    Empty bins are forward-filled from the nearest lower non-empty bin; leading ones use the first non-empty bin.
    """

    def fit_group(bin_stats: pa.Table) -> pa.Table:
        sorted_stats = bin_stats.sort_by("bin").to_pydict()
        fill_indices = (
            np.searchsorted(sorted_stats["bin"], np.arange(num_bins), "right") - 1
        ).clip(0)
        probabilities = _fit_isotonic_rates(
            sorted_stats["n"], sorted_stats["positives"]
        )[fill_indices]
        return (
            bin_stats.select(group_cols)
            .slice(0, 1)
            .append_column("chances", pa.array([probabilities]))
        )

    ship_package(predictions_df.sparkSession)
    reliability_df = compute_reliability_curve(predictions_df, group_cols, num_bins)
    schema = reliability_df.selectExpr(
        *group_cols, "CAST(NULL AS array<double>) AS chances"
    ).schema
    return reliability_df.groupBy(*group_cols).applyInArrow(fit_group, schema)


def calibrate(
    df: DataFrame, curves_df: DataFrame, spread_by: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Add a ``calibrated`` column from stored curves. It is null if no curve matches or the probability is not in [0, 1]."""
    joined_df = Lookup.stored(curves_df).join(
        df, curves_df.drop("chances").columns, spread_by
    )
    return joined_df.select(
        *df.columns,
        F.get("chances", _probability_bin(F.array_size("chances"))).alias("calibrated"),
    )


def calibration_gain(calibrated_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's observed rate, and its mean probability and Brier score before and after calibration."""
    return (
        calibrated_df.dropna(subset=["actual", "calibrated"])
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(actual) AS observed_rate"),
            F.expr("avg(probability) AS mean_probability"),
            F.expr("avg(calibrated) AS mean_calibrated"),
            F.expr("avg(pow(probability - actual, 2)) AS brier"),
            F.expr("avg(pow(calibrated - actual, 2)) AS calibrated_brier"),
        )
    )
