"""Histograms of forecast residuals (predicted minus actual), one per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.lookup import Lookup
from stationcast.operators.ranking import exact_quantile
from stationcast.runtime.scratch import materialize

# Readings have few decimals, so residuals often fall on a bin edge, up to floating-point error.
EDGE_TOLERANCE = 1e-9


def residual_histogram(
    pairs: DataFrame, by: Sequence[str], bins: int, clip_quantile: float | None = None
) -> DataFrame:
    """Count each group's residuals in ``bins`` equal-width bins over their range, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. If all residuals are equal,
    a range of width 1 is centred on them. With ``clip_quantile``, residuals are first clipped to plus
    or minus that exact quantile of their absolute values, which is returned as ``clip_limit``.
    """
    residuals = materialize(
        pairs.selectExpr(*by, "predicted - actual AS residual"), "residuals"
    )
    ranges = residuals.groupBy(*by).agg(
        F.min("residual").alias("low"), F.max("residual").alias("high")
    )
    extra_columns = []
    if clip_quantile is not None:
        extra_columns = ["clip_limit"]
        limits = exact_quantile(
            residuals, by, F.abs("residual"), clip_quantile, "clip_limit"
        )
        clipped_bounds = {
            bound: F.expr(f"least(greatest({bound}, -clip_limit), clip_limit)")
            for bound in ("low", "high")
        }
        ranges = ranges.join(limits, list(by)).withColumns(clipped_bounds)
    bin_specs = Lookup.computed(
        ranges.selectExpr(
            *by,
            *extra_columns,
            "IF(low = high, low - 0.5D, low) AS origin",
            f"IF(low = high, 1, high - low) / {bins} AS width",
            "low",
            "high",
        )
    )
    bin_position = (
        f"(least(greatest(residual, low), high) - origin + {EDGE_TOLERANCE}) / width"
    )
    counts = (
        bin_specs.join(residuals, by, spread_by=["residual"], how="inner")
        .groupBy(*by, F.expr(f"int(least({bin_position}, {bins - 1})) AS bin"))
        .agg(F.count("*").alias("row_count"))
    )
    all_bins = bin_specs.table.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins.join(counts, [*by, "bin"], "left").selectExpr(
        *by,
        "bin",
        *extra_columns,
        "origin + bin * width AS lower_edge",
        "origin + (bin + 1) * width AS upper_edge",
        "coalesce(row_count, 0) AS row_count",
    )
