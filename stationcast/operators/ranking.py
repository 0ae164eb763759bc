"""Exact ranks and quantiles for groups of any size.

A window over a whole group would sort it in a single task. Instead, values are range-partitioned into
slices of similar size, each slice is ranked independently, and only the per-slice totals are combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.operators.lookup import Lookup
from stationcast.runtime.scratch import materialize

SLICE = "_slice"

_BRACKET_ACCURACY = 1000


def with_range_slices(df: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``SLICE``, non-decreasing in ``order_col`` within a group.

    Partition boundaries are sampled, so a query plan must read the result only once or materialize it first.
    """
    return df.repartitionByRange(*by, order_col).withColumn(
        SLICE, F.spark_partition_id()
    )


def sum_preceding(value: Column | str, by: Sequence[str], order_col: str) -> Column:
    """Return the running sum of ``value`` per group, excluding the current row. Group size must be bounded."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def with_rank(
    df: DataFrame, by: Sequence[str], order_col: str, weight: Column, output_col: str
) -> DataFrame:
    """Add the total ``weight`` of the group's preceding rows. ``order_col`` must be unique within a group."""
    sliced_df = materialize(with_range_slices(df, by, order_col), "slices")
    totals_df = sliced_df.groupBy(*by, SLICE).agg(F.sum(weight).alias("_total"))
    offsets_df = totals_df.select(
        *by, SLICE, sum_preceding("_total", by, SLICE).alias("_offset")
    )
    rank = F.col("_offset") + sum_preceding(weight, [*by, SLICE], order_col)
    return sliced_df.join(offsets_df.hint("merge"), [*by, SLICE]).select(
        *df.columns, rank.alias(output_col)
    )


def exact_quantile(
    df: DataFrame, by: Sequence[str], value: Column, quantile: float, output_col: str
) -> DataFrame:
    """Compute the exact quantile per group, interpolating linearly at sorted position ``quantile * (n - 1)``.

    Approximate quantiles first give lower and upper bounds on the result. Clamping values to those bounds
    preserves the result and leaves few distinct values to rank. ``df`` is read twice.
    """
    values_df = df.select(*by, value.alias("value")).filter("value IS NOT NULL")
    margin = 4 / _BRACKET_ACCURACY
    bracket_quantiles = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
    # Don't clamp small groups, where the two ranks used for interpolation can be further apart than the margin.
    bracket = F.when(
        F.count("*") >= _BRACKET_ACCURACY,
        F.percentile_approx("value", bracket_quantiles, _BRACKET_ACCURACY),
    )
    position = quantile * (F.count("*") - 1)
    bracket_lookup = Lookup.computed(
        values_df.groupBy(*by).agg(bracket.alias("bracket"), position.alias("position"))
    )
    value_counts_df = (
        bracket_lookup.join(values_df, by, spread_by=["value"], how="inner")
        .groupBy(
            *by,
            "position",
            F.expr("least(greatest(value, bracket[0]), bracket[1]) AS value")
        )
        .agg(F.count("*").alias("copies"))
    )
    neighbours_df = with_rank(
        value_counts_df, by, "value", F.col("copies"), "rank"
    ).filter("rank <= ceil(position) AND rank + copies > floor(position)")
    interpolation_sql = (
        "min(value) + (max(value) - min(value)) * max(position - floor(position))"
    )
    return neighbours_df.groupBy(*by).agg(F.expr(interpolation_sql).alias(output_col))
