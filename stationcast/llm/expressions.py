"""Helpers for operators written as array expressions, which run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each use in a lambda."""
    return F.transform(F.array(value), body)[0]


def record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def sequence_to(stop: Column) -> Column:
    """Return the integers from 1 to ``stop`` inclusive, or an empty array if ``stop`` is less than 1."""
    return F.when(stop >= 1, F.sequence(F.lit(1), stop.cast("int"))).otherwise(
        F.array().cast("array<int>")
    )


def running_sum(values: Column) -> Column:
    """Compute prefix sums by doubling the stride. Appending to an accumulator would take quadratic time."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        updated = F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )
        return F.when(stride < F.size(sums), updated).otherwise(sums)

    return F.aggregate(
        F.lit([2**power for power in range(31)]),
        values.cast("array<bigint>"),
        add_shifted,
    )
