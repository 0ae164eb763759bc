"""Null-preserving arithmetic and helpers for building SQL expression strings."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp ``value`` to a range. Unlike plain ``greatest`` and ``least``, this preserves nulls."""
    clamped = value
    if low is not None:
        clamped = F.greatest(clamped, F.lit(low))
    if high is not None:
        clamped = F.least(clamped, F.lit(high))
    return F.when(value.isNotNull(), clamped)


def is_below(value: Column, low: float | None) -> Column:
    """Check whether ``value`` is strictly below an optional lower bound."""
    return F.lit(False) if low is None else value < low


def is_above(value: Column, high: float | None) -> Column:
    """Check whether ``value`` is strictly above an optional upper bound. Returns false for NaN."""
    return F.lit(False) if high is None else (value > high) & ~F.isnan(value)


def to_indicator(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0."""
    return condition.cast("int")


def level(value: Column, bin_edges: Sequence[float]) -> Column:
    """Return the index of the right-closed bin containing ``value``, i.e. the number of edges it exceeds."""
    first, *rest = (to_indicator(value > edge) for edge in bin_edges)
    return sum(rest, first)


def sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
