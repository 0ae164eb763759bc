"""Calendar expressions. Timestamps are treated as timezone-naive, independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered by the category ids that the models use.
SEASONS = ("winter", "spring", "summer", "autumn")
DAY_PERIODS = ("night", "morning", "forenoon", "afternoon", "evening")

# Inclusive hour range of each period of the day; all other hours are night.
DAYTIME_HOURS = {
    "morning": (5, 7),
    "forenoon": (8, 11),
    "afternoon": (12, 16),
    "evening": (17, 19),
}


def season(time: Column) -> Column:
    """Return the three-month meteorological season. Winter is December to February, regardless of latitude."""
    return F.lit(list(SEASONS))[(F.month(time) % 12 / 3).cast("int")]


def day_period(time: Column) -> Column:
    hour = F.hour(time)
    period = F.when(hour.isNull(), None)
    for name, (first_hour, last_hour) in DAYTIME_HOURS.items():
        period = period.when(hour.between(first_hour, last_hour), name)
    return period.otherwise("night")


def cyclical_encoding(value: Column, period: int) -> tuple[Column, Column]:
    """Encode ``value`` as a sine/cosine pair, so that the end of a cycle is adjacent to its start."""
    angle = 2 * math.pi * value / period
    return F.sin(angle), F.cos(angle)


def month_start(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")


def is_on_the_hour(time: Column) -> Column:
    return (F.minute(time) == 0) & (F.extract(F.lit("second"), time) == 0)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed between two timezone-naive timestamps."""
    return (end - start).cast("bigint")
