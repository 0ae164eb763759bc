"""Skew-aware ordering, deduplication and row numbering of station time series."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.numeric import quoted
from stationcast.grains import KEY_COLUMNS, Grain
from stationcast.operators.lookup import Lookup
from stationcast.operators.reshape import (
    is_orderable,
    numeric_columns,
    repartition_by_size,
    union_all,
)

BLOCK = "_block"
POSITION = "_position"

# Skew threshold: a station with more stored rows (over eleven years of hourly data) is split across tasks.
BUSY_ROWS = 100_000

# Above this many skewed stations, listing them has no benefit, so all stations are treated as skewed.
MAX_LISTED = 1_000

# Maximum total number of equal-sized buckets used to split oversized blocks.
MAX_PIECES = 10_000

_ALL_PRECEDING = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(partition_by: Sequence[str], order: str, frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(map(quoted, partition_by))} ORDER BY {order} {frame})"


@dataclass(frozen=True)
class Series:
    """Defines how rows are partitioned and ordered into time series.

    Attributes:
        keys: The columns that identify a series. These and ``time`` must not be null.
        time: The date, timestamp or numeric column that orders a series.
        block_span: Block width in days (or numeric units). Ordered operations run per series and
            block, and cross-block steps read only one summary row per block. None keeps each series
            in one partition, which skips that second step when all series are known to be short.
        cuts: Additional block boundaries, in epoch seconds; see :meth:`fitted_to`.
        row_count: Approximate row count across all series, if known. Used to size the shuffle by block.
    """

    keys: tuple[str, ...] = ("city",)
    time: str = "time"
    block_span: int | None = 7
    cuts: tuple[float, ...] = ()
    row_count: int = 0

    @classmethod
    def of(cls, grain: Grain) -> "Series":
        return cls(block_span=grain.block_days)

    def within(self, *columns: str) -> "Series":
        """Return a copy with ``columns`` added to the series keys."""
        return replace(self, keys=(*self.keys, *columns))

    @property
    def block_keys(self) -> list[str]:
        return [*self.keys, BLOCK] if self.block_span else list(self.keys)

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK``, an ID that increases at every block boundary."""
        if not self.block_span:
            return df
        time_col = quoted(self.time)
        numeric_time = (
            time_col
            if self.time in numeric_columns(df)
            else f"unix_date(date({time_col}))"
        )
        block_sql = f"floor({numeric_time} / {self.block_span})"
        if self.cuts:
            bucketizer = Bucketizer(
                splits=[-math.inf, *self.cuts, math.inf],
                inputCol="_seconds",
                outputCol="_piece",
            )
            df = bucketizer.transform(self._with_seconds(df))
            block_sql = f"{block_sql} + bigint(_piece)"
        # A non-nullable block ID stops joins from pushing a filter down into only one of its consumers.
        return df.withColumn(BLOCK, F.expr(f"coalesce({block_sql}, 0)")).drop(
            "_seconds", "_piece"
        )

    def fitted_to(self, df: DataFrame) -> "Series":
        """Return this series with blocks larger than ``BUSY_ROWS`` split at time quantiles."""
        if not self.block_span or self.time in numeric_columns(df):
            return self
        times_df = self.with_blocks(df.select(*self.keys, self.time))
        oversized_blocks_df = (
            times_df.groupBy(*self.block_keys)
            .count()
            .filter(F.col("count") > BUSY_ROWS)
        )
        skewed_row_count = oversized_blocks_df.agg(F.sum("count")).first()[0]
        if not skewed_row_count:
            return self
        num_buckets = min(math.ceil(2 * skewed_row_count / BUSY_ROWS), MAX_PIECES)
        skewed_df = Lookup.computed(oversized_blocks_df).join(
            times_df, self.block_keys, [self.time], "left_semi"
        )
        probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
        boundaries = self._with_seconds(skewed_df).approxQuantile(
            "_seconds", probabilities, 0.1 / num_buckets
        )
        return replace(self, cuts=tuple(sorted({*self.cuts, *boundaries})))

    def _with_seconds(self, df: DataFrame) -> DataFrame:
        elapsed = (
            f"CAST({quoted(self.time)} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01'"
        )
        return df.withColumn(
            "_seconds", F.expr(f"double(CAST({elapsed} AS decimal(18, 6)))")
        )

    def over(self, frame: str = "") -> str:
        """Return a SQL window clause over a block's rows in time order."""
        return over(self.block_keys, quoted(self.time), frame)

    def numbered_in_blocks(self, df: DataFrame) -> DataFrame:
        """Add the block ID, if blocks are enabled, and each row's 1-based ``POSITION`` within its block.

        With blocks, the remaining columns act as tiebreakers. Block summaries and the rows they are
        joined back to then need the same columns, so Spark reuses one shuffle for both.
        """
        other_fields = (
            field for field in df.schema if field.name not in (*self.keys, self.time)
        )
        tiebreakers = [
            quoted(field.name)
            for field in other_fields
            if self.block_span and is_orderable(field)
        ]
        window = Window.partitionBy(*self.block_keys).orderBy(self.time, *tiebreakers)
        partitioned_df = repartition_by_size(
            self.with_blocks(df), self.row_count, self.block_keys
        )
        return partitioned_df.withColumn(
            POSITION, F.row_number().over(window).cast("bigint")
        )

    def block_summaries(self, numbered_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per block with ``aggregates`` and ``_offset``, the row count of earlier blocks."""
        blocks_df = numbered_df.groupBy(*self.block_keys).agg(
            F.max(POSITION).alias("_size"), *aggregates
        )
        return blocks_df.selectExpr(
            "*", f"coalesce(sum(_size) {self.over_earlier_blocks()}, 0) AS _offset"
        )

    def over_earlier_blocks(self) -> str:
        """Return a SQL window clause over the summaries of all earlier blocks."""
        return over(self.keys, BLOCK, _ALL_PRECEDING)

    def over_later_blocks(self) -> str:
        """Return a SQL window clause over the summaries of all later blocks, in descending block order."""
        return over(self.keys, f"{BLOCK} DESC", _ALL_PRECEDING)


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    newest_by: Sequence[str] = ("fetched_at",),
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``newest_by``."""
    return top_n_per_group(
        df, keys, [F.desc(name) for name in newest_by], 1, "_revision"
    ).drop("_revision")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows of each group in ``order``, with a 1-based rank in column ``place``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    ranked_df = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(F.col(place) <= count)


def deduplicate_series(
    raw_df: DataFrame,
    grain: Grain,
    transform: Callable[[DataFrame, Series], DataFrame] = lambda df, series: df,
) -> DataFrame:
    """Keep the most recently fetched record per city and time, then apply ``transform`` to the series.

    A row count per city first identifies skewed stations. All other stations are shuffled and sorted
    once, by station, for both deduplication and ``transform``. Skewed stations are reduced before the
    shuffle, partitioned by time, and passed to ``transform`` as series split into blocks. The same counts
    size the shuffles by station and by block, so more data produces more tasks rather than larger ones.
    """
    series, city = Series.of(grain), F.col("city")
    is_skewed = F.col("count") > BUSY_ROWS
    groups = (
        raw_df.groupBy(city)
        .count()
        .groupBy(is_skewed.alias("is_busy"), F.when(is_skewed, city).alias("city"))
    )
    group_sizes = (
        groups.agg(F.sum("count").alias("size")).limit(MAX_LISTED + 2).collect()
    )
    skewed_counts = {row.city: row.size for row in group_sizes if row.is_busy}
    if len(skewed_counts) > MAX_LISTED:
        return transform(
            get_latest_records(raw_df),
            replace(series, row_count=raw_df.count()).fitted_to(raw_df),
        )
    unskewed_df = raw_df.filter(~city.isin(*skewed_counts)) if skewed_counts else raw_df
    unskewed_df = repartition_by_size(
        unskewed_df,
        sum(row.size for row in group_sizes if not row.is_busy),
        series.keys,
    )
    previous_time_sql = (
        "lag(time) OVER (PARTITION BY city ORDER BY time, fetched_at DESC) AS _previous"
    )
    latest_df = (
        unskewed_df.selectExpr("*", previous_time_sql)
        .filter("NOT time <=> _previous")
        .drop("_previous")
    )
    results = [transform(latest_df, replace(series, block_span=None))]
    if skewed_counts:
        skewed_df = raw_df.filter(city.isin(*skewed_counts))
        results.append(
            transform(
                get_latest_records(skewed_df),
                replace(series, row_count=sum(skewed_counts.values())).fitted_to(
                    skewed_df
                ),
            )
        )
    return union_all(results)


def with_row_number(df: DataFrame, series: Series) -> DataFrame:
    """Add ``POSITION``, the 1-based row number within each series."""
    numbered_df = series.fitted_to(df).numbered_in_blocks(df)
    if not series.block_span:
        return numbered_df
    offsets_df = series.block_summaries(numbered_df)
    return (
        numbered_df.join(offsets_df.hint("merge"), series.block_keys)
        .withColumn(POSITION, F.col(POSITION) + F.col("_offset"))
        .select(*map(quoted, df.columns), POSITION)
    )
