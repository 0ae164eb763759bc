"""Fill nulls within a time series by linear interpolation or forward and backward fill."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.numeric import quoted
from stationcast.operators.reshape import replace_columns
from stationcast.operators.series import POSITION, Series

INTERPOLATION_DECIMALS = 9

IS_FILLED = "_is_filled"


@dataclass(frozen=True)
class _Anchor:
    """The value or position of a column's nearest non-null rows before and after the current row."""

    name: str
    expression: str
    is_position: bool = False
    is_carried: bool = False

    def in_block(self, series: Series) -> list[str]:
        """Return SQL for ``<name>_before`` and ``<name>_after``, looking only within the row's block.

        A frame from the current row to UNBOUNDED FOLLOWING would be recomputed for every row, so it is avoided.
        A forward-filled column backfills only leading nulls, so its first value is computed once for all rows.
        """
        before = f"last({self.expression}) IGNORE NULLS {series.over('ROWS UNBOUNDED PRECEDING')}"
        after = f"lead({self.expression}) IGNORE NULLS {series.over()}"
        if self.is_carried:
            full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
            after = f"first({self.expression}) IGNORE NULLS {series.over(full_frame)}"
        return [f"{before} AS {self.name}_before", f"{after} AS {self.name}_after"]

    def in_series(self, column: str) -> str:
        """Return SQL for ``column``, converting a block-relative position to a series-relative one."""
        return f"{column} + _offset" if self.is_position else column


def fill_gaps(
    df: DataFrame,
    series: Series,
    interpolate: Sequence[str] = (),
    carry: Sequence[str] = (),
    keep_position: bool = False,
    required: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls in time order. A column that is null throughout a series cannot be filled.

    Args:
        interpolate: Columns to interpolate linearly by row position between the nearest non-null values.
            Leading and trailing nulls take the nearest value.
        carry: Columns to forward fill. Leading nulls are backfilled.
        keep_position: Also return ``POSITION``, so downstream windows need not recompute row numbers.
        required: If non-empty, also return ``IS_FILLED``: whether all these columns are non-null after filling.
    """
    anchors, fill_exprs, not_null_checks = [], {}, []
    for index, name in enumerate([*interpolate, *carry]):
        column = quoted(name)
        value_name = f"_value{index}"
        position_name = f"_at{index}"
        anchors.append(_Anchor(value_name, column, is_carried=name in carry))
        fill_exprs[name] = nearest = (
            f"coalesce({value_name}_before, {value_name}_after)"
        )
        if name in required:
            not_null_checks.append(f"{nearest} IS NOT NULL")
        if name in interpolate:
            anchors.append(
                _Anchor(
                    position_name,
                    f"IF({column} IS NULL, NULL, {POSITION})",
                    is_position=True,
                )
            )
            numerator = f"({value_name}_after - {value_name}_before) * ({POSITION} - {position_name}_before)"
            interpolated = f"{value_name}_before + try_divide({numerator}, {position_name}_after - {position_name}_before)"
            fill_exprs[name] = (
                f"coalesce({column}, round({interpolated}, {INTERPOLATION_DECIMALS}), {nearest})"
            )

    numbered_df = series.numbered_in_blocks(df)
    anchored_df = numbered_df.selectExpr(
        "*", *(sql for anchor in anchors for sql in anchor.in_block(series))
    )
    if series.block_span:
        anchored_df = _propagate_anchors(
            anchored_df,
            _compute_block_boundaries(numbered_df, series, anchors),
            series,
            anchors,
        )
    columns = [
        f"{fill_exprs[name]} AS {quoted(name)}" if name in fill_exprs else quoted(name)
        for name in df.columns
    ]
    if required:
        columns.append(f"{' AND '.join(not_null_checks) or 'true'} AS {IS_FILLED}")
    return anchored_df.selectExpr(*columns, *([POSITION] if keep_position else []))


def _compute_block_boundaries(
    numbered_df: DataFrame, series: Series, anchors: Sequence[_Anchor]
) -> DataFrame:
    """Return one row per block with its row offset and the nearest anchors in earlier and later blocks."""
    endpoint_aggs = [
        F.expr(
            f"{agg_func}({a.expression}, IF({a.expression} IS NULL, NULL, {POSITION})) AS {a.name}_{endpoint}"
        )
        for a in anchors
        for endpoint, agg_func in (("first", "min_by"), ("last", "max_by"))
    ]
    directions = (
        ("before", "last", series.over_earlier_blocks()),
        ("after", "first", series.over_later_blocks()),
    )
    boundary_exprs = (
        f"last({a.in_series(f'{a.name}_{endpoint}')}) IGNORE NULLS {frame} AS {a.name}_{direction}_block"
        for direction, endpoint, frame in directions
        for a in anchors
    )
    return series.block_summaries(numbered_df, *endpoint_aggs).selectExpr(
        *map(quoted, series.block_keys), "_offset", *boundary_exprs
    )


def _propagate_anchors(
    anchored_df: DataFrame,
    boundaries_df: DataFrame,
    series: Series,
    anchors: Sequence[_Anchor],
) -> DataFrame:
    """Fill anchors missing from a row's own block with the nearest ones from other blocks."""
    anchor_exprs = {
        column: f"coalesce({anchor.in_series(column)}, {column}_block)"
        for anchor in anchors
        for column in (f"{anchor.name}_before", f"{anchor.name}_after")
    }
    # The rows are already partitioned and sorted by block, so a sort-merge join shuffles only the summaries.
    joined_df = anchored_df.join(boundaries_df.hint("merge"), series.block_keys)
    return replace_columns(
        joined_df, anchor_exprs | {POSITION: f"{POSITION} + _offset"}
    )
