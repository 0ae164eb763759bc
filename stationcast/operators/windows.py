"""Sliding-window forecast samples: consecutive input rows and the target row that follows them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from stationcast.functions.numeric import quoted
from stationcast.operators.series import POSITION, Series, with_row_number, over

CHUNK_ROWS = 2048

IS_SAMPLE = "_is_sample"

_CHUNK = "_chunk"


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` rows in a series, each with a target ``horizon`` rows after its end.

    Windows are row-based, not time-based. The methods that return strings build SQL expressions
    for :meth:`select`, in which a bare column name refers to the window's last input row.

    A series with blocks is split into chunks of ``CHUNK_ROWS`` rows, each padded with copies of the
    neighbouring rows that its windows need. This keeps tasks balanced regardless of the length or
    density of any one series.

    Attributes:
        rows: One row per series and time. If present, the ``POSITION`` column must number each
            series' rows consecutively.
        lookahead: The largest offset passed to :meth:`ahead`, if it exceeds the horizon.
        derive: Adds per-row features. Runs after the shuffle so that only narrow rows are shuffled.
        tasks: Number of shuffle partitions. By default Spark sizes them by shuffled bytes,
            which underestimates the work if ``derive`` makes the rows much wider.
        variants: Columns that distinguish the variants that ``derive`` produces for each row.
            A window contains rows of a single variant.
    """

    rows: DataFrame
    series: Series
    length: int
    horizon: int = 1
    lookahead: int = 0
    derive: Callable[[DataFrame], DataFrame] | None = None
    tasks: int | None = None
    variants: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.length < 1 or self.horizon < 0:
            raise ValueError(
                "A window needs a length of at least 1 and a horizon of at least 0"
            )

    @property
    def _partition(self) -> list[str]:
        return (
            [*self.series.keys, _CHUNK]
            if self.series.block_span
            else list(self.series.keys)
        )

    @property
    def _order(self) -> str:
        return POSITION if self.series.block_span else self.series.time

    def _over(self, frame: str = "") -> str:
        return over([*self._partition, *self.variants], quoted(self._order), frame)

    def then(
        self, transform: Callable[[DataFrame], DataFrame], variants: Sequence[str] = ()
    ) -> "Windows":
        """Return a copy that applies ``transform`` after ``derive``."""
        derive = (lambda df: transform(self.derive(df))) if self.derive else transform
        return replace(self, derive=derive, variants=(*self.variants, *variants))

    def ago(self, expression: str, offset: int) -> str:
        """Return SQL for ``expression`` at ``offset`` rows before the last input row."""
        return f"lag({expression}, {offset}) {self._over()}" if offset else expression

    def first(self, expression: str) -> str:
        """Return SQL for ``expression`` at the oldest input row."""
        return self.ago(expression, self.length - 1)

    def ahead(self, expression: str, offset: int) -> str:
        """Return SQL for ``expression`` at ``offset`` rows after the last input row (null if there is none)."""
        return f"lead({expression}, {offset}) {self._over()}" if offset else expression

    def target(self, expression: str) -> str:
        """Return SQL for ``expression`` at the target row."""
        return self.ahead(expression, self.horizon)

    def rolling(
        self, aggregate: str, expression: str, num_rows: int | None = None
    ) -> str:
        """Return SQL that aggregates over all input rows, or over the last ``num_rows`` of them."""
        preceding = min(num_rows or self.length, self.length) - 1
        return f"{aggregate}({expression}) {self._over(f'ROWS {preceding} PRECEDING')}"

    def history(self, expression: str) -> str:
        """Return SQL for an array of ``expression`` over the input rows, oldest first. Values must not be null."""
        return self.rolling("collect_list", expression)

    def select(self, columns: Mapping[str, str]) -> DataFrame:
        """Return one row per sample with its series keys, target time and the SQL expressions in ``columns``."""
        return self._marked(columns).filter(IS_SAMPLE).drop(IS_SAMPLE)

    def in_order(self, columns: Mapping[str, str]) -> DataFrame:
        """Like :meth:`select`, but keep all rows, sorted within partitions, and flag samples with ``IS_SAMPLE``.

        A sample's inputs are its own row and the ``length - 1`` preceding rows in the same partition.
        """
        sort_columns = [*self._partition, *self.variants, self._order]
        sort_keys = {
            f"_order{index}": quoted(name) for index, name in enumerate(sort_columns)
        }
        return (
            self._marked({**columns, **sort_keys})
            .sortWithinPartitions(*sort_keys)
            .drop(*sort_keys)
        )

    def _marked(self, columns: Mapping[str, str]) -> DataFrame:
        df = self._arranged()
        df = self.derive(df) if self.derive else df
        time_col = quoted(self.series.time)
        conditions = [
            f"{self.first(time_col)} IS NOT NULL",
            f"{self.target(time_col)} IS NOT NULL",
        ]
        if self.series.block_span:
            conditions.append(f"{_CHUNK} = {POSITION} DIV {CHUNK_ROWS}")
        first_key, *other_keys = map(quoted, self.series.keys)
        # Avoid redundant aliases: the optimizer infers constraints for every subset of aliased columns.
        projections = (
            sql if sql == name else f"{sql} AS {quoted(name)}"
            for name, sql in columns.items()
        )
        return df.selectExpr(
            first_key,
            f"{self.target(time_col)} AS {time_col}",
            *other_keys,
            *projections,
            f"{' AND '.join(conditions)} AS {IS_SAMPLE}",
        )

    def _arranged(self) -> DataFrame:
        df = self.rows
        preceding = self.length - 1
        following = max(self.horizon, self.lookahead)
        if self.series.block_span:
            df = df if POSITION in df.columns else with_row_number(df, self.series)
            first_chunk = f"greatest({POSITION} - {following}, 0) DIV {CHUNK_ROWS}"
            last_chunk = f"({POSITION} + {preceding}) DIV {CHUNK_ROWS}"
            df = df.selectExpr(
                "*", f"explode(sequence({first_chunk}, {last_chunk})) AS {_CHUNK}"
            )
        if preceding == following == 0:
            return df
        shuffled_df = (
            df.repartition(self.tasks, *self._partition)
            if self.tasks
            else df.repartition(*self._partition)
        )
        return shuffled_df.sortWithinPartitions(*self._partition, self._order)
