"""Standard and min-max scaling of named columns, with inverse transforms."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.numeric import double_literal, quoted
from stationcast.operators.reshape import replace_columns
from stationcast.runtime.local import collect_bounded, create_small_df

SCALING_METHODS = ("standard", "minmax")
STATISTICS_SCHEMA = (
    "feature string, row_count bigint, mean double, std double, minimum double, maximum double, "
    "standard_divisor double, minmax_divisor double"
)


@dataclass(frozen=True)
class ColumnStatistics:
    """Training statistics for one column. Both divisors are 1 if the column is constant."""

    row_count: int
    mean: float
    std: float
    minimum: float
    maximum: float
    standard_divisor: float
    minmax_divisor: float


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``STATISTICS_SCHEMA`` row per column that has non-null values.

    ``std`` is the population standard deviation.

    The columns are unpivoted first: a narrow aggregate compiles to one small loop regardless of
    the column count, while a wide one falls out of whole-stage code generation.
    """
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    long_df = df.selectExpr(
        f"posexplode(array({values_sql})) AS (index, value)"
    ).filter("value IS NOT NULL")
    is_constant = "min(value) = max(value)"
    aggregates = {
        "row_count": "count(*)",
        "mean": f"IF({is_constant}, min(value), avg(value))",
        "std": f"IF({is_constant}, 0, stddev_pop(value))",
        "minimum": "min(value)",
        "maximum": "max(value)",
        "standard_divisor": f"IF({is_constant}, 1, stddev_pop(value))",
        "minmax_divisor": f"IF({is_constant}, 1, max(value) - min(value))",
    }
    stats_df = long_df.groupBy("index").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    return stats_df.select(
        F.lit(list(columns))[F.col("index")].alias("feature"), *aggregates
    )


@dataclass(frozen=True)
class Scaler:
    """Replaces ``columns`` with their scaled values. A column with no training values becomes null."""

    columns: tuple[str, ...]
    statistics: Mapping[str, ColumnStatistics]
    method: str = "standard"

    def __post_init__(self) -> None:
        if self.method not in SCALING_METHODS:
            raise ValueError(
                f"Unknown scaling method {self.method!r}; choose one of {SCALING_METHODS}"
            )

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], method: str = "standard"
    ) -> "Scaler":
        return cls._from_rows(
            column_statistics(train_df, columns).collect(), columns, method
        )

    @classmethod
    def from_table(
        cls, stats_df: DataFrame, columns: Sequence[str], method: str = "standard"
    ) -> "Scaler":
        rows = collect_bounded(
            stats_df.filter(F.col("feature").isin(*columns)),
            len(columns),
            "scaling statistics",
        )
        return cls._from_rows(rows, columns, method)

    @classmethod
    def _from_rows(
        cls, rows: Sequence[Row], columns: Sequence[str], method: str
    ) -> "Scaler":
        return cls(
            tuple(columns),
            {row.feature: ColumnStatistics(*row[1:]) for row in rows},
            method,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, *astuple(statistics)) for name, statistics in self.statistics.items()
        ]
        return create_small_df(spark, rows, STATISTICS_SCHEMA)

    @property
    def training_rows(self) -> int:
        return max(
            (statistics.row_count for statistics in self.statistics.values()), default=0
        )

    def offset_and_divisor(self, column: str) -> tuple[float | None, float | None]:
        """Return the parameters that scale ``column`` as ``(value - offset) / divisor``."""
        statistics = self.statistics.get(column)
        if statistics is None:
            return None, None
        if self.method == "standard":
            return statistics.mean, statistics.standard_divisor
        return statistics.minimum, statistics.minmax_divisor

    def transform(self, df: DataFrame) -> DataFrame:
        return self._replace(df, "({value} - {offset}) / {divisor}")

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        return self._replace(df, "{value} * {divisor} + {offset}")

    def unscale(self, value: Column, column: str) -> Column:
        """Convert a value, such as a prediction, from the scaled units of ``column`` to physical units."""
        offset, divisor = self.offset_and_divisor(column)
        return value * divisor + offset

    def _replace(self, df: DataFrame, sql_template: str) -> DataFrame:
        def build_expression(name: str) -> str:
            offset, divisor = map(double_literal, self.offset_and_divisor(name))
            return sql_template.format(
                value=quoted(name), offset=offset, divisor=divisor
            )

        return replace_columns(
            df, {name: build_expression(name) for name in self.columns}
        )
