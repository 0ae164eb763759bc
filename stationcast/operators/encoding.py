"""Ordinal encoding of categorical columns: distinct training values are sorted and assigned consecutive ids from 0."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.numeric import quoted
from stationcast.operators.lookup import Lookup
from stationcast.operators.ranking import with_rank
from stationcast.operators.reshape import union_labelled
from stationcast.runtime import files
from stationcast.runtime.local import run_concurrently, create_small_df

UNSEEN_ID = -1

# Maximum number of categories to sort on the driver; larger dictionaries are ranked on the cluster.
LOCAL_CATEGORIES = 50_000


@dataclass(frozen=True)
class Dictionary:
    """Lookup table for one column, with ``category`` (in the column's type), ``category_id`` and ``row_count``."""

    entries: Lookup
    classes: int

    @classmethod
    def fit(cls, train_df: DataFrame, column: str) -> "Dictionary":
        """Assign ids in sorted order: code point order for strings and numeric order for numbers."""
        categories_df = train_df.select(F.col(column).alias("category")).filter(
            "category IS NOT NULL"
        )
        counts_df = categories_df.groupBy("category").agg(
            F.count("*").alias("row_count")
        )
        local_rows = counts_df.limit(LOCAL_CATEGORIES + 1).collect()
        if len(local_rows) <= LOCAL_CATEGORIES:
            indexed_rows = [
                (row.category, index, row.row_count)
                for index, row in enumerate(sorted(local_rows))
            ]
            schema = f"category {categories_df.dtypes[0][1]}, category_id int, row_count bigint"
            return cls(
                Lookup(
                    create_small_df(train_df.sparkSession, indexed_rows, schema),
                    is_small=True,
                ),
                len(local_rows),
            )
        ranked_df = with_rank(counts_df, [], "category", F.lit(1), "rank")
        lookup = Lookup.computed(
            ranked_df.selectExpr("category", "int(rank) AS category_id", "row_count")
        )
        return cls(lookup, lookup.table.count())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Dictionary":
        df = spark.read.parquet(path)
        return cls(*run_concurrently(spark, partial(Lookup.stored, df), df.count))


@dataclass(frozen=True)
class CategoryEncoder:
    """Ordinal encoder for multiple categorical columns, with one dictionary per column."""

    dictionaries: Mapping[str, Dictionary]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "CategoryEncoder":
        fit_tasks = (partial(Dictionary.fit, train_df, column) for column in columns)
        return cls(
            dict(
                zip(
                    columns,
                    run_concurrently(train_df.sparkSession, *fit_tasks),
                    strict=True,
                )
            )
        )

    @property
    def classes(self) -> dict[str, int]:
        return {
            column: dictionary.classes
            for column, dictionary in self.dictionaries.items()
        }

    @property
    def id_columns(self) -> list[str]:
        return [f"{column}_id" for column in self.dictionaries]

    @cached_property
    def checksum(self) -> int | None:
        """Order-independent hash that is equal for encoders with the same category-to-id mappings."""
        return (
            self.to_table()
            .selectExpr("bit_xor(xxhash64(column_name, category, category_id))")
            .first()[0]
        )

    def transform(
        self, df: DataFrame, spread_by: Sequence[str] = ("time",), suffix: str = ""
    ) -> DataFrame:
        """Add ``<column>_id<suffix>`` for each column; values not seen in training map to ``UNSEEN_ID``."""
        input_cols = df.columns
        id_cols = [name + suffix for name in self.id_columns]
        for (column, dictionary), name in zip(
            self.dictionaries.items(), id_cols, strict=True
        ):
            lookup = dictionary.entries.select(
                F.col("category").alias(column), F.col("category_id").alias(name)
            )
            df = lookup.join(df, [column], spread_by)
        return df.selectExpr(
            *map(quoted, input_cols),
            *(f"coalesce({name}, {UNSEEN_ID}) AS {name}" for name in id_cols),
        )

    def decode(self, df: DataFrame, spread_by: Sequence[str] = ("time",)) -> DataFrame:
        """Add ``<column>_decoded`` for each id column; unknown ids decode to null."""
        output_cols = df.columns
        for column, dictionary in self.dictionaries.items():
            id_col = f"{column}_id"
            decoded_col = f"{column}_decoded"
            lookup = dictionary.entries.select(
                F.col("category_id").alias(id_col), F.col("category").alias(decoded_col)
            )
            df = lookup.join(df, [id_col], spread_by)
            output_cols = [*output_cols, decoded_col]
        return df.selectExpr(*map(quoted, output_cols))

    def to_table(self) -> DataFrame:
        """Union all dictionaries into one DataFrame for inspection, with categories cast to strings."""
        dfs_by_column = {
            column: dictionary.entries.table.selectExpr(
                "string(category) AS category",
                "category_id",
                "row_count",
                f"{dictionary.classes}L AS classes",
            )
            for column, dictionary in self.dictionaries.items()
        }
        return union_labelled("column_name", dfs_by_column)

    def save(self, folder: str) -> None:
        """Write one Parquet table per column, so that integer codes keep their type."""
        for column, dictionary in self.dictionaries.items():
            df = dictionary.entries.table
            output_df = df.coalesce(1) if dictionary.entries.is_small else df
            output_df.write.mode("overwrite").parquet(
                posixpath.join(folder, f"{column}.parquet")
            )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, columns: Sequence[str]
    ) -> "CategoryEncoder":
        paths = {
            column: posixpath.join(folder, f"{column}.parquet") for column in columns
        }
        if missing_cols := [
            column for column, path in paths.items() if not files.exists(spark, path)
        ]:
            raise FileNotFoundError(
                f"No dictionary for {', '.join(missing_cols)} in {folder}"
            )
        load_tasks = (partial(Dictionary.load, spark, path) for path in paths.values())
        return cls(dict(zip(paths, run_concurrently(spark, *load_tasks), strict=True)))
