"""Schema-driven DataFrame operators: validation, unions, splitting and sampling."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    VariantType,
)

from stationcast.functions.numeric import quoted
from stationcast.grains import KEY_COLUMNS, TEST_START

# Target rows per task for sorts and aggregations. Readings compress too well to size tasks by bytes.
TASK_ROWS = 500_000


def is_orderable(field: StructField) -> bool:
    return isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    )


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column order, in a single projection and JVM call."""
    replacements = {
        name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
    }
    return df.selectExpr(*(replacements.get(name, quoted(name)) for name in df.columns))


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def floating_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if is_floating(field)]


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str | None], dataset_name: str
) -> None:
    """Raise ValueError listing every missing column and type mismatch. An expected type of None accepts any type."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is absent"
            if name not in actual_types
            else f"{name} is {actual_types[name]}, not {expected_type}"
        )
        for name, expected_type in expected_types.items()
        if name not in actual_types or expected_type not in (None, actual_types[name])
    ]
    if errors:
        raise ValueError(f"Unusable columns in {dataset_name}: {'; '.join(errors)}")


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence."""
    names = df.columns
    indexed_df = df.toDF(*(f"c{index}" for index in range(len(names))))
    return indexed_df.selectExpr(
        *(f"c{names.index(name)} AS {quoted(name)}" for name in dict.fromkeys(names))
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_labelled(label: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables, recording each row's source table name in a new first column, ``label``."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in tables.items()
    )


def unpivot_groups(
    df: DataFrame,
    keep: Sequence[str],
    label: str,
    groups: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot groups of columns into one row per input row and group, with the group name in ``label``."""
    structs = [
        F.struct(
            F.lit(name).alias(label),
            *(value.alias(field) for field, value in fields.items()),
        )
        for name, fields in groups.items()
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def time_literal(moment: date) -> Column:
    """Return a DATE literal for a date, or a TIMESTAMP_NTZ literal for a datetime."""
    sql_type = "TIMESTAMP_NTZ" if isinstance(moment, datetime) else "DATE"
    return F.expr(f"{sql_type} '{moment.isoformat()}'")


def with_split(
    df: DataFrame, test_start: date = TEST_START, train_end: date | None = None
) -> DataFrame:
    """Add a ``split`` column: 'test' on or after ``test_start``, otherwise 'train'.

    If ``train_end`` is set, rows after it and before ``test_start`` are dropped. A date includes the whole day.
    """
    time = F.col("time")
    is_test = time >= time_literal(test_start)
    if isinstance(train_end, datetime):
        df = df.filter(is_test | (time <= time_literal(train_end)))
    elif train_end:
        df = df.filter(is_test | (time < time_literal(train_end + timedelta(days=1))))
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def in_split(split: str, test_start: date = TEST_START) -> Column:
    """Return a predicate on ``time`` that selects one split and can be pushed down to skip Parquet files."""
    time = F.col("time")
    boundary = time_literal(test_start)
    return {"train": time < boundary, "test": time >= boundary}[split]


def sample_rows(
    df: DataFrame, fraction: float, seed: int = 42, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Sample approximately ``fraction`` of the rows.

    Rows are selected by hashing the seed and key, so the sample is stable across task retries and partitionings.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The sampled fraction must lie in (0, 1], not at {fraction}")
    if fraction == 1:
        return df
    key = F.concat_ws(
        "|", F.lit(str(seed)), *(F.col(name).cast("string") for name in keys)
    )
    key_hash = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return df.filter(key_hash < fraction * 2**32)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work.

    A DataFrame that already has enough partitions is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for compute-heavy work: one task per input file, and at least one per core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles()))


def repartition_by_size(df: DataFrame, count: int, keys: Sequence[str]) -> DataFrame:
    """Repartition about ``count`` rows by ``keys`` for a window or aggregation, targeting ``TASK_ROWS`` per task.

    This replaces Spark's implicit shuffle, and is skipped when that shuffle would already have enough tasks.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(count / TASK_ROWS)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        df
        if num_tasks <= parallelism
        else df.repartition(parallelism * math.ceil(num_tasks / parallelism), *keys)
    )
