"""Helpers for moving small data between Python and Spark and for submitting concurrent jobs."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The driver and every Python worker hold a full copy of the model. Larger models are rejected, never truncated.
MAX_MODEL_BYTES = 512 * 2**20


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted parameters or settings. Uses Arrow, so no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(table: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a parameter table to the driver, raising ValueError if it has more than ``limit`` rows."""
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {what}")
    return rows


def check_model_size(size: int, what: str) -> None:
    """Raise ValueError if ``size`` bytes is too large to broadcast. Call before building or collecting a model."""
    if size > MAX_MODEL_BYTES:
        raise ValueError(
            f"{size:,} bytes of {what} are too many to send to every worker; at most {MAX_MODEL_BYTES:,}"
        )


def broadcast_bounded(
    spark: SparkSession, model: Any, size: int, what: str
) -> Broadcast:
    """Broadcast a model after checking ``size``, the total bytes of its arrays, against the limit."""
    check_model_size(size, what)
    return spark.sparkContext.broadcast(model)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave executors idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
