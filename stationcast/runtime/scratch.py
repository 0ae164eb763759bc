"""Intermediate tables in the scratch directory shared by all executors.

A result used by several passes is written once as Parquet under ``spark.checkpoint.dir``. This
truncates its lineage, tolerates executor loss, and allows column pruning in each pass.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stationcast.runtime import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that lasts for the lifetime of this process."""
    return tempfile.TemporaryDirectory(
        prefix="stationcast-", ignore_cleanup_errors=True
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return posixpath.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.mode("errorifexists").parquet(path, partitionBy=list(partition_by) or None)
    _scoped_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` like :func:`materialize`, but preserve its exact partitioning."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    checkpointed_df = df.checkpoint()
    _scoped_paths.get([]).append(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created by :func:`materialize` and :func:`checkpoint` inside the block.

    Results that were not written elsewhere must be consumed inside the block.
    """
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = files.locate(spark, path)
            fs.delete(hadoop_path, True)
