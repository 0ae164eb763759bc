"""Resumable pipeline stages that persist their output, so a restart reruns only unfinished work."""

import logging
import posixpath
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stationcast.runtime import files

_log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_FINISHED"


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """List the path, length and modification time of a table's current files without reading their contents."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return listing_df.select("path", "length", "modificationTime")


def listing_fingerprint(listing_df: DataFrame) -> str:
    return files.digest(
        *listing_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest that changes whenever one of the table's files is added, modified or removed."""
    return listing_fingerprint(file_listing(spark, path))


def run_stage(
    spark: SparkSession,
    root: str,
    name: str,
    depends_on: Any,
    build: Callable[[str], None],
) -> str:
    """Return the stage's output directory, calling ``build`` on it unless the stage has already completed.

    The directory name is a hash of ``depends_on``: the stage's settings and the output directories
    of its upstream stages. A change therefore invalidates exactly the stages downstream of it.
    """
    output_dir = posixpath.join(root, name, files.digest(depends_on))
    marker_path = posixpath.join(output_dir, _SUCCESS_MARKER)
    if files.exists(spark, marker_path):
        _log.info("Stage %s is up to date in %s", name, output_dir)
    else:
        _log.info("Running stage %s in %s", name, output_dir)
        build(output_dir)
        files.write_bytes_atomic(spark, marker_path, repr(depends_on).encode())
    return output_dir
