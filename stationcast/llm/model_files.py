"""Save and load a fitted model as a single file of NumPy arrays on any file system that Spark supports.

Writes are atomic and never overwrite an existing file. Loading disables pickle, so it cannot execute code.
"""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from stationcast.runtime import files
from stationcast.runtime.local import check_model_size


def save_arrays(
    spark: SparkSession, path: str, kind: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Save a model's arrays, tagged with its ``kind``. Raise FileExistsError if ``path`` already exists."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    buffer = io.BytesIO()
    np.savez(buffer, kind=kind, **arrays)
    files.write_bytes_atomic(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load a model's arrays. Raise ValueError if its ``kind`` differs or it is too large to send to the executors."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no {kind} at {path}")
    check_model_size(files.size(spark, path), f"the {kind}")
    arrays = dict(
        np.load(io.BytesIO(files.read_bytes(spark, path)), allow_pickle=False)
    )
    if str(arrays.pop("kind", None)) != kind:
        raise ValueError(f"{path} holds no {kind}")
    return arrays
