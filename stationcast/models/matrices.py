"""Process a numeric DataFrame as NumPy matrices, for model fits that reduce it to a few aggregates per pass."""

import math
import pickle
import struct
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.runtime.scratch import checkpoint
from stationcast.runtime.session import batching_large_rows
from stationcast.runtime.shipping import ship_package

# Maximum number of partial aggregates merged per tree node. The fan-in is lowered if they would exceed the byte limit.
FAN_IN = 64
GATHERED_BYTES = 48 * 2**20

# The driver holds several copies of what it collects, so above this size it receives only the final aggregate.
MAX_COLLECT_BYTES = 4 * 2**20

PARTIALS_SCHEMA = "part bigint, summary binary"

# Header of a cached block: column count and dtype. Its size keeps the data that follows aligned.
_BLOCK_HEADER = struct.Struct("<i4p")

Summary = TypeVar("Summary")


def lists_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix, with nulls as NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of :func:`lists_to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _serialize_block(block: np.ndarray) -> bytes:
    return (
        _BLOCK_HEADER.pack(block.shape[1], block.dtype.str.encode()) + block.tobytes()
    )


def _deserialize_blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """Yield a zero-copy view of each :func:`_serialize_block` value. Iterating over the column would copy them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    for start, end in pairwise(
        np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset).tolist()
    ):
        num_cols, dtype = _BLOCK_HEADER.unpack_from(data, start)
        yield np.frombuffer(
            data[start + _BLOCK_HEADER.size : end], dtype.decode()
        ).reshape(-1, num_cols)


def total(summaries: Iterable[Summary | None]) -> Summary | None:
    """Sum the summaries, merging dicts by key. None represents empty input."""

    def add(left: Summary | None, right: Summary | None) -> Summary | None:
        if left is None or right is None:
            return right if left is None else left
        if isinstance(left, dict):
            return {key: add(left.get(key), right.get(key)) for key in left | right}
        return left + right

    return reduce(add, summaries, None)


def to_partial_row(part: int, summary: Summary | None) -> pa.Table:
    """Serialize a summary as a single-row Arrow table matching ``PARTIALS_SCHEMA``."""
    return pa.table({"part": [part], "summary": [pickle.dumps(summary)]})


def tree_reduce_partials(
    partials_df: DataFrame, count: int, summary_bytes: int = 1
) -> Summary | None:
    """Tree-reduce ``PARTIALS_SCHEMA`` rows on the executors in a deterministic order. ``part`` must be below ``count``."""
    fan_in = min(max(GATHERED_BYTES // summary_bytes, 2), FAN_IN)

    def sum_partials(group: pa.Table) -> Summary | None:
        return total(
            pickle.loads(summary.as_buffer())
            for summary in group.sort_by("part")["summary"]
        )

    def reduce_group(group: pa.Table) -> pa.Table:
        return to_partial_row(group["part"][0].as_py() // fan_in, sum_partials(group))

    while count > min(max(MAX_COLLECT_BYTES // summary_bytes, 1), fan_in):
        partials_df = partials_df.groupBy(F.expr(f"part DIV {fan_in}")).applyInArrow(
            reduce_group, PARTIALS_SCHEMA
        )
        count = math.ceil(count / fan_in)
    return sum_partials(partials_df.toArrow())


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (centred cross products), mergeable without catastrophic cancellation."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments | None":
        if not len(matrix):
            return None
        # Subtract the first row so that a constant column's scatter is exactly zero.
        origin = matrix[0].astype(np.float64)
        centred = matrix - origin
        shift = centred.mean(axis=0)
        centred -= shift
        return cls(len(matrix), origin + shift, centred.T @ centred)

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def std(self) -> np.ndarray:
        return np.sqrt(np.diag(self.scatter) / self.count)


@dataclass(frozen=True)
class Matrices:
    """A DataFrame with a single array column, read in batches as NumPy matrices.

    Attributes:
        decode: Converts one Arrow column of ``table`` to matrices.
        partitions: Upper bound on the number of partitions in ``table``.
    """

    table: DataFrame
    decode: Callable[[pa.Array], Iterable[np.ndarray]]
    partitions: int

    @classmethod
    def of(
        cls, df: DataFrame, values: str, partitions: int | None = None
    ) -> "Matrices":
        """Build matrices from ``values``, a SQL expression for an array of doubles or floats.

        Pass ``partitions`` if known, because getting the count from Spark triggers the shuffles upstream of ``df``.
        """
        ship_package(df.sparkSession)
        array_df = df.selectExpr(f"{values} AS numbers")
        return cls(
            array_df,
            lambda column: [lists_to_matrix(column)],
            partitions or array_df.rdd.getNumPartitions(),
        )

    @contextmanager
    def cached(self, block_rows: int = 2048) -> Iterator["Matrices"]:
        """Persist the matrices as raw bytes on the executors so that later passes need no conversion.

        Small blocks fit in the CPU cache. If an executor is lost, its blocks are reloaded
        from the checkpoint.
        """
        read_matrices = self._reader()

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for matrix in read_matrices(batches):
                blocks = np.array_split(matrix, math.ceil(len(matrix) / block_rows))
                yield pa.record_batch({"block": list(map(_serialize_block, blocks))})

        blocks_df = checkpoint(self.table.mapInArrow(serialize_batches, "block binary"))
        with batching_large_rows(blocks_df.sparkSession):
            try:
                yield Matrices(
                    blocks_df.persist(), _deserialize_blocks, self.partitions
                )
            finally:
                blocks_df.unpersist()

    def sum(
        self, summarise: Callable[[np.ndarray], Summary], summary_bytes: int = 1
    ) -> Summary | None:
        """Apply ``summarise`` to each matrix and sum the results. Pass ``summary_bytes`` for large summaries."""
        return self.sum_partitions(
            lambda matrices: total(map(summarise, matrices)), summary_bytes
        )

    def sum_partitions(
        self,
        summarise: Callable[[Iterator[np.ndarray]], Summary],
        summary_bytes: int = 1,
    ) -> Summary | None:
        """Apply ``summarise`` to each partition and sum the results with :func:`total`."""
        read_matrices = self._reader()

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from to_partial_row(
                TaskContext.get().partitionId(), summarise(read_matrices(batches))
            ).to_batches()

        return tree_reduce_partials(
            self.table.mapInArrow(summarise_partition, PARTIALS_SCHEMA),
            self.partitions,
            summary_bytes,
        )

    def _reader(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]:
        decode = self.decode
        return lambda batches: (
            matrix
            for batch in batches
            if len(batch)
            for matrix in decode(batch.column(0))
        )
