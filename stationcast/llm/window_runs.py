"""In-memory columnar representation of window runs within a task: a dict of equal-length arrays.

A window is a fixed-length byte string, and a run is ``count`` consecutive windows starting at byte ``start`` of a
document. ``variant`` distinguishes texts that share a ``doc_id``, and ``at`` is the run's offset in the
current byte buffer.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stationcast.llm.arrays import lengths_to_offsets, runs, spread

type Runs = dict[str, np.ndarray]

DOCUMENT_KEY_COLUMNS = ["doc_id", "variant"]
SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "count": pa.int32(),
    }
)
ROUTED_SCHEMA = SPAN_SCHEMA.append(pa.field("shard", pa.int64()))


def take(table: Runs, indexer: np.ndarray | slice) -> Runs:
    return {name: values[indexer] for name, values in table.items()}


def split_runs(table: Runs, chunk_size: int) -> Iterator[Runs]:
    """Yield consecutive chunks of at most ``2 * chunk_size`` windows, splitting runs longer than ``chunk_size``."""
    n_segments = -(-table["count"] // chunk_size)
    offsets = (chunk_size * spread(np.zeros_like(n_segments), n_segments)).astype(
        np.int32
    )
    segments = {name: np.repeat(values, n_segments) for name, values in table.items()}
    segments |= {name: segments[name] + offsets for name in ("start", "at")}
    segments["count"] = np.minimum(segments["count"] - offsets, chunk_size)
    for start, length in zip(
        *runs(lengths_to_offsets(segments["count"])[:-1] // chunk_size), strict=True
    ):
        yield take(segments, slice(start, start + length))


def merge_adjacent_runs(table: Runs, *keys: str) -> Runs:
    """Merge each run into the previous one if they are contiguous and have the same values for ``keys``."""
    starts, _ = runs(
        table["start"] - lengths_to_offsets(table["count"])[:-1],
        *(table[key] for key in keys),
    )
    return take(table, starts) | {
        "count": np.add.reduceat(table["count"], starts).astype(np.int32)
    }


def single_windows(table: Runs) -> Runs:
    counts = table["count"]
    windows = {name: np.repeat(values, counts) for name, values in table.items()}
    offsets = spread(np.zeros_like(counts), counts).astype(np.int32)
    return windows | {
        "start": windows["start"] + offsets,
        "at": windows["at"] + offsets,
        "count": np.ones_like(offsets),
    }


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 32-bit keys. Sorting packed (key, index) values is several times faster."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def explode_runs(documents: pa.RecordBatch, offsets: np.ndarray) -> Runs:
    """Explode the ``runs`` column of a document batch, adding each run's ``row`` and sorting by buffer offset."""
    flat_runs = documents["runs"].flatten()
    row_indices = np.repeat(
        np.arange(len(documents)), documents["runs"].value_lengths().fill_null(0)
    )
    table = {
        field.name: flat_runs.field(field.name).to_numpy() for field in flat_runs.type
    }
    buffer_offsets = offsets[row_indices] + table["start"]
    return take(
        table | {"row": row_indices, "at": buffer_offsets}, np.argsort(buffer_offsets)
    )
