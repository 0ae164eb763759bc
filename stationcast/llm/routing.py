"""Route identical byte windows of a corpus to the same small shard without shuffling any text.

A window's signature is its minimizer: the minimum hash of its shorter substrings. Identical windows have the
same signature and adjacent windows usually do too, so one record represents a run of windows. Signatures found
in only one document cannot be cross-document duplicates and are dropped. The rest are sharded by the position of
their first occurrence, which keeps a copied passage in a few long runs. Hot signatures, detected by sampling,
would skew a single task, so their runs are only flagged.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.llm import window_runs
from stationcast.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    split_batches,
    sliding_uint64_view,
    to_byte_buffer,
    lengths_to_offsets,
    runs,
    mix64,
)
from stationcast.llm.bundles import Leg, unbundle_runs
from stationcast.llm.window_runs import (
    DOCUMENT_KEY_COLUMNS,
    ROUTED_SCHEMA,
    SPAN_SCHEMA,
    Runs,
    take,
)
from stationcast.runtime.scratch import materialize

# Sentinel shard id for runs with a hot (very frequent) signature.
HOT_SHARD = 0

_SIGNATURE_RUN_SCHEMA = SPAN_SCHEMA.append(pa.field("check", pa.int32()))

_BATCH_BYTES = 4 * 2**20
_CACHED_WINDOWS = 2**15


@dataclass(frozen=True)
class SubstringSettings:
    """Substring deduplication settings. Only ``min_bytes``, the window length, affects results; the rest is tuning.

    A signature is hot if it has at least ``crowded_runs`` runs in a ``sample_fraction`` sample and is among the
    ``max_crowded`` most frequent there. A shard covers ``block_bytes`` of a first occurrence and is split if
    it exceeds ``shard_bytes``. A task processes about ``bucket_bytes`` of text at a time, and writes
    it to at most ``fan_out`` buckets per shuffle.
    """

    min_bytes: int = 50
    sample_fraction: float = 1 / 256
    crowded_runs: int = 8
    max_crowded: int = 2**21
    block_bytes: int = 256
    shard_bytes: int = 2048
    bucket_bytes: int = 3 * 2**20
    fan_out: int = 2**15

    def __post_init__(self) -> None:
        if self.min_bytes < 8 or self.fan_out < 2:
            raise ValueError("min_bytes must be at least 8, and fan_out at least 2")

    def buckets_for(self, rows: DataFrame, row_bytes: Column) -> int:
        """Return a bucket count at which each bucket fits in a task, and at least the number of shuffle partitions."""
        total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
        return max(
            total_bytes // self.bucket_bytes,
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )


def _compute_signatures(chunks: np.ndarray, min_bytes: int) -> np.ndarray:
    """For each window starting in ``chunks``, return the minimum hash of its substrings of about 2/3 its length."""
    length = max(min_bytes * 2 // 3 // 8, 1) * 8
    count = len(chunks) - length + 1
    hashes = np.zeros(count, np.uint64)
    aligned = chunks.copy()
    for offset in range(0, length, 8):
        hashes = (
            hashes ^ (hashes >> 29) ^ aligned[offset : offset + count]
        ) * GOLDEN_GAMMA
    width, target_width = 1, min_bytes - length + 1
    while step := min(width, target_width - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _build_signature_runs(batch: pa.RecordBatch, min_bytes: int) -> Runs:
    data, offsets = to_byte_buffer(batch["text"])
    chunks = sliding_uint64_view(data)
    stops = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[stops] = True
    signatures = np.zeros(len(data), np.uint64)
    for start in range(0, len(data) - min_bytes + 1, _CACHED_WINDOWS):
        block_signatures = _compute_signatures(
            chunks[start : start + _CACHED_WINDOWS + min_bytes - 1], min_bytes
        )
        signatures[start : start + len(block_signatures)] = block_signatures
    is_boundary[1:-1] |= signatures[1:] != signatures[:-1]
    boundaries = np.flatnonzero(is_boundary)
    row_index = np.repeat(
        np.arange(len(batch)), np.diff(np.searchsorted(boundaries, offsets))
    )
    table = {
        name: batch[name].to_numpy()[row_index] for name in DOCUMENT_KEY_COLUMNS
    } | {
        "start": (boundaries[:-1] - offsets[row_index]).astype(np.int32),
        "count": np.diff(boundaries).astype(np.int32),
        "signature": mix64(signatures[boundaries[:-1]]).view(np.int64),
    }
    return take(table, np.flatnonzero(boundaries[:-1] < stops[row_index]))


def _extract_signatures(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        yield pa.record_batch(
            {"signature": _build_signature_runs(batch, min_bytes)["signature"]}
        )


def _find_hot_signatures(texts: DataFrame, settings: SubstringSettings) -> np.ndarray:
    sample = texts.sample(settings.sample_fraction, seed=0)
    signatures = sample.mapInArrow(
        partial(_extract_signatures, min_bytes=settings.min_bytes), "signature long"
    )
    frequent = (
        signatures.groupBy("signature")
        .count()
        .where(F.col("count") >= settings.crowded_runs)
    )
    return np.sort(
        frequent.orderBy(F.desc("count"))
        .limit(settings.max_crowded)
        .toArrow()["signature"]
        .to_numpy()
    )


def _bucket_by_signature(
    batches: Iterable[pa.RecordBatch],
    min_bytes: int,
    crowded: Broadcast,
    buckets: int,
    leg: Leg,
) -> Iterator[pa.RecordBatch]:
    """Bucket and bundle runs by signature. Runs with a hot signature go to negative buckets, keyed by document."""
    hot_signatures = np.append(crowded.value, np.iinfo(np.int64).max)
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        table = _build_signature_runs(batch, min_bytes)
        signature = table.pop("signature")
        is_hot = hot_signatures[np.searchsorted(hot_signatures, signature)] == signature
        bucket = (signature >> 32) % buckets
        bucket[is_hot] = -1 - _document_bucket(take(table, is_hot), buckets)
        yield leg.bundle(
            table | {"check": signature.astype(np.int32)},
            bucket,
            TaskContext.get().partitionId(),
        )


def _document_bucket(table: Runs, buckets: int) -> np.ndarray:
    return mix64(table["doc_id"] ^ table["variant"]).view(np.int64) % buckets


def _assign_shards(rows: pa.Table, block_bytes: int) -> Runs:
    """Return the runs whose signature occurs in more than one document, each with its shard id."""
    table = unbundle_runs(rows)
    signature_bits = table.pop("check")
    if rows["bucket"][0].as_py() < 0:
        return table | {"shard": np.full(len(signature_bits), HOT_SHARD)}
    order = window_runs.stable_argsort(signature_bits)
    starts, lengths = runs(signature_bits[order])
    doc_id = table["doc_id"][order]
    first_id = np.minimum.reduceat(doc_id, starts)
    first_starts = np.where(
        doc_id == np.repeat(first_id, lengths),
        table["start"][order],
        np.iinfo(np.int32).max,
    )
    block = np.minimum.reduceat(first_starts, starts) // block_bytes
    shard = mix64(mix64(first_id) + block.astype(np.uint64)).view(np.int64) | 1
    is_shared = np.repeat(np.maximum.reduceat(doc_id, starts) > first_id, lengths)
    return take(table, order[is_shared]) | {
        "shard": np.repeat(shard, lengths)[is_shared]
    }


def _collect_document_runs(rows: pa.Table) -> pa.Table:
    """Return one row per document with its runs sorted and adjacent runs merged."""
    table = unbundle_runs(rows)
    table = take(
        table, np.lexsort([table["start"], *map(table.get, DOCUMENT_KEY_COLUMNS)])
    )
    table = window_runs.merge_adjacent_runs(
        table, *(name for name in table if name not in ("start", "count"))
    )
    starts, lengths = runs(*map(table.get, DOCUMENT_KEY_COLUMNS))
    document_keys = {name: table.pop(name)[starts] for name in DOCUMENT_KEY_COLUMNS}
    run_structs = pa.StructArray.from_arrays(list(table.values()), list(table))
    return pa.table(
        document_keys
        | {"runs": to_list_array(run_structs, lengths_to_offsets(lengths))}
    )


def find_runs_by_document(
    rows: DataFrame,
    find_runs: Callable[[pa.Table], Runs],
    schema: pa.Schema,
    buckets: int,
    fan_out: int,
) -> DataFrame:
    """Apply ``find_runs`` to each ``bucket`` of ``rows``, and materialize the resulting ``runs`` per document."""
    leg = Leg.first(schema, buckets, fan_out)

    def find_and_bundle(bucket: pa.Table) -> pa.Table:
        bucket_runs = find_runs(bucket)
        return pa.table(
            leg.bundle(
                bucket_runs,
                _document_bucket(bucket_runs, buckets),
                bucket["bucket"][0].as_py(),
            )
        )

    runs_type = pa.list_(
        pa.struct(field for field in schema if field.name not in DOCUMENT_KEY_COLUMNS)
    )
    output_schema = pa.schema(
        [*map(schema.field, DOCUMENT_KEY_COLUMNS), ("runs", runs_type)]
    )
    bundles = leg.forward(
        rows.groupBy("bucket").applyInArrow(find_and_bundle, leg.schema)
    )
    return materialize(
        bundles.groupBy("bucket").applyInArrow(
            _collect_document_runs, from_arrow_schema(output_schema)
        ),
        "runs",
    )


def route_to_shards(texts: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Return the candidate ``runs`` and their shards for each document that may share a window with another."""
    hot_signatures = texts.sparkSession.sparkContext.broadcast(
        _find_hot_signatures(texts, settings)
    )
    buckets = settings.buckets_for(texts, F.length("text"))
    leg = Leg.first(_SIGNATURE_RUN_SCHEMA, buckets, settings.fan_out)
    assign_shards = partial(_assign_shards, block_bytes=settings.block_bytes)
    bucket_runs = partial(
        _bucket_by_signature,
        min_bytes=settings.min_bytes,
        crowded=hot_signatures,
        buckets=buckets,
        leg=leg,
    )
    bucketed = leg.forward(texts.mapInArrow(bucket_runs, leg.schema))
    try:
        return find_runs_by_document(
            bucketed, assign_shards, ROUTED_SCHEMA, buckets, settings.fan_out
        )
    finally:
        hot_signatures.destroy()
