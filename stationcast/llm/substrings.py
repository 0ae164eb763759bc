"""Exact substring deduplication across documents, using sharded suffix arrays.

A suffix array over the whole corpus does not fit on one machine, so :mod:`routing` first assigns a shard to
every candidate duplicate window. A suffix array is built over each shard's excerpts. Identical windows are
adjacent in it, and every occurrence outside the earliest document is removed. Hashes are used only for
routing; duplicates are confirmed by comparing bytes.

A passage shared by many documents would skew a single shard. Its windows are resharded individually
instead, and each batch forwards only the earliest document's occurrences of each window.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.llm import arrays
from stationcast.llm.arrays import (
    to_binary_array,
    split_batches,
    to_byte_buffer,
    lengths_to_offsets,
    runs,
    spread,
)
from stationcast.llm.corpus import text_or_empty
from stationcast.llm.routing import (
    HOT_SHARD,
    SubstringSettings,
    route_to_shards,
    find_runs_by_document,
)
from stationcast.llm.suffix_array import build_suffix_arrays
from stationcast.llm.window_runs import (
    DOCUMENT_KEY_COLUMNS,
    ROUTED_SCHEMA,
    SPAN_SCHEMA,
    Runs,
    split_runs,
    merge_adjacent_runs,
    single_windows,
    take,
    explode_runs,
)
from stationcast.runtime.session import eager_shuffle_cleanup
from stationcast.runtime.shipping import ship_package

_EXCERPT_SCHEMA = ROUTED_SCHEMA.append(pa.field("text", pa.binary()))
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Resharding copies the bytes of every overlapping window, so limit how many are processed at once.
_MAX_RESHARD_WINDOWS = 2**19
_BATCH_BYTES = 4 * 2**20
_COMPARED_WINDOWS = 2**15


def _sliding_windows(data: np.ndarray, min_bytes: int) -> np.ndarray:
    return np.ndarray(
        max(len(data) - min_bytes + 1, 0), f"S{min_bytes}", data, strides=(1,)
    )


def _has_earlier_duplicate(doc_ids: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Flag each window whose run of identical adjacent ``windows`` contains a smaller document ID."""
    starts, lengths = runs(windows)
    return doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), lengths)


def _reshard_windows(
    window_runs: Runs, data: np.ndarray, min_bytes: int
) -> tuple[Runs, Runs]:
    """Reshard each window by its own hash. Return the earliest occurrences and the later duplicates."""
    windows = single_windows(window_runs)
    chunks = arrays.sliding_uint64_view(data)
    hashes = np.zeros(len(windows["at"]), np.uint64)
    for offset in (*range(0, min_bytes - 8, 8), min_bytes - 8):
        hashes = arrays.mix64(hashes ^ chunks[windows["at"] + offset])
    windows["shard"], order, is_duplicate = (
        hashes.view(np.int64),
        np.argsort(hashes),
        np.empty(len(hashes), bool),
    )
    is_duplicate[order] = _has_earlier_duplicate(
        windows["doc_id"][order],
        _sliding_windows(data, min_bytes)[windows["at"][order]],
    )
    return take(windows, ~is_duplicate), merge_adjacent_runs(
        take(windows, is_duplicate), *DOCUMENT_KEY_COLUMNS
    )


def _gather_excerpt_bytes(
    window_runs: Runs, data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes covered by the runs, and the offset of each run."""
    lengths = window_runs["count"] + min_bytes - 1
    return data[spread(window_runs["at"], lengths)], lengths_to_offsets(lengths)


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each routed run with its bytes. Runs confirmed as duplicates within the batch get null text."""

    def to_excerpt_batch(chunk: Runs, data: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            chunk
            | {"text": to_binary_array(*_gather_excerpt_bytes(chunk, data, min_bytes))},
            schema=_EXCERPT_SCHEMA,
        )

    for batch in split_batches(batches, "text", 8 * _BATCH_BYTES):
        data, offsets = to_byte_buffer(batch["text"])
        window_runs = explode_runs(batch, offsets)
        window_runs |= {
            name: batch[name].to_numpy()[window_runs["row"]]
            for name in DOCUMENT_KEY_COLUMNS
        }
        for chunk in split_runs(
            take(window_runs, window_runs["shard"] != HOT_SHARD), _MAX_RESHARD_WINDOWS
        ):
            yield to_excerpt_batch(chunk, data)
        for chunk in split_runs(
            take(window_runs, window_runs["shard"] == HOT_SHARD), _MAX_RESHARD_WINDOWS
        ):
            earliest, duplicates = _reshard_windows(chunk, data, min_bytes)
            yield to_excerpt_batch(earliest, data)
            overrides = {
                "shard": duplicates["doc_id"],
                "text": pa.nulls(len(duplicates["at"]), pa.binary()),
            }
            yield pa.record_batch(duplicates | overrides, schema=_EXCERPT_SCHEMA)


def _search_shards(window_runs: Runs, data: np.ndarray, min_bytes: int) -> Runs:
    """Use each shard's suffix array to find the windows that also occur in an earlier document.

    Shards that contain only one document cannot have such duplicates and are skipped.
    """
    window_runs = take(window_runs, np.argsort(window_runs["shard"], kind="stable"))
    starts, lengths = runs(window_runs["shard"])
    has_multiple_docs = np.minimum.reduceat(
        window_runs["doc_id"], starts
    ) < np.maximum.reduceat(window_runs["doc_id"], starts)
    window_runs = take(window_runs, np.repeat(has_multiple_docs, lengths))
    text, offsets = _gather_excerpt_bytes(window_runs, data, min_bytes)
    suffixes = build_suffix_arrays(
        text, offsets[lengths_to_offsets(runs(window_runs["shard"])[1])]
    )

    excerpt_ids = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    suffixes = suffixes[
        suffixes
        < (offsets[:-1] + window_runs["count"]).astype(np.int32)[excerpt_ids[suffixes]]
    ]
    windows = _sliding_windows(text, min_bytes)
    is_group_start = np.ones(len(suffixes), bool)
    for start in range(1, len(suffixes), _COMPARED_WINDOWS):
        sorted_windows = windows[suffixes[start - 1 : start + _COMPARED_WINDOWS]]
        is_group_start[start : start + _COMPARED_WINDOWS] = (
            sorted_windows[1:] != sorted_windows[:-1]
        )
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffixes] = _has_earlier_duplicate(
        window_runs["doc_id"][excerpt_ids[suffixes]],
        np.cumsum(is_group_start, dtype=np.int32),
    )

    starts, counts = runs(is_duplicate)
    starts, counts = starts[is_duplicate[starts]], counts[is_duplicate[starts]]
    matches = take(window_runs, excerpt_ids[starts])
    return matches | {
        "start": matches["start"] + starts - offsets[excerpt_ids[starts]],
        "count": counts,
    }


def _search_in_slices(
    window_runs: Runs, data: np.ndarray, min_bytes: int
) -> Iterator[Runs]:
    """Find duplicates in shards too large to reshard at once. These have few distinct windows, heavily repeated.

    The first pass over the slices computes the minimum document ID per distinct window; the second looks it up.
    """

    def gather_window_bytes(windows: Runs) -> pa.Array:
        buffer = pa.py_buffer(_sliding_windows(data, min_bytes)[windows["at"]])
        return pa.Array.from_buffers(
            pa.binary(min_bytes), len(windows["at"]), [None, buffer]
        )

    earliest = pa.table(
        {
            "window": pa.array([], pa.binary(min_bytes)),
            "doc_id": pa.array([], pa.int64()),
        }
    )
    for windows in map(single_windows, split_runs(window_runs, _MAX_RESHARD_WINDOWS)):
        combined = pa.concat_tables(
            [
                earliest,
                pa.table(
                    [gather_window_bytes(windows), windows["doc_id"]],
                    schema=earliest.schema,
                ),
            ]
        )
        aggregated = combined.group_by("window", use_threads=False).aggregate(
            [("doc_id", "min")]
        )
        earliest = aggregated.rename_columns({"doc_id_min": "doc_id"}).select(
            earliest.column_names
        )
    for windows in map(single_windows, split_runs(window_runs, _MAX_RESHARD_WINDOWS)):
        min_doc_ids = (
            earliest["doc_id"]
            .take(pc.index_in(gather_window_bytes(windows), earliest["window"]))
            .to_numpy()
        )
        yield merge_adjacent_runs(
            take(windows, windows["doc_id"] > min_doc_ids), *DOCUMENT_KEY_COLUMNS
        )


def _find_repeats(rows: pa.Table, settings: SubstringSettings) -> Runs:
    data, offsets = to_byte_buffer(rows["text"].combine_chunks())
    window_runs = {name: rows[name].to_numpy() for name in ROUTED_SCHEMA.names} | {
        "at": offsets[:-1]
    }
    lengths = np.diff(offsets)
    shard_index = np.unique_inverse(window_runs["shard"]).inverse_indices
    shard_size = np.where(
        lengths > 0, np.bincount(shard_index, lengths)[shard_index], 0
    )
    is_small = (shard_size > 0) & (shard_size <= settings.shard_bytes)
    is_huge = shard_size > max(_MAX_RESHARD_WINDOWS, settings.shard_bytes)

    results = [
        take(window_runs, shard_size == 0),
        _search_shards(take(window_runs, is_small), data, settings.min_bytes),
    ]
    results += _search_in_slices(take(window_runs, is_huge), data, settings.min_bytes)
    large_rows = np.flatnonzero((shard_size > settings.shard_bytes) & ~is_huge)
    n_chunks = window_runs["count"][large_rows].sum() // _MAX_RESHARD_WINDOWS + 1
    for chunk_id in range(n_chunks):
        earliest, duplicates = _reshard_windows(
            take(
                window_runs, large_rows[shard_index[large_rows] % n_chunks == chunk_id]
            ),
            data,
            settings.min_bytes,
        )
        results += [duplicates, _search_shards(earliest, data, settings.min_bytes)]
    return {
        name: np.concatenate(
            [result[name] for result in results], dtype=window_runs[name].dtype
        )
        for name in SPAN_SCHEMA.names
    }


def _remove_repeats_partition(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        data, offsets = to_byte_buffer(batch["text"])
        window_runs = explode_runs(batch, offsets)
        max_ends = np.maximum.accumulate(
            window_runs["at"] + window_runs["count"] + min_bytes - 1
        )
        first_runs, lengths = runs(
            window_runs["row"], np.cumsum(window_runs["at"] > np.roll(max_ends, 1))
        )
        row_ids = window_runs["row"][first_runs]
        starts = window_runs["at"][first_runs]
        ends = max_ends[first_runs + lengths - 1]
        span_offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_ids], ends - offsets[row_ids]], ["start", "end"]
        )
        kept_bytes = to_binary_array(
            np.delete(data, spread(starts, ends - starts)),
            offsets - lengths_to_offsets(ends - starts)[span_offsets],
        )
        columns = {
            "n_bytes": np.diff(offsets),
            "removed": arrays.to_list_array(spans, span_offsets),
            "kept": kept_bytes,
        }
        yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)


def _assign_variants(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a ``variant`` column. Return all rows, and the distinct rows with a non-null ID.

    Every run carries its variant, so when IDs are unique it is set to 0, which compresses to almost nothing.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    has_unique_ids = (
        rows.dropna().groupBy("doc_id").count().where("count > 1").isEmpty()
    )
    texts = rows.withColumn("variant", F.lit(0) if has_unique_ids else F.hash("text"))
    return texts, texts.dropna() if has_unique_ids else texts.dropna().distinct()


def _join_runs(texts: DataFrame, doc_runs: DataFrame, how: str) -> DataFrame:
    """Join runs to their texts with a shuffle hash join built on the narrow side, to avoid sorting the texts."""
    return texts.join(doc_runs.hint("shuffle_hash"), DOCUMENT_KEY_COLUMNS, how)


def remove_repeats(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove from each text every window of bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (end
    exclusive) and the ``kept`` bytes, which may split a multi-byte character. Windows are matched against the
    original input and never span documents. Duplicates within a text, or between rows with the same ID, are
    retained. Texts shorter than a window, including null and empty ones, are kept whole. Rows with a null ID
    are left intact and cause no removals elsewhere. Texts are searched in full regardless of length. Other
    columns are ignored, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    texts, distinct_texts = _assign_variants(docs)
    extract_fn, remove_fn = (
        partial(func, min_bytes=settings.min_bytes)
        for func in (_extract_excerpts, _remove_repeats_partition)
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        routed = route_to_shards(distinct_texts, settings)
        n_buckets = settings.buckets_for(
            routed, 2 * F.expr("aggregate(runs.count, 0L, (sum, more) -> sum + more)")
        )
        excerpts = _join_runs(distinct_texts, routed, "inner").mapInArrow(
            extract_fn, from_arrow_schema(_EXCERPT_SCHEMA)
        )
        bucketed = excerpts.withColumn(
            "bucket", F.pmod(F.xxhash64("shard"), F.lit(n_buckets))
        )
        duplicates = find_runs_by_document(
            bucketed,
            partial(_find_repeats, settings=settings),
            SPAN_SCHEMA,
            n_buckets,
            settings.fan_out,
        )
    return _join_runs(texts, duplicates, "left").mapInArrow(remove_fn, _RESULT_SCHEMA)
