"""Pack token ids into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, and nothing is truncated. Each task packs its own
partition in pools of bounded size, so no shuffle is needed. A pool of thousands of documents
needs well under 1% padding.
"""

import base64
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    split_batches,
    dictionary_encode_segments,
    to_byte_buffer,
    lengths_to_offsets,
    spread,
)
from stationcast.llm.corpus import text_or_empty
from stationcast.llm.vocabularies import read_vocabulary
from stationcast.runtime.shipping import ship_package

# Pre-tokenization regex for the byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Equivalent to SPLIT_PATTERN, but consumes whitespace in chunks so megabyte-long runs cannot overflow the regex stack.
_STRIDING_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{256}(?=\s\s))*+\s+(?!\S)"
)

SEQUENCE_SCHEMA = (
    "task int, pool int, row int, n_tokens int, id_bytes int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_numbers array<int>, doc_offsets array<bigint>"
)

# Lookup table of the possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)

# Delimits segments that are encoded in one call. Texts are always split at its space, so no segment contains it.
_SEPARATOR = "< >"

_BATCH_BYTES = 6 * 2**20
_OUTPUT_TOKENS = 2**20


@dataclass(frozen=True)
class PackingSettings:
    """``vocabulary`` names a file of byte-level BPE ranks. The id after the highest rank is the EOS token."""

    length: int = 2048
    pool_tokens: int = 2**24
    vocabulary: str = "byte_bpe_50k.tiktoken"


@lru_cache(maxsize=1)
def load_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    special_tokens = {_SEPARATOR: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "packing",
        pat_str=_STRIDING_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def tokenize(
    texts: pa.Array, encoding: tiktoken.Encoding
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with EOS appended to each text, and the token count of each text.

    A space before a non-whitespace character always starts a token, so each distinct word is encoded only once.
    Texts are split only at these boundaries, so the ids always match the tokenizer's own output.
    """
    data, offsets = to_byte_buffer(texts)
    distinct_segments, codes, segment_offsets = dictionary_encode_segments(
        data, offsets, (data[1:] == 0x20) & _starts_word(data, offsets)
    )
    joined = _SEPARATOR.encode().join([*distinct_segments.to_pylist(), b""]).decode()
    segment_token_ids = encoding.encode_to_numpy(
        joined, allowed_special="all", disallowed_special=()
    )
    ends = np.flatnonzero(segment_token_ids == encoding.max_token_value)
    counts = np.diff(ends, prepend=-1) - 1
    ids = segment_token_ids[spread((ends - counts)[codes], counts[codes])]
    id_offsets = lengths_to_offsets(counts[codes])[
        np.searchsorted(segment_offsets, offsets)
    ]
    return (
        np.insert(ids, id_offsets[1:], encoding.max_token_value),
        np.diff(id_offsets) + 1,
    )


def _starts_word(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte after the first, check that the next byte is in the same text and cannot start whitespace."""
    is_non_space = np.append(~_MAY_BE_SPACE[data], False)
    is_non_space[offsets] = False
    return is_non_space[2:]


class CapacityTree:
    """Segment tree of open sequences, indexed by remaining capacity. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 2 ** capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence_idx: int, remaining: int) -> None:
        self._with_room[remaining].append(sequence_idx)
        self._refresh(remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence for ``size`` and return its index and remaining capacity, or None."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        remaining = node - self._leaves
        sequence_idx = self._with_room[remaining].pop()
        self._refresh(remaining)
        return sequence_idx, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack segments and return the segment indices of each sequence. Equal sizes are placed in input order."""
    tree, sequences = CapacityTree(capacity), []
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        sequence_idx, remaining = tree.take(sizes[index]) or (len(sequences), capacity)
        if sequence_idx == len(sequences):
            sequences.append([])
        sequences[sequence_idx].append(index)
        tree.put(sequence_idx, remaining - sizes[index])
    return sequences


def _pack_pool(
    pool: pa.RecordBatch, seq_len: int, eos_id: int
) -> Iterator[dict[str, np.ndarray | pa.Array]]:
    ids = pool["ids"].flatten().to_numpy()
    doc_lengths = pool["ids"].value_lengths().to_numpy()
    segments_per_doc = -(-doc_lengths // seq_len)
    doc_indices = np.repeat(np.arange(len(pool), dtype=np.int32), segments_per_doc)
    doc_offsets = seq_len * spread(np.zeros_like(segments_per_doc), segments_per_doc)
    segment_starts = lengths_to_offsets(doc_lengths)[doc_indices] + doc_offsets
    segment_sizes = np.minimum(doc_lengths[doc_indices] - doc_offsets, seq_len)
    sequences = best_fit_decreasing(segment_sizes.tolist(), seq_len)

    rows_per_batch = max(_OUTPUT_TOKENS // seq_len, 1)
    for first_row in range(0, len(sequences), rows_per_batch):
        rows = sequences[first_row : first_row + rows_per_batch]
        segments = np.concatenate(rows)
        row_offsets = lengths_to_offsets([len(row) for row in rows])
        sizes = segment_sizes[segments]
        token_offsets = lengths_to_offsets(sizes)
        n_tokens = np.diff(token_offsets[row_offsets])
        is_token = np.arange(seq_len) < n_tokens[:, None]
        input_ids = np.full(is_token.shape, eos_id, ids.dtype)
        position_ids = np.zeros(is_token.shape, ids.dtype)
        input_ids[is_token] = ids[spread(segment_starts[segments], sizes)]
        position_ids[is_token] = spread(np.zeros_like(sizes), sizes)
        cu_seqlens = np.insert(
            token_offsets[1:]
            - np.repeat(token_offsets[row_offsets[:-1]], np.diff(row_offsets)),
            row_offsets[:-1],
            0,
        )
        row_indices = np.arange(len(rows) + 1)
        yield {
            "row": (first_row + row_indices[:-1]).astype(np.int32),
            "n_tokens": n_tokens.astype(np.int32),
            "id_bytes": np.full(len(rows), ids.itemsize, np.int32),
            "input_ids": to_binary_array(input_ids, row_indices * input_ids.strides[0]),
            "position_ids": to_binary_array(
                position_ids, row_indices * input_ids.strides[0]
            ),
            "cu_seqlens": to_list_array(
                cu_seqlens.astype(np.int32), row_offsets + row_indices
            ),
            "doc_ids": to_list_array(
                pool["doc_id"].take(doc_indices[segments]), row_offsets
            ),
            "doc_numbers": to_list_array(doc_indices[segments], row_offsets),
            "doc_offsets": to_list_array(doc_offsets[segments], row_offsets),
        }


def _iter_pools(
    batches: Iterable[pa.RecordBatch],
    encoding: tiktoken.Encoding,
    settings: PackingSettings,
) -> Iterator[pa.RecordBatch]:
    id_dtype = (
        "<u2" if max(encoding.max_token_value, settings.length - 1) < 2**16 else "<u4"
    )
    pending, n_tokens = [], 0
    for batch in split_batches(
        batches, "text", min(_BATCH_BYTES, settings.pool_tokens)
    ):
        ids, counts = tokenize(batch["text"], encoding)
        ids_per_doc = to_list_array(ids.astype(id_dtype), lengths_to_offsets(counts))
        pending.append(pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_per_doc}))
        n_tokens += len(ids)
        if n_tokens >= settings.pool_tokens:
            yield pa.concat_batches(pending)
            pending, n_tokens = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _pack_partition(
    batches: Iterable[pa.RecordBatch], vocabulary: bytes, settings: PackingSettings
) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(vocabulary)
    partition_id = TaskContext.get().partitionId()
    for pool_idx, pool in enumerate(_iter_pools(batches, encoding, settings)):
        for sequence_cols in _pack_pool(
            pool, settings.length, encoding.max_token_value
        ):
            pool_cols = {
                "task": np.full_like(sequence_cols["row"], partition_id),
                "pool": np.full_like(sequence_cols["row"], pool_idx),
            }
            yield pa.record_batch(pool_cols | sequence_cols)


def pack(docs: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Tokenize and pack documents into one row per sequence. Rows sharing a ``task`` and ``pool`` form one matrix.

    ``input_ids`` and ``position_ids`` hold ``length`` little-endian integers of ``id_bytes`` bytes each. Positions
    restart at every segment, and after ``n_tokens`` the sequence is padded with EOS at position 0. ``cu_seqlens``
    holds the cumulative segment lengths from 0 to ``n_tokens``. ``doc_ids`` and ``doc_offsets`` give each segment's
    source document and token offset, and ``doc_numbers`` identifies rows within the pool even if their ids are
    null or duplicated. A null or empty text yields only EOS, and duplicate rows are packed once per occurrence.
    Ids match the tokenizer's output for texts of any length. Other columns are ignored, and empty input gives
    empty output.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    pack_fn = partial(
        _pack_partition,
        vocabulary=read_vocabulary(settings.vocabulary),
        settings=settings,
    )
    return texts.mapInArrow(pack_fn, SEQUENCE_SCHEMA)


def write_packed(
    docs: DataFrame, path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Write the result of :func:`pack` to a new Parquet table and return a DataFrame that reads from it."""
    # Rows of ids never repeat, so skip dictionary encoding. Small row groups limit writer and reader memory.
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(16 * 2**20),
    }
    pack(docs, settings).write.options(**options).mode("errorifexists").parquet(path)
    return docs.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def sequences_to_matrix(
    sequences: pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Convert a batch of packed sequences to a matrix with one row per sequence, for use in a training loop."""
    data, _ = to_byte_buffer(sequences[column])
    return data.view(f"<u{sequences['id_bytes'][0]}").reshape(len(sequences), -1)
