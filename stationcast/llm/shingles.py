"""Vectorized word shingling for batches of texts, producing 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.arrays import (
    to_byte_buffer,
    hash_ranges,
    lengths_to_offsets,
    runs,
    mix64,
    spread,
)

_IS_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus per-text offsets into it."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    is_space = _IS_SPACE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1], is_boundary[offsets] = is_space[1:] != is_space[:-1], True
    boundaries = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(~is_space[boundaries[:-1]])
    word_hashes = hash_ranges(
        data, boundaries[word_idx], boundaries[word_idx + 1] - boundaries[word_idx]
    )

    # Zero-pad each text's words so that a text shorter than a shingle yields one shingle without special handling.
    n_words = np.diff(np.searchsorted(boundaries[word_idx], offsets))
    padded_offsets = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded[spread(padded_offsets[:-1], n_words)] = word_hashes
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_words):
        window_hashes = mix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = window_hashes[spread(padded_offsets[:-1], n_shingles)]
    shingle_offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(shingle_offsets):
        shingles[start:end].sort()
    distinct_idx, _ = runs(shingles, np.repeat(np.arange(len(n_shingles)), n_shingles))
    return shingles[distinct_idx], np.searchsorted(distinct_idx, shingle_offsets)
