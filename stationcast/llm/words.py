"""Vectorized tokenization of text batches into dictionary-encoded words, with one integer code per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stationcast.llm.arrays import to_binary_array, lengths_to_offsets


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, flattened into one sequence.

    Attributes:
        codes: Each word's index in ``distinct``.
        ends: Each word's exclusive end offset in the byte buffer.
        offsets: The index of each text's first word, followed by the total word count.
    """

    distinct: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "Words":
        """Split the output of :func:`stationcast.llm.arrays.to_byte_buffer` on ASCII whitespace."""
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        is_mid_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
        encoded = to_binary_array(
            data[is_word_byte], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            ends,
            np.searchsorted(starts, offsets),
        )
