"""Subword regularisation: sampling a segmentation of a text from a SentencePiece lattice (Kudo, 2018).

Uses forward filtering, backward sampling. The forward pass sums the weights of all paths up to each byte.
The backward pass samples each preceding piece in proportion to those sums, which draws an exact sample
of the whole path. The lattice splits into independent segments wherever no piece can span two adjacent
bytes, so the forward pass runs once per distinct segment in a batch and each occurrence is sampled independently.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from stationcast.llm.arrays import (
    GOLDEN_GAMMA,
    dictionary_encode_segments,
    to_byte_buffer,
    lengths_to_offsets,
    mix64,
    spread,
)

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"

# Probabilities are stored as fixed-point integers so that a sample does not depend on the other texts in its batch.
_PROBABILITY_BITS = 31

# Segments up to this length are vectorised together, with one array operation per byte position. The rare longer
# ones are faster to process individually. Both code paths compute the same sums over the whole segment.
_SIDE_BY_SIDE_BYTES = 256


@dataclass(frozen=True)
class PieceModel:
    """An array-backed vocabulary: a byte trie of the pieces, plus their bytes and log-probabilities indexed by id."""

    children: np.ndarray
    piece_at: np.ndarray
    byte_pieces: np.ndarray
    is_spanned: np.ndarray
    log_probabilities: np.ndarray
    spellings: np.ndarray
    spelling_offsets: np.ndarray

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode ``ids`` into concatenated bytes and per-id offsets. Control ids decode to no bytes."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.log_probabilities):
            raise ValueError("The model has no such piece id")
        lengths = np.diff(self.spelling_offsets)[ids]
        return self.spellings[
            spread(self.spelling_offsets[ids], lengths)
        ], lengths_to_offsets(lengths)


def _log_probabilities(scores: np.ndarray, is_normal: np.ndarray) -> np.ndarray:
    """Convert scores to log-probabilities. Unigram scores are used as is; BPE scores are ranks, so apply Zipf's law."""
    normal_scores = scores[is_normal]
    if np.array_equal(normal_scores, np.round(normal_scores)):
        frequencies = 1 / (1 + np.argsort(np.argsort(-normal_scores, kind="stable")))
        normal_scores = np.log(frequencies / frequencies.sum())
    result = np.full(len(scores), normal_scores.min())
    result[is_normal] = normal_scores
    return result


@lru_cache(maxsize=1)
def load_model(content: bytes) -> PieceModel:
    model = SentencePieceProcessor(model_proto=content)
    ids = range(model.get_piece_size())
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_pieces)):
        raise ValueError(
            "Only a model with byte fallback can encode every text without loss"
        )
    special_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    is_normal = np.array(
        [not any(is_special(piece) for is_special in special_checks) for piece in ids]
    )
    encoded_pieces = [
        model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
        * int(is_normal[piece])
        for piece in ids
    ]

    edges: dict[tuple[int, int], int] = {}
    terminal_nodes = []
    is_spanned = np.zeros((256, 256), bool)
    is_spanned[:, 0x80:0xC0] = True
    for encoded in encoded_pieces:
        node = 0
        for byte in encoded:
            node = edges.setdefault((node, byte), len(edges) + 1)
        terminal_nodes.append(node)
        is_spanned[list(encoded[:-1]), list(encoded[1:])] = True
    children = np.zeros((len(edges) + 1, 256), np.min_scalar_type(len(edges)))
    children[*np.transpose(list(edges))] = list(edges.values())
    piece_at = np.full(len(children), -1, np.int32)
    piece_at[np.array(terminal_nodes)[is_normal]] = np.flatnonzero(is_normal)

    for byte, piece in enumerate(byte_pieces):
        encoded_pieces[piece] = bytes([byte])
    log_probs = _log_probabilities(
        np.array([model.get_score(piece) for piece in ids]), is_normal
    )
    fallback_ids = np.array(byte_pieces, np.int32)
    return PieceModel(
        children,
        piece_at,
        fallback_ids,
        is_spanned,
        log_probs,
        *to_byte_buffer(pa.array(encoded_pieces)),
    )


def _build_lattice_edges(
    model: PieceModel, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last-byte position and id of every piece that matches within a segment, longest pieces first."""
    is_segment_end = np.zeros(len(data), bool)
    is_segment_end[offsets[1:] - 1] = True
    char_index = np.cumsum((data & 0xC0) != 0x80) - 1
    has_piece = np.zeros(char_index[-1] + 1, bool)
    position = np.arange(len(data))
    node = np.zeros(len(data), np.int64)
    end_positions = []
    pieces = []
    while len(position):
        node = model.children.ravel()[256 * node + data[position]].astype(np.int64)
        piece = model.piece_at[node]
        matches = np.flatnonzero(piece >= 0)
        match_ends = position[matches]
        if len(end_positions) < 4:
            has_piece[
                char_index[
                    match_ends[
                        char_index[match_ends]
                        == char_index[match_ends - len(end_positions)]
                    ]
                ]
            ] = True
        end_positions.append(match_ends)
        pieces.append(piece[matches])
        active = np.flatnonzero((node > 0) & ~is_segment_end[position])
        position = position[active] + 1
        node = node[active]
    fallback_positions = np.flatnonzero(~has_piece[char_index])
    return np.concatenate([*end_positions[::-1], fallback_positions]), np.concatenate(
        [*pieces[::-1], model.byte_pieces[data[fallback_positions]]]
    )


def _forward_log_sums(
    edge_counts: np.ndarray, lengths: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Return the log of the total path weight up to each byte of one segment, given the number of edges ending at each."""
    log_sums = np.zeros(len(edge_counts) + 1)
    edges = zip(lengths.data, log_weights.data, strict=True)
    log_sums_view = log_sums.data
    for end, count in enumerate(edge_counts.data, start=1):
        if scores := [
            log_sums_view[end - length] + log_weight
            for length, log_weight in islice(edges, count)
        ]:
            max_score = max(scores)
            log_sums_view[end] = max_score + math.log(
                sum([math.exp(score - max_score) for score in scores])
            )
    return log_sums[1:]


def _forward_filter(
    model: PieceModel, segments: pa.Array, alpha: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return piece ids sorted by end position, each position's offset into them, and their cumulative probabilities."""
    data, offsets = to_byte_buffer(segments)
    end_positions, pieces = _build_lattice_edges(model, data, offsets)
    pieces = pieces[np.argsort(end_positions, kind="stable")]
    edge_counts = np.bincount(end_positions)
    edge_offsets = lengths_to_offsets(edge_counts)
    lengths = np.diff(model.spelling_offsets)
    log_sums = np.zeros(len(data))
    cdf = np.empty(len(pieces), np.uint32)

    def forward_step(positions: np.ndarray, segment_starts: np.ndarray) -> None:
        """Update the log-sums and CDFs at ``positions``. Log-sums at earlier positions must already be computed."""
        position, segment_start = (
            values[edge_counts[positions] > 0] for values in (positions, segment_starts)
        )
        count = edge_counts[position]
        edges = spread(edge_offsets[position], count)
        bounds = lengths_to_offsets(count)
        prev_position = np.repeat(position, count) - lengths[pieces[edges]]
        scores = np.where(
            prev_position >= np.repeat(segment_start, count), log_sums[prev_position], 0
        )
        scores += alpha * model.log_probabilities[pieces[edges]]
        max_score = np.maximum.reduceat(scores, bounds[:-1])
        weights = np.exp(scores - np.repeat(max_score, count))
        total = np.add.reduceat(weights, bounds[:-1])
        log_sums[position] = max_score + np.log(total)
        prefix_sums = lengths_to_offsets(
            (weights * np.repeat(2**_PROBABILITY_BITS / total, count)).astype(np.int64)
        )
        cdf[edges] = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], count)
        cdf[edge_offsets[position + 1] - 1] = 2**_PROBABILITY_BITS

    is_long = np.diff(offsets) > _SIDE_BY_SIDE_BYTES
    starts = offsets[:-1][~is_long]
    ends = offsets[1:][~is_long]
    depth = 0
    while len(starts):
        forward_step(starts + depth, starts)
        depth += 1
        starts, ends = starts[starts + depth < ends], ends[starts + depth < ends]
    for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long], strict=True):
        segment_pieces = pieces[edge_offsets[start] : edge_offsets[end]]
        log_sums[start:end] = _forward_log_sums(
            edge_counts[start:end],
            lengths[segment_pieces],
            alpha * model.log_probabilities[segment_pieces],
        )
        for chunk in np.array_split(np.arange(start, end), (end - start) // 2**16 + 1):
            forward_step(chunk, np.full_like(chunk, start))
    return pieces, edge_offsets, cdf


def _backtrack(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of each piece's last byte, backtracking from the segment's end by the length sampled at each byte."""
    is_piece_end = np.zeros(len(lengths), bool)
    mask_view = is_piece_end.data
    lengths_view = lengths.data
    position = len(lengths) - 1
    while position >= 0:
        mask_view[position] = True
        position -= lengths_view[position]
    return is_piece_end


def sample_pieces(
    model: PieceModel, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a segmentation of each text and return the concatenated piece ids and per-text offsets.

    A segmentation's probability is proportional to the product of its pieces' probabilities, raised to ``alpha``.
    Each random draw depends only on the text's seed and the position within the text.
    """
    data, offsets = to_byte_buffer(texts)
    if not len(data):
        return np.zeros(0, np.int32), offsets
    is_boundary = ~model.is_spanned.ravel()[
        256 * data[:-1].astype(np.uint16) + data[1:]
    ]
    segments, codes, bounds = dictionary_encode_segments(data, offsets, is_boundary)
    pieces, edge_offsets, cdf = _forward_filter(model, segments, alpha)

    lengths = np.diff(model.spelling_offsets)
    sampled_ids = np.full(len(data), -1, np.int32)
    n_segments = np.diff(np.searchsorted(bounds, offsets))
    rng_stream = np.repeat(
        mix64(seeds) - offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA, n_segments
    )
    position, node, remaining = (
        bounds[1:] - 1,
        to_byte_buffer(segments)[1][codes + 1] - 1,
        np.diff(bounds),
    )

    def sample_last_piece(
        rng_stream: np.ndarray, position: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        """Sample the piece that ends at each text position, assuming the path reaches that position."""
        draw = (
            mix64(rng_stream + position.view(np.uint64) * GOLDEN_GAMMA)
            >> (64 - _PROBABILITY_BITS)
        ).astype(np.uint32)
        edge = edge_offsets[node]
        pending = np.flatnonzero(cdf[edge] <= draw)
        while len(pending):
            edge[pending] += 1
            pending = pending[cdf[edge[pending]] <= draw[pending]]
        return pieces[edge]

    for segment in np.flatnonzero(remaining > _SIDE_BY_SIDE_BYTES):
        distance_to_end = np.arange(remaining[segment])[::-1]
        candidates = sample_last_piece(
            rng_stream[segment],
            position[segment] - distance_to_end,
            node[segment] - distance_to_end,
        )
        sampled_ids[position[segment] - distance_to_end] = np.where(
            _backtrack(lengths[candidates]), candidates, -1
        )
    active = np.flatnonzero(remaining <= _SIDE_BY_SIDE_BYTES)
    while len(active):
        rng_stream, position, node, remaining = (
            rng_stream[active],
            position[active],
            node[active],
            remaining[active],
        )
        sampled_ids[position] = piece = sample_last_piece(rng_stream, position, node)
        length = lengths[piece]
        position, node, remaining = position - length, node - length, remaining - length
        active = np.flatnonzero(remaining)
    end_positions = np.flatnonzero(sampled_ids >= 0)
    return sampled_ids[end_positions], np.searchsorted(end_positions, offsets)
