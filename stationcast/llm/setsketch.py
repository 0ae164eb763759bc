"""SetSketch: a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash (Ertl, 2021).

Each element generates an ascending sequence of exponentially spaced points, assigned to random registers. A
register stores its minimum point, quantized to 16 bits on a logarithmic scale. An element stops generating
points once it can no longer update any register, so sketching costs about one point per element.
"""

import numpy as np

from stationcast.llm.arrays import GOLDEN_GAMMA, mix64

# With this base and rate, 16 bits cover sets of up to 10^18 elements, and distinct minima rarely collide.
BASE = 1.001
RATE = 20.0
REGISTER_TYPE = np.dtype("<u2")


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Return one row of registers per set ``elements[offsets[i]:offsets[i + 1]]``. Empty sets get all zeros."""
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    set_index = np.repeat(np.arange(len(minima)), np.diff(offsets))
    last_point = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        steps = np.arange(n_drawn, max(2 * n_drawn, 1), dtype=np.uint64)[:, None]
        bits = mix64(elements + steps * GOLDEN_GAMMA)
        points = last_point - np.cumsum(
            np.log(((bits >> 24).view(np.int64) + 0.5) / 2.0**40), axis=0
        )
        register = (bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
        np.minimum.at(
            minima.ravel(), (set_index * n_registers + register).ravel(), points.ravel()
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_index])
        elements = elements[active]
        set_index = set_index[active]
        last_point = points[-1, active]
        n_drawn = n_drawn + len(steps)
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(sketch: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(sketch, other)


def estimate_jaccard(
    n_greater: np.ndarray,
    n_less: np.ndarray,
    left_share: np.ndarray,
    n_registers: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood Jaccard similarity and a log-likelihood ratio for pairs of non-empty sets.

    ``n_greater`` and ``n_less`` count the registers in which the left sketch is greater or less than the right one;
    the rest are equal. ``left_share`` is the left set's size divided by the sum of both sizes. The ratio measures
    the evidence that the similarity is below ``threshold``, and is 0 where the estimate reaches it.
    """
    right_share = 1 - left_share
    left_term = left_share**2 * (n_registers - n_greater)
    right_term = right_share**2 * (n_registers - n_less)
    share_product = left_share * right_share
    estimate = (
        left_term
        + right_term
        - np.sqrt(
            (left_term - right_term) ** 2 + 4 * n_greater * n_less * share_product**2
        )
    ) / (2 * n_registers * share_product)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        probabilities = (
            left_share - right_share * similarity,
            right_share - left_share * similarity,
            similarity,
        )
        counts = n_greater, n_less, n_registers - n_greater - n_less
        return sum(
            count * np.log(np.maximum(p, 1e-12))
            for count, p in zip(counts, probabilities, strict=True)
        )

    return estimate, log_likelihood(estimate) - log_likelihood(
        np.maximum(estimate, threshold)
    )


def estimate_pairwise_jaccard(
    sketches: np.ndarray, sizes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`estimate_jaccard` to all pairs in a small collection of sets."""
    n_greater = np.array(
        [(sketch > sketches).sum(axis=1) for sketch in sketches], float
    )
    return estimate_jaccard(
        n_greater,
        n_greater.T,
        sizes[:, None] / (sizes[:, None] + sizes),
        sketches.shape[1],
        threshold,
    )


def estimate_pairs(
    sketches: np.ndarray,
    sizes: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`estimate_jaccard` to the pairs of sets at indexes ``left_idx[i]`` and ``right_idx[i]``."""
    left = sketches[left_idx]
    right = sketches[right_idx]
    n_greater, n_less = (
        np.bitwise_count(np.packbits(mask, axis=1)).sum(1, float)
        for mask in (left > right, left < right)
    )
    return estimate_jaccard(
        n_greater,
        n_less,
        sizes[left_idx] / (sizes[left_idx] + sizes[right_idx]),
        sketches.shape[1],
        threshold,
    )
