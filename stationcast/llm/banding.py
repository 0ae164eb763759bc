"""Cost-based selection of the LSH band count and band size for finding similar pairs in a large candidate group.

Each band is a random sample of the registers of one long sketch. Two sketches that agree on a fraction ``a`` of
their registers collide in a band of ``k`` registers with probability ``a ** k``, independently of other bands.
Longer bands therefore produce fewer false positives, but more of them are needed to avoid false negatives.
"""

from bisect import bisect_left
from collections.abc import Callable
from functools import cache
from itertools import product
from math import comb, log
from typing import NamedTuple

import numpy as np

from stationcast.llm.setsketch import estimate_jaccard

NUM_REGISTERS = 1024

# Maximum false negative rate for a pair exactly at the threshold; more similar pairs are missed far less often.
MAX_MISS_PROBABILITY = 5e-8

# Approximate costs in microseconds. Per document: shuffling it to a tile, and sorting it into a band's bucket there.
# Per pair: screening it, verifying it individually, and verifying it in bulk with all pairs of a tile.
_SHUFFLE = 50.0
_SORT = 0.06
_SCREEN = 1.5
_VERIFY = 20.0
_VERIFY_IN_BULK = 0.8

_OUTER_REGISTERS = range(2, 25, 2)
_INNER_REGISTERS = range(8, 33)
_BANDS = range(1, 2**16)


class Banding(NamedTuple):
    """Two-level LSH parameters.

    Outer bands partition a candidate group into cells across the cluster, and inner bands generate candidate
    pairs within each cell.
    """

    outer_registers: int
    outer_bands: int
    inner_registers: int
    inner_bands: int

    def miss_chance(self, threshold: float) -> float:
        """Return the probability that a pair with similarity ``threshold`` never becomes a candidate."""
        agreement = np.arange(NUM_REGISTERS + 1) / NUM_REGISTERS
        inner_recall = 1 - (1 - agreement**self.inner_registers) ** self.inner_bands
        return (
            _agreement_probabilities(threshold)
            @ (1 - agreement**self.outer_registers * inner_recall) ** self.outer_bands
        )


@cache
def _agreement_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial PMF of the number of registers on which a pair's sketches agree."""
    num_matches = np.arange(NUM_REGISTERS + 1)
    log_binomials = [log(comb(NUM_REGISTERS, k)) for k in range(NUM_REGISTERS + 1)]
    log_p_match, log_p_mismatch = np.log(
        np.maximum([similarity, 1 - similarity], 1e-300)
    )
    return np.exp(
        log_binomials
        + num_matches * log_p_match
        + (NUM_REGISTERS - num_matches) * log_p_mismatch
    )


def _find_minimal_banding(
    make_banding: Callable[[int], Banding], threshold: float
) -> list[Banding]:
    index = bisect_left(
        _BANDS,
        True,
        key=lambda bands: make_banding(bands).miss_chance(threshold)
        <= MAX_MISS_PROBABILITY,
    )
    return [make_banding(bands) for bands in _BANDS[index : index + 1]]


@cache
def safe_bandings(threshold: float) -> list[Banding]:
    """For each band size, return the banding with the fewest bands that satisfies :data:`MAX_MISS_PROBABILITY`."""
    bandings = []
    for inner in _INNER_REGISTERS:
        bandings += _find_minimal_banding(
            lambda bands, inner=inner: Banding(0, 1, inner, bands), threshold
        )
    for outer, inner in product(_OUTER_REGISTERS, _INNER_REGISTERS[::2]):
        if threshold**inner * _BANDS[-1] >= 1:
            # A similar pair lands together in many cells, so about one expected collision per cell is enough.
            template = Banding(outer, 0, inner, round(threshold**-inner))
            bandings += _find_minimal_banding(
                lambda bands, template=template: template._replace(outer_bands=bands),
                threshold,
            )
    return bandings


def choose_banding(
    agreements: np.ndarray,
    num_nodes: int,
    num_blocks: float,
    threshold: float,
    max_evidence: float,
) -> Banding | None:
    """Return the cheapest safe banding, or None if an all-pairs comparison is cheaper.

    The group has ``num_nodes`` nodes spanning ``num_blocks`` blocks. ``agreements`` holds the fraction of matching
    registers for a sample of its pairs. It affects only the cost estimate, never the miss probability.
    """
    mismatches_per_side = (1 - agreements) * NUM_REGISTERS / 2
    _, evidence = estimate_jaccard(
        mismatches_per_side,
        mismatches_per_side,
        np.full(len(agreements), 0.5),
        NUM_REGISTERS,
        threshold,
    )
    cost_per_candidate = _SCREEN + _VERIFY * (evidence <= max_evidence)

    def cost_per_node(banding: Banding) -> float:
        p_same_cell = agreements**banding.outer_registers
        replication = np.ceil(max(num_blocks * p_same_cell.mean(), 1))
        candidate_cost = (
            num_nodes
            / 2
            * np.mean(
                p_same_cell * agreements**banding.inner_registers * cost_per_candidate
            )
        )
        return banding.outer_bands * (
            replication * _SHUFFLE
            + banding.inner_bands * (replication * _SORT + candidate_cost)
        )

    cheapest = min(safe_bandings(threshold), key=cost_per_node, default=None)
    return (
        cheapest
        if cheapest and cost_per_node(cheapest) < num_nodes / 2 * _VERIFY_IN_BULK
        else None
    )
