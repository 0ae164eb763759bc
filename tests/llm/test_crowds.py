"""Near-duplicate detection must avoid all-pairs comparison even on similar templated pages with no rare shingles."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stationcast.llm import crowds, near_duplicates
from stationcast.llm.banding import (
    MAX_MISS_PROBABILITY,
    NUM_REGISTERS,
    Banding,
    choose_banding,
    safe_bandings,
)
from stationcast.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from stationcast.llm.setsketch import (
    estimate_pairwise_jaccard,
    estimate_pairs,
    sketch_sets,
)
from stationcast.llm.shingles import shingle_sets
from stationcast.operators.lookup import Lookup
from tests.llm.corpora import documents, count_rows


def make_template_pages(num_pages, num_fields=50):
    """Generate 450-word pages whose fields each take one of three values. Every fifth is an edit of the previous page."""
    rng = np.random.default_rng(num_pages)
    values = rng.integers(3, size=(num_pages, num_fields))
    for page in range(1, num_pages, 5):
        values[page] = (
            values[page - 1] + (rng.permutation(num_fields) < 10 + page % 4)
        ) % 3
    boilerplate = [
        " ".join(f"w{field}x{word}" for word in range(450 // num_fields - 1))
        for field in range(num_fields)
    ]
    return [
        " ".join(
            f"{words} v{value}"
            for words, value in zip(boilerplate, page_values, strict=True)
        )
        for page_values in values
    ]


def exact_component_labels(texts):
    shingle_ids = {}
    tokenized = (text.split() for text in texts)
    sets = [
        [
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in zip(w, w[1:], w[2:], w[3:])
        ]
        for w in tokenized
    ]
    incidence = np.zeros((len(sets), len(shingle_ids)))
    for row, shingles in zip(incidence, sets, strict=True):
        row[shingles] = 1
    intersections = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    labels = np.arange(len(sets))
    for pair in np.argwhere(
        np.triu(
            100 * intersections >= 80 * (np.add.outer(sizes, sizes) - intersections), 1
        )
    ):
        labels[labels == labels[pair].max()] = labels[pair].min()
    return labels.tolist()


def assert_exact_components(spark, texts, block_places):
    actual = find_near_duplicates(
        documents(spark, list(enumerate(texts))),
        SimilaritySettings(4, block_places=block_places),
    )
    assert count_rows(actual, "doc_id", "component_id") == Counter(
        enumerate(exact_component_labels(texts))
    )


def sketch_texts(texts):
    shingles, offsets = shingle_sets(pa.array(texts), 4)
    return sketch_sets(shingles, offsets, NUM_REGISTERS), np.split(
        shingles, offsets[1:-1]
    )


def test_estimate_pairs_matches_all_pairs_estimates():
    sketches, sets = sketch_texts(
        [
            text[: 1500 + 200 * index]
            for index, text in enumerate(make_template_pages(8))
        ]
    )
    sizes = np.array([len(shingles) for shingles in sets])
    pairs = np.triu_indices(8, 1)
    for actual, all_pairs in zip(
        estimate_pairs(sketches, sizes, *pairs, 0.8),
        estimate_pairwise_jaccard(sketches, sizes, 0.8),
    ):
        assert actual == pytest.approx(all_pairs[pairs])


def test_miss_probability_matches_simulation():
    rng, misses = np.random.default_rng(0), []
    for _ in range(4000):
        register_matches = rng.random(NUM_REGISTERS) < 0.8
        outer = rng.choice(register_matches, (5, 4)).all(axis=1)
        inner = rng.choice(register_matches, (5, 6, 10)).all(axis=2)
        misses.append(not (outer & inner.any(axis=1)).any())
    assert Banding(4, 5, 10, 6).miss_chance(0.8) == pytest.approx(
        np.mean(misses), abs=0.02
    )


@pytest.mark.parametrize("threshold", [0.0, 0.5, 0.8, 1.0])
def test_safe_bandings_respect_max_miss_probability(threshold):
    assert all(
        banding.miss_chance(threshold) <= MAX_MISS_PROBABILITY
        for banding in safe_bandings(threshold)
    )


def test_banding_scales_with_group_size_and_is_skipped_when_not_cheaper():
    def get_banding(agreement, num_nodes):
        return choose_banding(
            np.full(9, agreement), num_nodes, num_nodes / 7000, 0.8, 15.0
        )

    small, large, huge = (
        get_banding(0.55, num_nodes) for num_nodes in (2000, 10**7, 10**9)
    )
    assert 0 == small.outer_registers < large.outer_registers < huge.outer_registers
    assert get_banding(0.55, 50) is None and get_banding(0.79, 10**5) is None


def test_candidate_pairs_grow_subquadratically(monkeypatch):
    candidate_counts = Counter()

    def spy_estimate_pairs(sketches, sizes, left_indices, *args):
        candidate_counts[len(sizes)] += len(left_indices)
        return estimate_pairs(sketches, sizes, left_indices, *args)

    monkeypatch.setattr(crowds, "estimate_pairs", spy_estimate_pairs)
    for num_pages in 750, 3000:
        sketches, sets = sketch_texts(texts := make_template_pages(num_pages))
        banding = choose_banding(
            (sketches[7:] == sketches[:-7]).mean(axis=1), num_pages, 1, 0.8, 15.0
        )
        bands = np.random.default_rng(0).integers(
            NUM_REGISTERS, size=(banding.inner_bands, banding.inner_registers)
        )
        assert crowds.search_tile(
            np.arange(num_pages), sketches, sets, bands, 80, 15.0
        ).tolist() == exact_component_labels(texts)
    assert (
        candidate_counts[3000] < 9 * candidate_counts[750]
        and candidate_counts[3000] < 3000**2 / 2 / 10
    )


def test_longer_bands_find_exact_components_of_template_pages(spark, monkeypatch):
    counts = []

    def spy_link_crowds(members, **kwargs):
        edges, remaining = crowds.link_crowds(members, **kwargs)
        counts.append((members.count(), remaining.count()))
        return edges, remaining

    monkeypatch.setattr(near_duplicates, "link_crowds", spy_link_crowds)
    assert_exact_components(spark, make_template_pages(1200), block_places=64)
    assert counts == [(1200, 0)]


def test_large_group_preserves_edges_across_buckets_and_blocks(
    spark, as_if_huge, monkeypatch
):
    banding = next(banding for banding in safe_bandings(0.8) if banding.outer_registers)
    banding_exprs = [f"{value}L AS {name}" for name, value in banding._asdict().items()]

    def force_outer_bands(members, *_):
        return Lookup.computed(members.selectExpr("group", *banding_exprs).distinct())

    monkeypatch.setattr(crowds, "BLOCK_BYTES", 200_000)
    monkeypatch.setattr(crowds, "_bandings", force_outer_bands)
    assert_exact_components(spark, make_template_pages(300), block_places=32)
