import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from stationcast.llm import near_duplicates, setsketch
from stationcast.llm.arrays import lengths_to_offsets, mix64
from stationcast.llm.components import connected_components
from stationcast.llm.corpus import WORD_PATTERN
from stationcast.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from stationcast.llm.tiles import link_within
from stationcast.runtime.local import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    random_text,
    count_rows,
    with_clashing_columns,
)


def sketches(*ranges, registers=128):
    elements = mix64(np.concatenate([np.array(values, np.int64) for values in ranges]))
    return setsketch.sketch_sets(
        elements, lengths_to_offsets([len(values) for values in ranges]), registers
    )


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = []
    for _, text, *_ in rows:
        words = re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(
        [
            index
            for index, row in enumerate(rows)
            if row[0] is not None and shingle_sets[index]
        ],
        2,
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for index in (merged := components[left] | components[right]):
                components[index] = merged
    component_ids = [min(rows[index][0] for index in members) for members in components]
    return Counter(
        (row[0], len(shingles), component_id, row[0] == component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    )


def make_mixed_corpus():
    """Build a corpus of edge cases, a similarity chain, a cluster and pairs straddling the threshold, and a shared passage."""
    words = [f"w{i}" for i in range(400)]
    original = random_text("cloud", 200)
    passage = random_text("passage", 90)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [apply_random_edits(original, seed, seed % 9) for seed in range(60)]
    texts += [f"{passage} {random_text(seed, seed % 40 + 8)}" for seed in range(50)]
    texts += [
        " ".join(random_text(-prefix_length, 103).split()[:length])
        for prefix_length in (83, 82)
        for length in (103, prefix_length)
    ]
    texts += [
        apply_random_edits(
            f"{passage} {random_text(seed // 3 + 500, 45)}", seed, seed % 3
        )
        for seed in range(60)
    ]
    texts += ["Two WORDS", "two\twords ", "words two", "É", "é"]
    ids = random.Random(0).sample(range(100, 10_000), len(texts))
    return [*make_edge_case_rows(), *zip(ids, texts, strict=True)]


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, singleton, empty = sketches(
        range(700), range(500, 30_000), range(30_000), range(1), range(0)
    )
    assert np.array_equal(setsketch.merge(left, right), union)
    assert np.array_equal(setsketch.merge(singleton, left), left)
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    "other",
    [range(1000), range(800), range(111, 1111), range(600, 2000), range(1000, 1003)],
)
def test_jaccard_estimate_is_close_to_exact_similarity(other):
    similarity = len(set(range(1000)) & set(other)) / len({*range(1000), *other})
    pair = sketches(range(1000), other, registers=4096)
    estimate, evidence = setsketch.estimate_pairwise_jaccard(
        pair, np.array([1000, len(other)]), 0.8
    )
    assert estimate[0, 1] == pytest.approx(similarity, abs=0.02)
    assert (evidence[0, 1] < 15) == (similarity >= 0.8)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [
        (999, leaf) for leaf in range(200, 300)
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in (*range(201, 300), 999)
    ]
    assert count_rows(
        connected_components(create_small_df(spark, edges, "node long, root long"))
    ) == Counter(expected)


def test_near_duplicate_components_match_brute_force(spark):
    rows = make_mixed_corpus()
    assert count_rows(
        find_near_duplicates(with_clashing_columns(documents(spark, rows)))
    ) == brute_force_near_duplicates(rows, 5)


def test_no_edges_are_lost_when_groups_exceed_tile_size(spark, as_if_huge):
    rows = make_mixed_corpus()
    assert count_rows(
        find_near_duplicates(
            documents(spark, rows), SimilaritySettings(4, block_places=6)
        )
    ) == brute_force_near_duplicates(rows, 4)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    passage = random_text("passage", 120)
    max_group_sizes = []
    rows = [
        (
            doc_id,
            apply_random_edits(
                f"{passage} {random_text(doc_id // 2, 60)}", doc_id, doc_id % 2
            ),
        )
        for doc_id in range(400)
    ]

    def link_within_spy(members_df, *args):
        max_group_sizes.append(
            members_df.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return link_within(members_df, *args)

    monkeypatch.setattr(near_duplicates, "link_within", link_within_spy)
    result_df = find_near_duplicates(
        documents(spark, rows), SimilaritySettings(block_places=16)
    )
    assert count_rows(result_df, "doc_id", "component_id") == Counter(
        (doc_id, doc_id - doc_id % 2) for doc_id in range(400)
    )
    assert max(max_group_sizes) <= 16


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    docs_df = with_clashing_columns(
        documents(
            spark,
            [*make_edge_case_rows(), (5, apply_random_edits(random_text(4, 80), 0, 1))],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows(deduplicated_df, "doc_id", "text") == Counter(
        {row[:2] for row in make_edge_case_rows() if row[0] != 2**63 - 1}
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []
