"""The abusive texts in this file are synthetic test data."""

import random
from collections import Counter
from itertools import islice, product

import numpy as np
import pytest

from stationcast.llm import toxicity, voters
from stationcast.llm.label_model import LabelModel
from stationcast.runtime.local import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    random_text,
    count_rows,
    with_clashing_columns,
)

INSULTS = ["idiot", "MORON,", "stupid", "trash!"]
SLANG = [f"zorg{ending}" for ending in "a e i o u ax ex ix ox ux".split()]


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def make_toxic_text(seed, n_words, terms):
    return " ".join(
        [
            random_text(seed, n_words),
            *random.Random(seed).choices(terms, k=max(n_words // 40, 2)),
        ]
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.85, 0.8, 0.7])
    true_labels = rng.random(50_000) < 0.3
    voted_toxic = true_labels[:, None] == (
        rng.random((len(true_labels), 6)) < accuracies
    )
    votes = np.where(
        rng.random(voted_toxic.shape) < 0.2,
        voters.ABSTAIN,
        np.where(voted_toxic, voters.TOXIC, voters.CLEAN),
    )
    votes = np.column_stack([votes, votes[:, -1], votes[:, -1]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.zeros((len(counts), 2)))
    assert model.accuracies[:6] == pytest.approx(accuracies, abs=0.02)
    assert model.correlations[5, 6] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    majority_vote = (votes - voters.ABSTAIN).sum(axis=1) > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > np.mean(majority_vote == true_labels) + 0.03
    )


def test_posteriors_match_generating_distribution():
    rng = np.random.default_rng(1)
    root_probs = np.array([[0.8, 0.15, 0.05], [0.1, 0.2, 0.7]])
    independent_probs = np.array([[0.6, 0.3, 0.1], [0.2, 0.1, 0.7]])
    transitions = 0.6 * np.eye(3) + 0.4 * rng.dirichlet(np.ones(3), (2, 3))
    patterns = np.array(list(product(range(3), repeat=4)))
    joint = np.array(
        [
            root_probs[:, a]
            * transitions[:, a, b]
            * transitions[:, b, c]
            * independent_probs[:, d]
            for a, b, c, d in patterns
        ]
    )
    joint *= [0.7, 0.3]
    model = LabelModel.fit(patterns, 1e9 * joint.sum(axis=1), 1e8 * joint)
    np.testing.assert_allclose(
        model.posterior(patterns), joint[:, 1] / joint.sum(axis=1), atol=1e-6
    )


def test_mines_all_discriminative_terms_without_fold_leakage(spark):
    toxic_terms = [
        "".join(letters)
        for letters in islice(product("bcdfghjqvwxyz", repeat=4), 21_000)
    ] + ["z" * 100]
    toxic = [
        (" ".join(random.Random(seed).sample(toxic_terms, len(toxic_terms))), True, 0)
        for seed in range(8)
    ]
    clean = [
        (random_text(seed, 30_000), False, seed % voters.NUM_FOLDS)
        for seed in range(12)
    ]
    rows = ((doc_id, *row) for doc_id, row in enumerate(toxic + clean))
    voters_by_fold = voters.mine_voters(
        create_small_df(
            spark, rows, "doc_id long, text string, label boolean, fold int"
        )
    )
    mined_terms = [
        {term for voter in fold_voters for term in voter.terms}
        for fold_voters in voters_by_fold
    ]
    assert mined_terms == [set(), *[set(toxic_terms)] * voters.NUM_FOLDS]


def test_voters_count_whole_words_stems_and_patterns(spark):
    voter_list = [
        voters.Voter("listed", ("dolt", "ölfe*")),
        voters.Voter("pattern", pattern=r"(?i)go away"),
    ]
    docs = documents(
        spark, [(1, "Dolt,dolt “DOLT” dolts Ölfeé ölf. Go away"), (2, None)]
    )
    assert {
        row.key.id: row.hits for row in voters.count_hits(docs, voter_list).collect()
    } == {1: [4, 1], 2: [0, 0]}


def test_learns_unknown_slang_without_false_positives_from_near_duplicates(spark):
    toxic = [
        make_toxic_text(seed, 20 + seed, SLANG if seed % 2 else INSULTS)
        for seed in range(120)
    ]
    toxic += [
        apply_random_edits(make_toxic_text("copied", 200, INSULTS), seed, 1)
        for seed in range(100)
    ]
    clean = [random_text(seed, 20 + seed % 200) for seed in range(1000, 1700)]
    label_rows = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(0, len(toxic + clean), 3)
    ]
    clean += [
        " ".join(reversed(random_text("copied", 200).split())),
        f"{random_text(1, 5000)} trash {random_text(2, 5000)} stupid",
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, list(enumerate(toxic + clean))), labels(spark, label_rows)
    )
    assert {row.doc_id for row in scored_df.filter("predicted = 1").collect()} == set(
        range(len(toxic))
    )


def test_drop_toxic_without_labels_uses_builtin_voters_and_keeps_edge_case_rows(spark):
    clean = [
        *make_edge_case_rows(),
        *((doc_id, random_text(doc_id, 50)) for doc_id in range(100, 200)),
    ]
    toxic = [
        (doc_id, make_toxic_text(seed, 50, INSULTS))
        for seed, doc_id in enumerate([None, 4, *range(200, 230)])
    ]
    docs = with_clashing_columns(documents(spark, clean + toxic))
    filtered_df = toxicity.drop_toxic(docs, labels(spark, [(None, 1), (100, None)]))
    assert filtered_df.columns == docs.columns
    assert count_rows(filtered_df, "doc_id", "text") == Counter(
        row[:2] for row in clean
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "fine")]])
def test_non_toxic_corpus_scores_below_threshold(spark, rows):
    scored_rows = toxicity.score_toxicity(
        documents(spark, rows), labels(spark, [(3, 0)])
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score < 0.5 for row in scored_rows
    )
