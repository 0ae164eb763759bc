"""Tests for the quality classifier. All texts are synthetic; low-quality examples are deliberately corrupted."""

import copy
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from stationcast.llm import quality_classifier, queries, subwords
from stationcast.llm.quality_classifier import TrainingSettings
from stationcast.llm.subwords import Bags, HashingSettings, SubwordModel
from stationcast.runtime.local import create_small_df
from stationcast.sources.tables import read_table
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    random_text,
    count_rows,
    with_clashing_columns,
)

SMALL_TRAINING_CONFIG = TrainingSettings(
    HashingSettings(buckets=2**14), epochs=2, min_steps=60, shard_bytes=40_000
)

TEXTS = [
    "the cat\tthe  cat",
    "cat the",
    "",
    None,
    "a",
    "😀é a a a b b\n",
    "concatenate " + "z" * 300,
]


def features(text):
    """Count a text's unhashed word, bigram and character n-gram features."""
    bigrams = list(pairwise(["", *(text or "").split(), ""]))
    words = [word for previous, word in bigrams if word != previous]
    padded_words = [f" {word} " for word in words if word]
    ngrams = [
        word[start : start + n]
        for word in padded_words
        for n in (2, 3, 4)
        for start in range(len(word) - n + 1)
    ]
    return Counter(
        [
            *zip(words),
            *ngrams,
            *(pair if pair[0] != pair[1] else "equal pair" for pair in bigrams),
        ]
    )


def labelled(spark, labels):
    return create_small_df(spark, labels, "doc_id long, quality int")


def make_corpus(doc_ids):
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text.split()[0]} " * 60,
    )
    return [
        (
            n,
            (
                corruptions[n % 3](random_text(n, 60))
                if n % 4 == 0
                else random_text(n, 60)
            ),
        )
        for n in doc_ids
    ]


def test_text_embedding_is_mean_of_word_bigram_and_ngram_vectors(monkeypatch):
    monkeypatch.setattr(subwords, "_SLICE", 7)
    hashing = HashingSettings(buckets=2**20)
    feature_counts = [features(text) for text in TEXTS]
    bags = Bags.of(pa.array(TEXTS), hashing)
    weights = np.stack(
        [bags.share_out(row, hashing.buckets) for row in np.eye(len(TEXTS))]
    )
    feature_names = list(sum(feature_counts, Counter()))
    expected = np.array(
        [
            [counts[name] / counts.total() for name in feature_names]
            for counts in feature_counts
        ]
    )
    active_weights = weights[:, weights.any(axis=0)]
    assert sorted(active_weights.T.round(12).tolist()) == sorted(
        expected.T.round(12).tolist()
    )
    vectors = np.random.default_rng(0).normal(size=(hashing.buckets, 3))
    np.testing.assert_allclose(bags.mean(vectors), weights @ vectors)


def test_descent_step_matches_numerical_cross_entropy_gradient():
    rng = np.random.default_rng(1)
    labels = np.arange(len(TEXTS)) % 3
    texts = pa.array(TEXTS)
    model = SubwordModel(
        HashingSettings(buckets=50),
        rng.normal(size=(50, 4)),
        rng.normal(size=(3, 4)),
        rng.normal(size=3),
    )
    updated_model = copy.deepcopy(model)
    updated_model.descend(Bags.of(texts, model.hashing), labels, 1.0, 1.0)
    for name, values in model.parameters.items():
        delta = 1e-6 * rng.normal(size=values.shape)
        losses = []
        for sign in 1, -1:
            perturbed_model = SubwordModel(
                model.hashing, **model.parameters | {name: values + sign * delta}
            )
            losses.append(
                -np.log(
                    perturbed_model.probabilities(texts)[np.arange(len(labels)), labels]
                ).mean()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.vdot(values - updated_model.parameters[name], delta), rel=1e-5
        )


def test_model_generalizes_and_is_independent_of_partitioning(spark):
    labels = labelled(spark, [(n, int(n % 4 > 0)) for n in range(-5000, 300)])
    model, repartitioned_model = (
        quality_classifier.train(
            documents(spark, make_corpus(range(300)), n), labels, SMALL_TRAINING_CONFIG
        )
        for n in (1, 5)
    )
    np.testing.assert_equal(model.parameters, repartitioned_model.parameters)
    scored_df = quality_classifier.score(
        documents(spark, make_corpus(range(1000, 1200))), model
    )
    assert scored_df.filter("predicted <> int(doc_id % 4 > 0)").count() <= 2


def test_predicts_held_out_labels_in_shared_tables(spark, data_dir):
    scored_df = queries.classify_document_quality(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = count_rows(scored_df.filter("held_out"), "quality", "predicted")
    assert (
        confusion_matrix[0, 0] > 5 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 50 * confusion_matrix[1, 0]
    )


def test_edge_case_rows_are_scored_from_text_only(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    labels = labelled(
        spark,
        [(1, 0), (2, None), (None, 1), (4, 0), (4, 1), (8, 1), (9, 0), (9, 0), (77, 1)],
    )
    model = quality_classifier.train(
        docs_df, with_clashing_columns(labels), TrainingSettings(epochs=1, min_steps=5)
    )
    scored_df = quality_classifier.score(docs_df, model)
    assert scored_df.columns == [*docs_df.columns, "predicted"]
    rows = scored_df.collect()
    score_by_text = {row.text or "": row.score for row in rows}
    assert Counter(row[:4] for row in rows) == Counter(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(
        row.score == pytest.approx(score_by_text[row.text or ""]) for row in rows
    )


def test_score_is_one_half_without_training_examples(spark):
    model = quality_classifier.train(
        documents(spark, []), labelled(spark, [(1, 0)]), SMALL_TRAINING_CONFIG
    )
    assert quality_classifier.score(documents(spark, []), model).collect() == []
    assert (
        quality_classifier.score(documents(spark, [(1, "any text")]), model)
        .first()
        .score
        == 0.5
    )
