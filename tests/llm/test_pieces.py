import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stationcast.llm import lattice, pieces
from stationcast.llm.vocabularies import read_vocabulary
from stationcast.runtime.local import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    random_text,
    count_rows,
    with_clashing_columns,
)

MODEL_PROTO = read_vocabulary(pieces.SamplingSettings.model)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_PROTO)


def sample(texts, seeds, alpha=0.3):
    ids, offsets = lattice.sample_pieces(
        lattice.load_model(MODEL_PROTO), pa.array(texts), np.array(seeds), alpha
    )
    return [tuple(ids[start:end].tolist()) for start, end in pairwise(offsets)]


def enumerate_segmentations(text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := REFERENCE_TOKENIZER.piece_to_id(text[:end]):
            yield from (
                (piece_id, *rest) for rest in enumerate_segmentations(text[end:])
            )


@pytest.mark.parametrize(
    "text, alpha", [(" there", 0.3), (" été in", 0.1), ("band", 0.0)]
)
def test_sampled_segmentations_follow_exact_distribution(text, alpha):
    log_probs = lattice.load_model(MODEL_PROTO).log_probabilities
    n_samples = 100_000
    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in enumerate_segmentations(text.replace(" ", "▁"))
    }
    observed = Counter(sample([text] * n_samples, range(n_samples), alpha))
    assert len(weights) > 4 and observed.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) < 5 * math.sqrt(expected) + 2


@settings(max_examples=200)
@given(
    st.lists(
        st.text(max_size=30) | st.text(" ▁\nthe", max_size=30), min_size=1, max_size=4
    )
)
def test_ids_decode_with_reference_tokenizer_and_are_independent_of_batching(texts):
    prefixed_texts = [f" x{text}" for text in texts]
    batch_ids = sample(prefixed_texts, range(len(texts)))
    assert [REFERENCE_TOKENIZER.decode(list(ids)) for ids in batch_ids] == [
        text[1:] for text in prefixed_texts
    ]
    assert batch_ids == [
        sample([text], [seed])[0] for seed, text in enumerate(prefixed_texts)
    ]


def test_long_segments_are_sampled_like_short_ones_without_fixed_boundaries(
    monkeypatch,
):
    texts = ["the" * 2000] * 12 + [
        "réé" * 700 + " and",
        random_text(0, 900).replace(" ", ""),
    ]
    sampled_ids = sample(texts, range(len(texts)))
    boundary_sets = [
        set(lattice.load_model(MODEL_PROTO).spell(np.array(ids))[1].tolist())
        for ids in sampled_ids[:12]
    ]
    assert not all(4096 in boundaries for boundaries in boundary_sets)
    monkeypatch.setattr(lattice, "_SIDE_BY_SIDE_BYTES", 10**6)
    assert sample(texts, range(len(texts))) == sampled_ids


@pytest.mark.parametrize("word", ["z", " ", "ré"])
def test_megabyte_sized_word_round_trips(word):
    text = "r" + word * 1_000_000
    assert REFERENCE_TOKENIZER.decode(list(*sample([text], [0]))) == text


def test_edge_case_rows_round_trip(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    decoded_df = pieces.decode(pieces.encode(docs_df))
    assert count_rows(decoded_df, "doc_id", "text", "seed") == count_rows(
        docs_df, "doc_id", "text", "seed"
    )
    assert dict(
        decoded_df.filter("doc_id IN (1, 2)").select("doc_id", "piece_ids").collect()
    ) == {1: None, 2: []}
    assert pieces.decode(pieces.encode(documents(spark, []))).collect() == []


def test_ids_depend_on_key_and_seed_but_not_partitioning(spark):
    def encode_docs(n_partitions, seed):
        docs_df = documents(
            spark, [(doc_id, random_text(0, 200)) for doc_id in range(20)], n_partitions
        )
        return {
            row.doc_id: tuple(row.piece_ids)
            for row in pieces.encode(
                docs_df, pieces.SamplingSettings(seed=seed)
            ).collect()
        }

    baseline = encode_docs(1, 0)
    assert baseline == encode_docs(5, 0)
    assert len({*baseline.values(), *encode_docs(1, 1).values()}) == 40


def test_document_copies_get_distinct_segmentations_independent_of_partitioning(spark):
    def encode_docs(n_partitions):
        docs_df = documents(
            spark, [(7, random_text(0, 200))] * 3, n_partitions
        ).selectExpr("*", "'mine' AS copy")
        return Counter(
            (row.copy, *row.piece_ids)
            for row in pieces.encode_copies(docs_df).collect()
        )

    assert len(baseline := encode_docs(1)) == 3 and baseline == encode_docs(3)


def test_missing_vocabulary_error_mentions_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        read_vocabulary(pieces.SamplingSettings.model)


def test_decodes_external_ids_and_rejects_out_of_range_ids(spark):
    sequences = [
        [1, *REFERENCE_TOKENIZER.encode("Hello  world"), 2],
        [REFERENCE_TOKENIZER.piece_to_id("<0xC3>")],
    ]
    decoded_df = pieces.decode(
        create_small_df(spark, [(ids,) for ids in sequences], "piece_ids array<int>")
    )
    assert [row.text for row in decoded_df.collect()] == ["Hello  world", "�"]
    with pytest.raises(ValueError, match="no such piece"):
        lattice.load_model(MODEL_PROTO).spell(np.array([32_000]))
