import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm import packing
from stationcast.llm.vocabularies import read_vocabulary
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    random_text,
    with_clashing_columns,
)


def encoding():
    return packing.load_encoding(read_vocabulary(packing.PackingSettings.vocabulary))


@settings(max_examples=200)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, sizes = case
    free_space = []
    for size in sorted(sizes, reverse=True):
        free_space.append(capacity)
        best_fit = min(space for space in free_space if space >= size)
        free_space[free_space.index(best_fit)] -= size
    packed = packing.best_fit_decreasing(sizes, capacity)
    assert sorted(index for sequence in packed for index in sequence) == list(
        range(len(sizes))
    )
    actual_free_space = [
        capacity - sum(sizes[index] for index in sequence) for sequence in packed
    ]
    assert sorted(actual_free_space) == sorted(
        space for space in free_space if space < capacity
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\x1c\x85  　<>'sat1é€😀", max_size=14), min_size=1, max_size=5
    )
)
def test_encoding_distinct_words_equals_encoding_whole_texts(texts):
    expected = [[*encoding().encode_ordinary(text), 50256] for text in texts]
    ids, counts = packing.tokenize(pa.array(texts), encoding())
    assert counts.tolist() == [len(tokens) for tokens in expected]
    assert ids.tolist() == [token for tokens in expected for token in tokens]


@pytest.mark.parametrize(
    "gap", ["\n", "\t", '":"', "", " " * 700, "\u2003\n" * 257], ids=range(6)
)
def test_long_text_with_unusual_separators_matches_reference_tokenizer(gap):
    ranks = encoding()._mergeable_ranks
    reference = tiktoken.Encoding(
        "published",
        pat_str=packing.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    text = gap.join(random_text(0, 5000).split())[:60_000]
    assert packing.tokenize(pa.array([text]), encoding())[0][
        :-1
    ].tolist() == reference.encode_ordinary(text)


@pytest.mark.parametrize("character", "z \né😀")
def test_megabyte_sized_word_round_trips(character):
    text = "." + character * 1_200_000 + "."
    ids, _ = packing.tokenize(pa.array([text]), encoding())
    assert encoding().decode(ids[:-1].tolist()) == text


def test_documents_round_trip_through_stored_sequences(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *(
            (100 + n, random_text(n, random.Random(n).randint(1, 90)))
            for n in range(300)
        ),
    ]
    options = packing.PackingSettings(length=128, pool_tokens=8000)
    stored_df = packing.write_packed(
        with_clashing_columns(documents(spark, rows)), str(tmp_path / "packed"), options
    )
    batch = stored_df.toArrow().combine_chunks().to_batches()[0]
    ids = packing.sequences_to_matrix(batch)
    positions = packing.sequences_to_matrix(batch, "position_ids")
    assert ids.shape == positions.shape == (len(batch), 128)
    assert batch["n_tokens"].sum().as_py() > 0.99 * ids.size

    segments = defaultdict(dict)
    for row, tokens, position_ids in zip(
        batch.to_pylist(), ids.tolist(), positions.tolist(), strict=True
    ):
        assert (row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (0, row["n_tokens"])
        assert set(tokens[row["n_tokens"] :]) <= {50256}
        segment_metadata = zip(
            row["doc_ids"],
            row["doc_numbers"],
            row["doc_offsets"],
            pairwise(row["cu_seqlens"]),
            strict=True,
        )
        for doc_id, doc_number, offset, (start, end) in segment_metadata:
            assert position_ids[start:end] == list(range(end - start))
            segments[doc_id, row["task"], row["pool"], doc_number][offset] = tokens[
                start:end
            ]
    restored = Counter()
    for (doc_id, *_), doc_segments in segments.items():
        *tokens, end = (
            token for offset in sorted(doc_segments) for token in doc_segments[offset]
        )
        assert end == 50256 and len(doc_segments) == len(tokens) // 128 + 1
        restored[doc_id, encoding().decode(tokens)] += 1
    assert restored == Counter((doc_id, text or "") for doc_id, text, *_ in rows)


def test_packing_handles_empty_input_and_null_text(spark, tmp_path):
    assert (
        packing.write_packed(documents(spark, []), str(tmp_path / "packed")).count()
        == 0
    )
    assert [
        row.cu_seqlens for row in packing.pack(documents(spark, [(1, None)])).collect()
    ] == [[0, 1]]
