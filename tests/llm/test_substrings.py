import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm.arrays import to_byte_buffer
from stationcast.llm.bundles import Leg
from stationcast.llm.substrings import SubstringSettings, remove_repeats
from stationcast.llm.suffix_array import build_suffix_arrays
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)

# Limits low enough for a test corpus to produce hot signatures, split shards and many buckets.
SMALL_LIMIT_OPTIONS = {
    "sample_fraction": 0.5,
    "crowded_runs": 6,
    "shard_bytes": 300,
    "block_bytes": 64,
    "bucket_bytes": 4000,
}


def reference_substring_dedup(rows, width):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    results = Counter()
    for doc_id, data in encoded_docs:
        removed_mask = [False] * len(data)
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + width]] < doc_id
            ):
                removed_mask[start : start + width] = [True] * width
        removed_spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        results[
            doc_id,
            len(data),
            tuple((positions[0], positions[-1] + 1) for positions in removed_spans),
            kept_bytes,
        ] += 1
    return results


def run_substring_dedup(docs_df, options):
    rows = remove_repeats(docs_df, options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.text("ab", max_size=40) | st.text("\x00abcÿ", max_size=40),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    data, offsets = to_byte_buffer(pa.array(texts))
    encoded_texts = [text.encode() for text in texts]
    suffixes = (
        sorted((text[start:], offset + start) for start in range(len(text)))
        for offset, text in zip(offsets, encoded_texts)
    )
    expected = [start for sorted_suffixes in suffixes for _, start in sorted_suffixes]
    assert build_suffix_arrays(data, offsets).tolist() == expected


@pytest.mark.parametrize(
    "sizes", [{}, SMALL_LIMIT_OPTIONS, SMALL_LIMIT_OPTIONS | {"fan_out": 7}]
)
def test_dedup_matches_reference_for_duplicates_shared_passages_and_edge_cases(
    spark, sizes
):
    passage = random_text("passage", 60)
    original = random_text("original", 300)
    full_window = "0123456789" * 5
    boundary_cases = [
        "z" * 60,
        f"<{full_window}>",
        full_window,
        full_window[:49] + "!",
        full_window[:25],
        full_window[25:],
    ]
    rows = [*make_edge_case_rows(), *enumerate(boundary_cases, 11)]
    rows += [
        (900 - n, f"{random_text(n, n % 30)} {passage[n % 7 :]} {random_text(-n, 9)}")
        for n in range(20, 170)
    ]
    rows += [(1000 + n, apply_random_edits(original, n, n % 5)) for n in range(40)]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert run_substring_dedup(
        docs_df, SubstringSettings(**sizes)
    ) == reference_substring_dedup(rows, 50)


@pytest.mark.parametrize("buckets", [350_000, 35_000_000])
def test_bundles_stay_large_at_terabyte_scale_bucket_counts(buckets):
    leg = Leg.first(
        pa.schema({"start": pa.int32()}), buckets, SubstringSettings.fan_out
    )
    targets = np.random.default_rng(0).integers(buckets, size=400_000)
    assert leg.stride == leg.fan_out
    assert len(targets) > 60 * len(
        leg.bundle({"start": targets.astype(np.int32)}, targets, sender=77)
    )


def test_deduplicates_megabyte_sized_runs_of_one_word(spark):
    rows = [
        (1, "spam " * 400_000),
        (2, f"<{'spam ' * 300_000}> and {'eggs ' * 200_000}"),
        (3, "eggs " * 250_000 + "!"),
    ]
    result_df = remove_repeats(documents(spark, rows)).selectExpr(
        "doc_id", "string(removed)", "length(kept)"
    )
    assert sorted(result_df.collect()) == [
        (1, "[]", 2_000_000),
        (2, "[{1, 1500001}]", 1_000_007),
        (3, "[{0, 1250000}]", 1),
    ]


@pytest.mark.parametrize("width", [8, 13, 27])
def test_dedup_matches_reference_for_random_two_letter_corpus(spark, width):
    rng = random.Random(width)
    rows = [
        (n, "".join(rng.choices("ab", (width, 3), k=rng.randint(0, 150))))
        for n in range(120)
    ]
    assert run_substring_dedup(
        documents(spark, rows), SubstringSettings(width, **SMALL_LIMIT_OPTIONS)
    ) == reference_substring_dedup(rows, width)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_null_or_short_texts(spark, rows):
    assert run_substring_dedup(
        documents(spark, rows), SubstringSettings()
    ) == reference_substring_dedup(rows, 50)
