"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import base64
import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from stationcast.llm import queries, secret_scan
from stationcast.llm.secret_scan import SecretScanner, redact_secrets, scan_secrets
from stationcast.sources.tables import read_table
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    count_rows,
    with_clashing_columns,
)

RANDOM_KEY = "q7Zp2LxV9mKd4RtY8wBn3HcJ"

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def known_shapes(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(spark, texts, scanner=SecretScanner()):
    rows = (
        scan_secrets(documents(spark, list(enumerate(texts))), scanner)
        .select("doc_id", "secrets")
        .collect()
    )
    return [list(map(tuple, row.secrets)) for row in sorted(rows)]


def test_known_patterns_are_reported_with_code_point_offsets(spark):
    fragments = [
        "token",
        "Api_Key",
        "paſſword",
        "secret=",
        '": "',
        " = ",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "ff",
        *"😀é \n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [
        "token=secret= 123456789012",
        "token=12345678901",
        "token=123456789012",
        "é 0123456789abcdef" * 20_000,
    ]
    expected = list(map(known_shapes, texts))
    assert {span[0] for doc_spans in expected for span in doc_spans} == {
        "assign",
        "access",
        "hex",
    }
    assert [
        [span for span in doc_spans if span[0] != "entropy"]
        for doc_spans in spans(spark, texts)
    ] == expected


def test_max_window_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    alphabet = ascii_letters + digits
    values = [
        "".join(rng.choices(alphabet[-rng.randint(1, 62) :], k=rng.randint(0, 60)))
        for _ in range(200)
    ]
    entropy_col = secret_scan.max_window_entropy(F.col("text"), 12)
    result_df = documents(spark, list(enumerate(values))).select(
        "text", entropy_col.alias("peak")
    )
    for value, actual in result_df.collect():
        window_counts = [
            Counter(value[start : start + 12]).values()
            for start in range(len(value) - 11)
        ]
        expected = max(
            (
                -sum(n / 12 * math.log2(n / 12) for n in counts)
                for counts in window_counts
            ),
            default=None,
        )
        assert actual == pytest.approx(expected, abs=1e-9)


def test_entropy_detects_unknown_keys_and_allowlist_suppresses_false_positives(spark):
    benign_texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "https://host.test/blog/2024/quick-zephyrs-vex-jim",
        "3f2b8c1e-9a47-4d06-b5e2-7c81d0a94f63",
        RANDOM_KEY + "EXAMPLE",
    ]
    actual = spans(
        spark,
        [
            f"é {RANDOM_KEY}.",
            "a1" * 500 + RANDOM_KEY,
            "z1" * 9 + "Z1" * 9,
            *benign_texts,
        ],
    )
    assert actual[:2] == [
        [("entropy", 2, 26)],
        [("hex", 0, 1000), ("entropy", 0, 1024)],
    ]
    assert not any(actual[2:])
    assert all(
        spans(
            spark,
            [benign_texts[0], benign_texts[1], benign_texts[3]],
            SecretScanner(allowed=()),
        )
    )


def test_detects_key_adjacent_to_allowlisted_word(spark):
    texts = [
        f"https://api.test/example/{RANDOM_KEY}",
        f"dummy{RANDOM_KEY}",
        f"{RANDOM_KEY}_0123456789",
    ]
    assert spans(spark, texts) == [
        [("entropy", start, len(text))] for start, text in zip((12, 0, 0), texts)
    ]
    assert spans(
        spark, [ascii_letters + digits + "+/", "your_example_placeholder_1a"]
    ) == [[], []]


def test_detects_key_at_any_offset_in_long_candidate(spark):
    texts = ["zz9" * padding + RANDOM_KEY[:20] + "z" * 50 for padding in range(30, 90)]
    texts.append(base64.b64encode(random.Random(0).randbytes(3_000_000)).decode())
    assert all(
        ("entropy", 0, len(text)) in doc_spans
        for text, doc_spans in zip(texts, spans(spark, texts))
    )


def test_report_columns_match_reference_patterns(spark, data_dir):
    text_by_id = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    report = queries.report_secrets(spark, data_dir).collect()
    assert len(report) == len(text_by_id) and any(row.n_assign for row in report)
    for row in report:
        expected_spans = [
            ":".join(map(str, span))
            for span in known_shapes(text_by_id[row.doc_id] or "")
        ]
        kind_counts = Counter(span.partition(":")[0] for span in row.spans.split(","))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("entropy")
        ] == expected_spans
        assert all(
            row[f"n_{kind}"] == kind_counts[kind]
            for kind in ("assign", "access", "hex", "entropy")
        )


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    cases = {
        f'😀 token = "0123456789abcdef0123"﻿ and {RANDOM_KEY}﻿.': '😀 [SECRET]"﻿ and [SECRET]﻿.',
        "0123456789abcdefAKIAAAAAAAAAAAAAAA": "[SECRET]",
    }
    rows = [*make_edge_case_rows(), *((20, text) for text in cases)]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text")
    )
    redacted_df = redact_secrets(docs_df, length_column="n_chars")
    expected = [(doc_id, cases.get(text, text)) for doc_id, text, *_ in rows]
    assert redacted_df.dtypes == docs_df.dtypes
    expected_with_lengths = Counter(
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    )
    assert count_rows(redacted_df, "doc_id", "text", "n_chars") == expected_with_lengths
    assert scan_secrets(redacted_df).select(F.max(F.size("secrets"))).first()[0] == 0
    assert redact_secrets(documents(spark, [])).collect() == []
