"""Tests for periodic run detection. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stationcast.llm.grammar import BACKWARD, FORWARD, Grammar
from stationcast.llm.periodic_runs import PeriodicitySettings, find_runs
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    random_text,
    count_rows,
    with_clashing_columns,
)


def brute_force_runs(words, settings=PeriodicitySettings()):
    runs = []
    for period in range(1, len(words) // 2 + 1):
        match_mask = "".join(
            "01"[left == right] for left, right in zip(words, words[period:])
        )
        for match in re.finditer("1+", match_mask):
            run = words[match.start() : match.end() + period]
            is_long_enough = len(run) >= max(
                settings.min_words, settings.min_repeats * period
            )
            if is_long_enough and not any(
                run[shift:] == run[:-shift] for shift in range(1, period)
            ):
                runs.append((match.start(), len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_runs(words, runs):
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]


def make_nested_repeats(rng, depth=3):
    """Generate a word list of nested repeats with randomly truncated ends."""
    if not depth:
        return rng.choices(["a", "b", "é", "ab"], k=rng.randint(1, 2))
    words = []
    for _ in range(rng.randint(1, 2)):
        repeated = make_nested_repeats(rng, rng.randrange(depth)) * rng.randint(1, 7)
        words += repeated[: len(repeated) - rng.randint(0, 2)]
    return words


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@pytest.mark.parametrize(
    "symbols",
    [
        [0] * 90,
        fibonacci_word(150),
        random.Random(0).choices(range(2), k=150),
        [0, 0, 0, 1, 2, 1, 2] * 20,
    ],
)
def test_longest_common_extensions_match_brute_force(symbols):
    sequence = [3, *symbols, 4]
    position_pairs = [
        (i, j)
        for i in range(1, len(sequence))
        for j in range(1, len(sequence))
        if i != j
    ]

    def common_prefix_length(left, right):
        return next(
            index for index, pair in enumerate(zip(left, right)) if pair[0] != pair[1]
        )

    grammar = Grammar(np.array(sequence))
    forward, backward = (
        grammar.extension(*np.transpose(position_pairs), direction).tolist()
        for direction in (FORWARD, BACKWARD)
    )
    assert forward == [
        common_prefix_length(sequence[i:], sequence[j:]) for i, j in position_pairs
    ]
    assert backward == [
        common_prefix_length(sequence[i - 1 :: -1], sequence[j - 1 :: -1])
        for i, j in position_pairs
    ]


def test_repetitive_sequence_compresses_to_small_grammar():
    assert (
        Grammar(np.array([3, *fibonacci_word(200_000), *[2] * 100_000, 4])).n_symbols
        < 300
    )


@pytest.mark.parametrize(
    "rule",
    [
        PeriodicitySettings(),
        PeriodicitySettings(min_words=2, min_repeats=2),
        PeriodicitySettings(20, 3),
    ],
)
def test_runs_and_collapsed_text_match_brute_force(spark, rule):
    rng = random.Random(1)
    texts = [make_nested_repeats(rng)[:400] for _ in range(600)] + [
        [f"w{symbol}" for symbol in fibonacci_word(400)]
    ]
    texts += [["x"] * count for count in range(9)] + [
        (["x", "y"] * 5)[:count] for count in (7, 8, 9)
    ]
    docs_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    rows = find_runs(docs_df, rule).collect()
    assert len(rows) == len(texts) and max(len(row.runs) for row in rows) > 5
    for row in rows:
        expected = brute_force_runs(texts[row.doc_id], rule)
        assert list(map(tuple, row.runs)) == expected
        assert row.collapsed == " ".join(remove_runs(texts[row.doc_id], expected))


def test_collapsing_preserves_layout_and_splits_only_on_ascii_whitespace(spark):
    cases = {
        " Title\n\nha  ha\tha\x0bha\x0cha\rha\nend \n": " Title\n\nha\nend \n",
        "no " * 9: "no " * 9,
        "Ha ha ha ha ha ha": "Ha ha ha ha ha ha",
    }
    assert (
        dict(
            find_runs(documents(spark, list(enumerate(cases))))
            .select("text", "collapsed")
            .collect()
        )
        == cases
    )


def test_finds_all_runs_in_megabyte_sized_text(spark):
    passage = random_text(1, 60_000)
    text = " ".join(["go"] * 300_000 + [passage] * 4 + ["stop"] * 6)
    row = find_runs(documents(spark, [(1, text)])).first()
    assert list(map(tuple, row.runs)) == [
        (0, 300_000, 1),
        (300_000, 240_000, 60_000),
        (540_000, 6, 1),
    ]
    assert row.collapsed == f"go {passage} stop"


def test_preserves_edge_case_rows_and_input_columns(spark):
    rows = [*make_edge_case_rows(), (None, "so " * 9), (None, "so " * 9)]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = find_runs(docs_df.selectExpr("*", "1 AS analysis"))
    assert result_df.columns == [*docs_df.columns, "analysis", "collapsed"]
    collapsed_by_text = {
        text: text[: len(text) // 9]
        for doc_id, text, *_ in rows
        if doc_id == -7 or text == "so " * 9
    }
    expected = Counter(
        (doc_id, collapsed_by_text.get(text, text), int(text in collapsed_by_text))
        for doc_id, text, *_ in rows
    )
    assert (
        count_rows(result_df.selectExpr("doc_id", "collapsed", "size(runs)"))
        == expected
    )
    assert find_runs(documents(spark, [])).collect() == []
