import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stationcast.llm import quality
from stationcast.llm.corpus import WORD_PATTERN
from stationcast.runtime.local import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    random_text,
    count_rows,
    with_clashing_columns,
)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def binomial_cdf(k, n):
    """Return P(X <= k) for X ~ Binomial(n, 0.05), using exact integer arithmetic."""
    return float(
        Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
    )


def reference_quality_stats(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_stats_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(0)
    fragments = ["a", "b ", "c ", "😀", "#|", "\n", "\r", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [
        random_text(1, 49),
        random_text(1, 50),
        "x " * 30 + random_text(2, 30),
        "x " * 31 + random_text(2, 30),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    result_df = quality.evaluate_quality(
        with_clashing_columns(documents(spark, rows)),
        labels(spark, [(None, 1), (4, None)]),
    )
    expected = Counter(
        (
            doc_id,
            *reference_quality_stats(text or ""),
            not reference_quality_stats(text or "")[-1],
        )
        for doc_id, text, *_ in rows
    )
    assert count_rows(result_df.drop("n_lines", "n_capitals")) == expected
    assert (
        quality.evaluate_quality(documents(spark, []), labels(spark, [])).collect()
        == []
    )


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (3, 100), (100, 100), (740, 16_000)]
    cdf_col = quality.binomial_cdf(F.col("k"), F.col("n"), 0.05)
    result_df = create_small_df(spark, cases, "k long, n long").select(
        cdf_col.alias("p")
    )
    assert [row.p for row in result_df.collect()] == pytest.approx(
        [binomial_cdf(*case) for case in cases], rel=1e-9
    )


def test_each_stratum_gets_only_cutoffs_validated_on_its_holdout(spark):
    def add_symbols(text):
        return text.replace(" ", "| ")

    # Symbols indicate low quality in prose but are normal in tables, where uppercase is the signal instead.
    transforms = {
        "en": (str, add_symbols),
        None: (str, add_symbols),
        "tables": (add_symbols, str.upper),
        "scarce": (str, add_symbols),
    }
    rows, label_rows = [], []
    for lang, (make_good, make_bad) in transforms.items():
        for i in range(40 if lang == "scarce" else 300):
            label_rows.append((len(rows), int(i % 5 > 0)))
            rows.append(
                (
                    len(rows),
                    (make_good if i % 5 else make_bad)(random_text(len(rows), 70)),
                    lang,
                    "web",
                )
            )
    stats_df = quality.measure(with_clashing_columns(documents(spark, rows)))
    cutoffs_df = quality.calibrate_cutoffs(stats_df, labels(spark, label_rows * 2))
    cutoffs_by_stratum = {row.stratum.value: row for row in cutoffs_df.collect()}
    assert cutoffs_by_stratum.keys() == {"en", None, "tables"}
    for row in cutoffs_by_stratum.values():
        assert (
            0.05 / 4
            >= row.p_value
            == pytest.approx(binomial_cdf(row.n_rejected, row.n_good))
        )
    actual = count_rows(
        quality.apply_cutoffs(stats_df, cutoffs_df),
        "doc_id",
        "kept",
        "stratum",
        "cutoffs",
    )
    expected_kept = {
        doc_id: bool(label) or rows[doc_id][2] == "scarce"
        for doc_id, label in label_rows
    }
    assert actual == Counter((*item, "mine", "mine") for item in expected_kept.items())


def test_significance_threshold_tightens_with_more_strata(spark):
    rows = [(doc_id, random_text(doc_id, 60), "en", "web") for doc_id in range(105)]
    other_strata_rows = [
        (doc_id, random_text(doc_id, 60), f"lang{doc_id // 15}", "web")
        for doc_id in range(105, 900)
    ]
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(900)])
    assert (
        quality.calibrate_cutoffs(
            quality.measure(documents(spark, rows)), labels_df
        ).count()
        == 1
    )
    assert (
        quality.calibrate_cutoffs(
            quality.measure(documents(spark, rows + other_strata_rows)), labels_df
        ).count()
        == 0
    )


def test_cutoffs_match_exhaustive_search(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(2400):
        is_good = doc_id % 5 > 0
        n_symbols = int(rng.expovariate(0.25)) if is_good else rng.randint(12, 30)
        rows.append(
            (doc_id, doc_id, "en", False, 100, 500, n_symbols, 0, 0, 1, 0, int(is_good))
        )
    count_fields = ", ".join(f"{name} long" for name in quality.COUNT_COLUMNS)
    schema = f"doc_id long, text_hash long, lang string, base_failed boolean, {count_fields}, quality int"
    stats_df = create_small_df(spark, rows, schema)
    train_rows = [
        (row[6] + quality.MARGIN_LEVELS * row[-1], row[-1])
        for row in rows
        if row[1] % 3 == 0
    ]
    holdout = [row[6] for row in rows if row[1] % 3 and row[-1]]
    expected = None
    for weight in quality.TRADEOFF_WEIGHTS:
        gains = [
            sum(
                -weight if label else 1 for level, label in train_rows if level > cutoff
            )
            for cutoff in range(101)
        ]
        best_cutoffs = [
            cutoff for cutoff, gain in enumerate(gains) if gain == max(gains)
        ]
        cutoff = (
            100
            if 100 in best_cutoffs
            else (best_cutoffs[0] + best_cutoffs[-1] + 1) // 2
        )
        n_rejected = sum(level > cutoff for level in holdout)
        if (
            binomial_cdf(n_rejected, len(holdout))
            > 1 - quality.RiskGuarantee.confidence
        ):
            break
        expected = cutoff, len(holdout), n_rejected
    actual = quality.calibrate_cutoffs(stats_df, stats_df).first()
    assert (
        actual.cutoffs.symbols,
        actual.n_good,
        actual.n_rejected,
    ) == expected and expected[0] < 100
