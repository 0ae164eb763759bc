import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.llm.corpus import WORD_PATTERN, document_key
from stationcast.llm.mixing import MixingConfig, allocate_copies, mix_corpus
from stationcast.llm.queries import MIXING_CONFIG, mix_sources
from stationcast.runtime.local import create_small_df
from stationcast.sources.tables import read_table
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_edge_case_rows,
    documents,
    count_rows,
    with_clashing_columns,
)


def make_sized_documents(counts_by_source):
    """Generate the given number of documents per source, each with 5 to 400 words."""
    rng = random.Random(1)
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return [
        (doc_id, "w " * rng.randint(5, 400), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def targets(spark, config, sizes):
    rows = (({"source": source}, size) for source, size in sizes.items())
    sources = create_small_df(
        spark, rows, "origin struct<source: string>, source_size long"
    )
    return dict(
        config.with_targets(sources).select("origin.source", "target").collect()
    )


def pareto_sample(docs, rate, tilt):
    """Return the IDs in a length-stratified Pareto sample of one source's (doc_id, words, uniform variate) tuples."""
    strata = defaultdict(list)
    remaining_budget = 0.0
    sampled_ids = set()
    for doc_id, words, uniform in docs:
        preference = int(1000 * (len(set(words)) / len(words)) ** 2)
        strata[math.floor(4 * math.log(len(words) + 1, 2))].append(
            (doc_id, len(words), preference, uniform)
        )
    for _, members in sorted(strata.items(), reverse=True):
        ids, sizes, preferences, uniforms = map(np.array, zip(*members))
        remaining_budget += rate % 1 * sizes.sum()
        sample_size = min(
            max(math.floor(remaining_budget / sizes.mean() + 0.5), 0), len(ids)
        )
        remaining_budget = remaining_budget - sample_size * sizes.mean()
        base_prob = sample_size / len(ids)
        deviations = preferences - preferences.mean()
        if 0 < base_prob < 1:
            inclusion_probs = base_prob + tilt * deviations * (
                min(base_prob / -deviations.min(), (1 - base_prob) / deviations.max())
                if deviations.any()
                else 0
            )
            assert inclusion_probs.sum() == pytest.approx(sample_size)
            ids = ids[
                np.argsort(
                    (uniforms / (1 - uniforms))
                    / (inclusion_probs / (1 - inclusion_probs))
                )
            ]
        sampled_ids |= set(ids[:sample_size].tolist())
    return sampled_ids


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # In code point order, the weights are Z 1, a 2, é 3 and null 1. Source a only exceeds its cap after receiving part of é's excess.
    assert targets(spark, MIXING_CONFIG, {"a": 100, None: 190, "Z": 700, "é": 10}) == {
        "Z": 335,
        "a": 300,
        "é": 30,
        None: 335,
    }
    assert targets(
        spark, MixingConfig({"a": 1}, budget=2), {"a": 10, "b": 90, "c": 0}
    ) == {"a": 30, "b": 0, "c": 0}


def test_mix_sources_matches_weighted_pareto_sample(spark, data_dir):
    allocations = mix_sources(spark, data_dir).collect()
    rates = {row.source: row.target / row.source_size for row in allocations}
    docs_by_source = defaultdict(list)
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(MIXING_CONFIG.seed), document_key("source")), 12
    )
    for row in (
        read_table(spark, data_dir, "documents").withColumn("bits", hash_bits).collect()
    ):
        docs_by_source[row.source].append(
            (row.doc_id, re.findall(WORD_PATTERN, row.text), (row.bits + 0.5) / 2**52)
        )

    def sample_ids(tilt):
        return set().union(
            *(
                pareto_sample(docs_by_source[source], rate, tilt)
                for source, rate in rates.items()
            )
        )

    actual = {row.doc_id for row in allocations if row.copies > rates[row.source]}
    assert actual == sample_ids(MIXING_CONFIG.tilt)
    assert len(actual - sample_ids(0)) > 0.05 * len(actual)


def test_scales_to_100k_sources(spark):
    docs = spark.range(600_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(1 + id DIV 100000)) AS text",
        "format_string('%05d', id % 100000) AS source",
    )
    by_source = (
        allocate_copies(docs, MIXING_CONFIG)
        .groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"))
    )
    actual = by_source.selectExpr(
        "int(source) % 3 AS turn", "round(target, 2)", "abs(taken - target) <= 1"
    )
    assert count_rows(actual) == {
        (0, 10.5, True): 33_334,
        (1, 21.0, True): 33_333,
        (2, 31.5, True): 33_333,
    }


def test_allocation_approximates_targets_using_full_copies_first(spark):
    docs = documents(
        spark, make_sized_documents({"hot": 1500, "mid": 300, "rare": 40, None: 260})
    )
    result = allocate_copies(docs, MIXING_CONFIG).toPandas()
    for _, source in result.groupby("source", dropna=False):
        target = source.target.iloc[0]
        size = source["size"].sum()
        assert source.taken.sum() == pytest.approx(target, rel=0.01)
        assert set(source.copies) <= {target // size, -(-target // size)}
    assert result.copies.max() == 3
    assert count_rows(
        allocate_copies(docs.repartition(7), MIXING_CONFIG), "doc_id", "taken"
    ) == Counter(zip(result.doc_id, result.taken))


def test_samples_have_fixed_size_and_match_inclusion_probabilities(spark):
    docs = documents(spark, [(doc_id, "ten words " * 5) for doc_id in range(6000)])
    samples = []
    for seed in 1, 2:
        config = MixingConfig(
            {"web": 1},
            budget=0.5,
            preference=lambda size: F.col("doc_id") % 2,
            seed=seed,
        )
        result = allocate_copies(docs, config).toPandas()
        assert result.copies.sum() == 3000
        rate_by_probability = result.groupby("chance").copies.mean().to_dict()
        assert rate_by_probability == pytest.approx(
            {0.375: 0.375, 0.625: 0.625}, abs=0.025
        )
        samples.append(set(result.doc_id[result.copies > 0]))
    assert samples[0] != samples[1]


def test_edge_case_rows_are_allocated_and_mix_matches_copy_counts(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    allocations = allocate_copies(docs, MIXING_CONFIG).collect()
    expected_sizes = Counter(
        (doc_id, source, len(re.findall(WORD_PATTERN, text or "")))
        for doc_id, text, _, source in make_edge_case_rows()
    )
    assert (
        Counter((row.doc_id, row.source, row.size) for row in allocations)
        == expected_sizes
    )
    assert all(
        row.taken == row.size * row.copies and row.copies <= min(3, 3 * row.size)
        for row in allocations
    )
    mixed = mix_corpus(docs, MIXING_CONFIG)
    assert mixed.columns == docs.columns
    expected_copies = Counter(
        (row.doc_id, row.source) for row in allocations for _ in range(row.copies)
    )
    assert count_rows(mixed, "doc_id", "source") == expected_copies
    assert set(mixed.first()[-len(CLASHING_COLUMNS) :]) == {"mine"}


def test_empty_input_returns_empty_mix(spark):
    assert mix_corpus(documents(spark, []), MIXING_CONFIG).count() == 0
