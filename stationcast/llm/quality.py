"""Quality filters whose cutoffs are calibrated to bound the false rejection rate on good documents.

Labelled documents are split in two. The training split yields a few candidate sets of cutoffs per stratum,
from lenient to strict. Each is then tested on the holdout with an exact binomial test, in that order, stopping
at the first failure (Learn then Test: Angelopoulos et al., 2021). Fixed-sequence testing controls the error rate
within a stratum, and a Bonferroni correction across strata. Everything runs as DataFrame operations in the JVM.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.corpus import (
    WORD_PATTERN,
    resolve_labels,
    unique_column_name,
    text_or_empty,
    words,
)
from stationcast.llm.expressions import sequence_to, bind_once, record
from stationcast.operators.lookup import Lookup, join_large
from stationcast.runtime.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
PHRASE_WORDS = 3

# Each rule computes a level from 0 to 100 and rejects documents whose level exceeds its cutoff.
RULES = {
    "symbols": "100 * try_divide(n_symbols, n_words)",
    "capitals": "100 * try_divide(n_capitals, word_chars)",
    "duplicate_lines": "100 * try_divide(n_dup_lines, n_lines)",
    "repeated_phrases": "100 * try_divide(n_repeat_words, n_words)",
    "long_words": "5 * try_divide(word_chars, n_words)",
    "short_words": "100 * try_divide(n_words, word_chars)",
}

# Bad documents a cutoff must reject per good document rejected. Each weight yields one candidate set of cutoffs.
TRADEOFF_WEIGHTS = (1000, 100, 10)

# Safety margin added to the levels of good documents when proposing cutoffs, to allow for unseen data.
MARGIN_LEVELS = 2

_MAX_LEVEL = 100


@dataclass(frozen=True)
class RiskGuarantee:
    """With probability ``confidence``, the rules reject at most ``risk`` of the good documents in every stratum.

    Applies to documents that pass the fixed rules, and assumes the labelled ones are a random sample of them.
    """

    risk: float = 0.05
    confidence: float = 0.95


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting, by hash first, makes duplicate n-grams adjacent."""

    def build_ngram(word: Column, start: Column) -> Column:
        parts = [word, *(tokens[start + offset] for offset in range(1, PHRASE_WORDS))]
        return record(hash=F.hash(*parts), words=F.array(*parts), start=start)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            neighbours = F.get(sorted_ngrams, index + 1), F.get(
                sorted_ngrams, index - 1
            )
            return reduce(
                or_,
                (
                    (ngram.hash == other.hash) & (ngram.words == other.words)
                    for other in neighbours
                ),
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(PHRASE_WORDS)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - (PHRASE_WORDS - 1), F.lit(0))),
        build_ngram,
    )
    return bind_once(
        bind_once(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``text_hash`` and ``base_failed`` (too few words, or too many in repeated phrases).

    Only lines containing a word are counted. A null or empty text gets all-zero counts and fails. Existing columns
    are preserved unless they share a name with an output column.
    """
    text = text_or_empty()

    def compute_counts(parts: Column) -> Column:
        return record(
            n_words=F.size(parts.words),
            word_chars=F.length(F.concat_ws("", parts.words)),
            n_symbols=F.regexp_count(text, F.lit("[#*$%&|<>]")),
            n_dup_lines=F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            n_repeat_words=_count_repeated_words(parts.words),
            n_lines=F.size(parts.lines),
            n_capitals=F.regexp_count(text, F.lit(r"\p{Lu}")),
        )

    counts_col = unique_column_name(docs, "counts")
    parts = record(
        words=words(text),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        docs.withColumn(counts_col, bind_once(parts, compute_counts))
        .withColumns(
            {name: F.col(counts_col)[name].cast("long") for name in COUNT_COLUMNS}
        )
        .withColumns(
            {"text_hash": F.xxhash64(text), "base_failed": F.expr(failure_condition)}
        )
        .drop(counts_col)
    )


def _rule_levels() -> dict[str, Column]:
    return {
        rule: F.expr(f"int(least(ceil(coalesce({level}, 0)), {_MAX_LEVEL}))")
        for rule, level in RULES.items()
    }


def _exceeds_cutoffs(cutoffs: Column) -> Column:
    return F.coalesce(
        reduce(or_, (level > cutoffs[rule] for rule, level in _rule_levels().items())),
        F.lit(False),
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        def accumulate(term: Column) -> Column:
            return record(
                term=term,
                total=F.greatest(term, acc.total)
                + F.log1p(F.exp(-F.abs(term - acc.total))),
            )

        return bind_once(
            acc.term
            + F.log((trials - k + 1) / k)
            + math.log(probability / (1 - probability)),
            accumulate,
        )

    log_pmf_zero = trials * math.log1p(-probability)
    return F.exp(
        F.aggregate(
            sequence_to(successes),
            record(term=log_pmf_zero, total=log_pmf_zero),
            add_term,
        ).total
    )


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Propose one set of cutoffs per stratum and trade-off weight. Window partitions hold only one row per level."""
    rule_levels = F.array(
        *(
            record(rule=F.lit(rule), level=level)
            for rule, level in _rule_levels().items()
        )
    )
    level_counts = (
        examples.select("stratum", "good", F.inline(rule_levels))
        .withColumn(
            "level",
            F.expr(f"if(good, least(level + {MARGIN_LEVELS}, {_MAX_LEVEL}), level)"),
        )
        .groupBy("stratum", "rule", "level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    level_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    higher_levels = level_window.rowsBetween(Window.unboundedPreceding, -1)
    midpoint = F.floor((F.col("level") + F.lag("level").over(level_window)) / 2)
    candidates = level_counts.select(
        "stratum",
        "rule",
        F.coalesce(midpoint, F.lit(_MAX_LEVEL)).cast("int").alias("cutoff"),
        *(
            F.coalesce(F.sum(label).over(higher_levels), F.lit(0)).alias(label)
            for label in ("good", "bad")
        ),
    )

    def select_best_cutoff(rule: str, weight: int) -> Column:
        gain = record(
            gain=F.col("bad") - weight * F.col("good"), cutoff=F.col("cutoff")
        )
        return F.max(F.when(F.col("rule") == rule, gain)).cutoff

    proposals = (
        record(**{rule: select_best_cutoff(rule, weight) for rule in RULES})
        for weight in TRADEOFF_WEIGHTS
    )
    return candidates.groupBy("stratum").agg(F.array(*proposals).alias("proposals"))


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    by: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Return the strictest certified ``cutoffs`` for each ``stratum``, with the holdout counts and p-value.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). Null is treated as its own stratum, and duplicate
    texts count once. Strata with too few labels to certify any cutoffs are omitted.
    """
    passed = metrics.filter(~F.col("base_failed"))
    projected = passed.select(
        "doc_id", "text_hash", record(value=F.col(by)).alias("stratum"), *COUNT_COLUMNS
    )
    labelled = join_large(projected, resolve_labels(labels, "quality"), ["doc_id"])
    deduplicated = labelled.groupBy("stratum", "text_hash", *COUNT_COLUMNS).agg(
        F.max("label").alias("good")
    )
    examples = materialize(deduplicated, "labelled")
    is_held_out = F.pmod("text_hash", F.lit(3)) > 0

    proposals = Lookup.computed(_propose_cutoffs(examples.filter(~is_held_out)))
    corrected_alpha = (1 - guarantee.confidence) / max(proposals.table.count(), 1)
    test_results = (
        proposals.join(
            examples.filter(is_held_out & F.col("good")),
            ["stratum"],
            spread_by=["text_hash"],
            how="inner",
        )
        .select(
            "stratum",
            *COUNT_COLUMNS,
            F.posexplode("proposals").alias("step", "cutoffs"),
        )
        .groupBy("stratum", "step", "cutoffs")
        .agg(
            F.count("*").alias("n_good"),
            F.count_if(_exceeds_cutoffs(F.col("cutoffs"))).alias("n_rejected"),
        )
        .withColumn(
            "p_value",
            binomial_cdf(F.col("n_rejected"), F.col("n_good"), guarantee.risk),
        )
        .withColumn(
            "worst_so_far",
            F.max("p_value").over(Window.partitionBy("stratum").orderBy("step")),
        )
    )
    strictest = F.max_by(
        F.struct("cutoffs", "n_good", "n_rejected", "p_value"), "step"
    ).alias("strictest")
    certified = test_results.filter(F.col("worst_so_far") <= corrected_alpha)
    return certified.groupBy("stratum").agg(strictest).select("stratum", "strictest.*")


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, by: str = "lang"
) -> DataFrame:
    """Add the ``kept`` flag. Strata without cutoffs use only the fixed rules; a level equal to its cutoff passes."""
    join_key = unique_column_name(metrics, "stratum")
    cutoffs_col = unique_column_name(metrics, "cutoffs")
    lookup = Lookup.computed(
        cutoffs.select(
            F.col("stratum").alias(join_key), F.col("cutoffs").alias(cutoffs_col)
        )
    )
    joined = lookup.join(
        metrics.withColumn(join_key, record(value=F.col(by))),
        [join_key],
        spread_by=["doc_id", "text_hash"],
    )
    return joined.withColumn(
        "kept", ~F.col("base_failed") & ~_exceeds_cutoffs(F.col(cutoffs_col))
    ).drop(join_key, cutoffs_col)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    by: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Compute quality metrics, then calibrate and apply the cutoffs, reading each text once.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed`` and ``kept`` for every row, including duplicates.
    Rows with a null id are evaluated but cannot be labelled. Texts are never truncated. Other columns are
    ignored, and empty input gives empty output.
    """
    metrics = measure(
        docs.select("doc_id", "text", F.col(by).cast("string").alias("stratum"))
    ).drop("text")
    materialized = materialize(metrics, "measured")
    evaluated = apply_cutoffs(
        materialized,
        calibrate_cutoffs(materialized, labels, "stratum", guarantee),
        "stratum",
    )
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")
