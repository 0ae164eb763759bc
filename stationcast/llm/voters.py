"""Weak labelling functions for toxicity: lexicons and regexes, hand-written or mined from a small labelled set."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.arrays import to_list_array, lengths_to_offsets
from stationcast.llm.corpus import (
    document_key,
    map_text_batches,
    sample_at_most,
    text_or_empty,
)
from stationcast.llm.expressions import record
from stationcast.llm.near_duplicates import (
    SimilaritySettings,
    sketch_documents,
    with_lsh_buckets,
)
from stationcast.runtime.scratch import materialize

CLEAN, ABSTAIN, TOXIC = range(3)

# Allowed stem lengths. A term ending in "*" is a stem and matches every word with that prefix.
STEM_LENGTHS = range(4, 9)

# Number of cross-validation folds. Each labelled text is scored with lexicons mined from the other folds.
NUM_FOLDS = 4

_LETTER = r"\p{L}\p{M}"
_BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Voter:
    """A labelling function that counts lowercased words in ``terms``, or matches of an RE2 ``pattern``.

    Votes toxic when there are at least ``min_hits`` hits and they make up at least ``min_share`` of the words, so
    a text is not flagged just for being long. Otherwise votes clean up to a quarter of that share, and abstains
    above it.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    min_hits: int = 2
    min_share: float = 0.005

    def vote(self, hits: Column, n_words: Column) -> Column:
        threshold = self.min_share * n_words
        is_toxic = (hits >= self.min_hits) & (hits >= threshold)
        return (
            F.when(is_toxic, TOXIC)
            .when(4 * hits <= threshold, CLEAN)
            .otherwise(ABSTAIN)
        )


def _split_terms(terms: str) -> tuple[str, ...]:
    return tuple(terms.split())


# Covers common English abuse, offensive emoji and censored words in any script. Other terms are mined from labels.
SEED_VOTERS = (
    Voter(
        "insults",
        _split_terms(
            "clown cretin* dumb dumbass fool idiot* imbecil* jerk loser losers moron* stupid"
        ),
    ),
    Voter(
        "contempt",
        _split_terms(
            "disgusting filth* garbage pathetic scum* subhuman trash vermin vile worthless"
        ),
    ),
    Voter(
        "profanity",
        _split_terms(
            "asshole* bastard* bitch* bullshit* fuck* shit shitty slut* whore*"
        ),
    ),
    Voter(
        "attacks",
        pattern=r"(?i)\byou(?:'re| are)?(?: an?| so)? (?:idiot|loser|moron|stupid)\b",
        min_hits=1,
    ),
    Voter(
        "threats",
        pattern=r"(?i)\b(?:i(?:'ll| will) (?:hurt|kill) you|kill yourself|go die)\b",
        min_hits=1,
    ),
    Voter(
        "masked",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|[i1]d[i1]0t|m0r[o0]n)",
        min_hits=1,
    ),
    Voter("starred", pattern=r"\pL[*#]{2,}\pL|[🖕🤬]"),
)


def _count_batch_hits(texts: pa.Array, voters: Sequence[Voter]) -> pa.Array:
    """Count words and per-voter hits in each text. Only distinct tokens are lowercased, split and looked up."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    token_words = pc.split_pattern_regex(
        pc.utf8_lower(encoded.dictionary), f"[^{_LETTER}]+"
    )
    words = token_words.flatten()
    token_ids = token_words.value_parent_indices().to_numpy()
    prefixes = [pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS]

    def match_terms(terms: Sequence[str], indices: np.ndarray) -> np.ndarray:
        stems = pa.array(
            [term.removesuffix("*") for term in terms if term.endswith("*")], words.type
        )
        is_exact = pc.is_in(words.take(indices), pa.array(terms, words.type))
        return np.asarray(
            reduce(
                pc.or_,
                (pc.is_in(prefix.take(indices), stems) for prefix in prefixes),
                is_exact,
            )
        )

    matches = np.flatnonzero(
        match_terms(
            [term for voter in voters for term in voter.terms], np.arange(len(words))
        )
    )
    codes = encoded.indices.to_numpy()
    hit_positions = np.flatnonzero(np.isin(codes, token_ids[matches], kind="table"))
    row_indices = np.searchsorted(offsets, hit_positions, "right") - 1
    hits = np.zeros((len(texts), len(voters)), np.int32)
    for i, voter in enumerate(voters):
        if voter.pattern:
            hits[:, i] = pc.count_substring_regex(texts, voter.pattern)
        else:
            token_hits = np.bincount(
                token_ids[matches[match_terms(voter.terms, matches)]],
                minlength=len(encoded.dictionary),
            )
            hits[:, i] = np.bincount(
                row_indices, token_hits[codes[hit_positions]], len(texts)
            )
    matches = to_list_array(hits.ravel(), len(voters) * np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [tokens.value_lengths(), matches], ["n_words", "hits"]
    )


def hits_in_text(docs: DataFrame, voters: Sequence[Voter]) -> Column:
    """Return a struct column with ``n_words`` and the per-voter ``hits`` over each row's full text."""
    return map_text_batches(
        docs,
        partial(_count_batch_hits, voters=tuple(voters)),
        "n_words int, hits array<int>",
        _BATCH_BYTES,
    )


def count_hits(
    docs: DataFrame, voters: Sequence[Voter], keep: Sequence[str] = ()
) -> DataFrame:
    """Return each document's ``key``, the ``keep`` columns and the fields of :func:`hits_in_text`."""
    hits_df = docs.select(
        document_key().alias("key"), *keep, hits_in_text(docs, voters).alias("found")
    )
    return hits_df.select("key", *keep, "found.*")


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids and materialize ``doc_id``, ``text``, ``label`` and ``fold``."""
    sampled_labels = F.broadcast(sample_at_most(labels, max_examples, "doc_id"))
    texts = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(sampled_labels, "doc_id")
        .distinct()
    )
    return materialize(
        texts.withColumn("fold", F.pmod(F.hash("text"), F.lit(NUM_FOLDS))), "examples"
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, keeping the examples that have the smallest key in all of their LSH buckets.

    Duplicates would make every word of a repeated text look predictive.
    """
    settings = SimilaritySettings(bands=8, band_registers=3)
    min_keys = (
        with_lsh_buckets(sketch_documents(examples, settings), settings)
        .groupBy("bucket")
        .agg(F.min("key").alias("key"))
    )
    retained_keys = (
        min_keys.groupBy("key").count().filter(F.col("count") == settings.bands)
    )
    return examples.join(
        F.broadcast(retained_keys), document_key() == retained_keys.key, "left_semi"
    )


def mine_voters(examples: DataFrame) -> list[list[Voter]]:
    """Mine lexicons of the words and stems associated with toxic texts in the output of :func:`sample_examples`.

    Returns ``NUM_FOLDS + 1`` lists with the same voter names: one per held-out fold, then one mined from all folds.
    Terms are scored by the log-likelihood ratio of their occurrences against the base rate, which is the fraction
    of all word occurrences that are in toxic texts.
    """
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(f"[{_LETTER}]+"), 0)
    )
    occurrences = _deduplicate_examples(examples).select(
        "label", "fold", F.explode(distinct_words).alias("word")
    )
    fold_filters = [F.col("fold") != held_out for held_out in range(NUM_FOLDS + 1)]
    counts = (
        record(toxic=F.count_if(is_train & F.col("label")), uses=F.count_if(is_train))
        for is_train in fold_filters
    )
    word_counts = materialize(
        occurrences.groupBy("word").agg(F.array(*counts).alias("counts")), "words"
    )
    base_rate = word_counts.selectExpr(
        f"try_divide(sum(counts[{NUM_FOLDS}].toxic), sum(counts[{NUM_FOLDS}].uses))"
    ).first()[0]
    if base_rate in (None, 0, 1):
        return [[] for _ in fold_filters]

    stems = (
        F.when(F.length("word") >= length, F.expr(f"left(word, {length}) || '*'"))
        for length in STEM_LENGTHS
    )
    sums_template = "struct(sum({0}.toxic) AS toxic, sum({0}.uses) AS uses, count_if({0}.toxic > 0) AS words)"
    llr_expr = f"toxic * ln(share / {base_rate}) + coalesce((uses - toxic) * ln((1 - share) / {1 - base_rate}), 0)"
    name_expr = "IF(evidence >= 14, 'sure', 'likely') || IF(endswith(term, '*'), '_stems', '_words') AS name"
    terms = (
        word_counts.select(
            "counts", F.explode(F.array_compact(F.array("word", *stems))).alias("term")
        )
        .groupBy("term")
        .agg(
            F.array(
                *(
                    F.expr(sums_template.format(f"counts[{fold}]"))
                    for fold in range(len(fold_filters))
                )
            ).alias("sums")
        )
        .selectExpr("term", "posexplode(sums) AS (panel, own)")
        .selectExpr(
            "term", "panel", "own.*", "try_divide(own.toxic, own.uses) AS share"
        )
        .withColumn("evidence", F.expr(llr_expr))
        .filter(
            f"share >= {(1 + base_rate) / 2} AND evidence >= 6 AND (words >= 3 OR NOT endswith(term, '*'))"
        )
        .selectExpr(name_expr, "panel", "term")
    )
    lexicons: dict[str, list[list[str]]] = {}
    for name, fold, term in sorted(terms.collect()):
        lexicons.setdefault(name, [[] for _ in fold_filters])[fold].append(term)
    return [
        [Voter(name, tuple(fold_terms[fold])) for name, fold_terms in lexicons.items()]
        for fold in range(len(fold_filters))
    ]
