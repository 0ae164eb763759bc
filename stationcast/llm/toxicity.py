"""Toxicity scoring with weak supervision (Ratner et al., 2017).

Lexicon and pattern voters (labelling functions) scan every text once. A label model estimates their
accuracies and correlations from the whole corpus and assigns every document a posterior label. A logistic
regression on the voters' raw hit counts is trained on these soft labels, and its score is a column
expression. Manual labels are used only to mine lexicons and anchor the label model; scoring depends on
the text alone. To avoid leakage, a lexicon is never evaluated on the labels it was mined from.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.corpus import resolve_labels, sample_at_most
from stationcast.llm.label_model import LabelModel
from stationcast.llm.voters import (
    SEED_VOTERS,
    Voter,
    count_hits,
    sample_examples,
    hits_in_text,
    mine_voters,
)
from stationcast.operators.reshape import union_all
from stationcast.runtime.local import collect_bounded, create_small_df
from stationcast.runtime.scratch import materialize

THRESHOLD = 0.5

# The most patterns that twelve voters can produce. Larger voter sets are rejected if they exceed it.
MAX_VOTE_PATTERNS = 3**12

_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class SupervisionSettings:
    """Lexicons are mined from at most ``max_examples`` labelled documents, and the classifier is fitted on at
    most ``max_training_rows`` documents with posterior labels. The label model uses all documents.
    """

    voters: Sequence[Voter] = SEED_VOTERS
    max_examples: int = 30_000
    max_training_rows: int = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    voters: tuple[Voter, ...]
    label_model: LabelModel
    coefficients: tuple[float, ...]
    intercept: float

    def score(self, hit_stats: Column) -> Column:
        """Return a text's toxicity score, given its :func:`hits_in_text` for this model's voters."""
        features = _features(self.voters, hit_stats)
        terms = (
            weight * feature
            for weight, feature in zip(self.coefficients, features, strict=True)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def _features(voters: Sequence[Voter], hit_stats: Column) -> list[Column]:
    """Build two features per voter: a multiple-hit indicator and a hit density.

    Both saturate, since additional abusive terms do not keep increasing confidence.
    """
    hits = [hit_stats.hits[index] for index in range(len(voters))]
    densities = (count / (count + hit_stats.n_words / 100 + 1) for count in hits)
    return [*((count > 1).cast("double") for count in hits), *densities]


def _compute_votes(voters: Sequence[Voter]) -> Column:
    return F.array(
        *(
            voter.vote(F.col("hits")[index], F.col("n_words"))
            for index, voter in enumerate(voters)
        )
    )


def _fit_label_model(
    corpus_votes: DataFrame, labelled_votes: DataFrame, n_voters: int
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``posterior`` of each observed ``votes`` pattern.

    Only ``labelled_votes`` has a ``label`` column.
    """
    by_pattern = union_all(
        [corpus_votes.select("votes"), labelled_votes.select("votes", "label")]
    ).groupBy("votes")
    label_counts = F.array(
        *(F.count_if(F.col("label").eqNullSafe(value)) for value in (None, False, True))
    )
    rows = sorted(
        collect_bounded(
            by_pattern.agg(label_counts.alias("kinds")),
            MAX_VOTE_PATTERNS,
            "patterns of votes",
        )
    )
    patterns = np.array([row.votes for row in rows], int).reshape(-1, n_voters)
    counts = np.array([row.kinds for row in rows], float).reshape(-1, 3)
    model = LabelModel.fit(patterns, counts[:, 0], counts[:, 1:])
    posteriors = model.posterior(patterns).clip(_MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    posterior_rows = zip(patterns.tolist(), posteriors.tolist(), strict=True)
    return model, create_small_df(
        corpus_votes.sparkSession, posterior_rows, "votes array<int>, posterior double"
    )


def _fit_classifier(
    examples: DataFrame, voters: Sequence[Voter]
) -> tuple[tuple[float, ...], float]:
    """Fit a logistic regression on soft labels and return its coefficients and intercept.

    To minimize the expected loss, each example is weighted ``posterior`` as toxic and ``1 - posterior`` as non-toxic.
    """
    aggregated = examples.groupBy("hits", "n_words", "posterior").count()
    example_counts = materialize(
        aggregated.coalesce(1).sortWithinPartitions("hits", "n_words"), "posteriors"
    )
    features = _features(voters, F.struct("n_words", "hits"))
    if example_counts.isEmpty():
        return (0.0,) * len(features), math.log(_MIN_PROBABILITY)
    weighted_labels_expr = "stack(2, 1D, count * posterior, 0D, count * (1 - posterior)) AS (label, weight)"
    training_rows = example_counts.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr(weighted_labels_expr),
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1e-5, standardization=False, maxIter=50
    ).fit(training_rows)
    return tuple(model.coefficients.toArray().tolist()), model.intercept


def _with_combined_voter(voters: Sequence[Voter]) -> list[Voter]:
    return [
        *voters,
        Voter("all_lexicons", tuple(term for voter in voters for term in voter.terms)),
    ]


def train(
    docs: DataFrame,
    labels: DataFrame,
    supervision: SupervisionSettings = SupervisionSettings(),
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model to a corpus and return it with the corpus's materialized hit counts, ready for scoring.

    ``labels`` has columns ``doc_id`` and ``toxic``. If it is empty, the predefined voters are the only supervision.
    """
    labelled = sample_examples(
        docs,
        materialize(resolve_labels(labels, "toxic"), "labels"),
        supervision.max_examples,
    )
    *out_of_fold_voters, voters = (
        _with_combined_voter([*supervision.voters, *mined])
        for mined in mine_voters(labelled)
    )
    fold_hits = (
        count_hits(labelled.filter(F.col("fold") == fold), fold_voters, ["label"])
        for fold, fold_voters in enumerate(out_of_fold_voters)
    )
    hit_counts = materialize(count_hits(docs, voters), "hits")
    corpus_votes, labelled_votes = (
        df.withColumn("votes", _compute_votes(voters))
        for df in (hit_counts, union_all(fold_hits))
    )
    label_model, posteriors = _fit_label_model(
        corpus_votes, labelled_votes, len(voters)
    )
    examples = sample_at_most(corpus_votes, supervision.max_training_rows, "key").join(
        F.broadcast(posteriors), "votes"
    )
    return (
        ToxicityModel(tuple(voters), label_model, *_fit_classifier(examples, voters)),
        hit_counts,
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    supervision: SupervisionSettings = SupervisionSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= THRESHOLD``) for every row.

    Texts are not truncated. Identical texts get identical scores, and null or empty texts score the same as any text
    with no voter hits. Other columns are ignored, and empty input produces empty output.
    """
    model, hit_counts = train(docs, labels, supervision)
    scored = hit_counts.withColumn("score", model.score(F.struct("n_words", "hits")))
    return scored.selectExpr(
        "key.id AS doc_id", "score", f"int(score >= {THRESHOLD}) AS predicted"
    )


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    supervision: SupervisionSettings = SupervisionSettings(),
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts to be toxic, preserving all columns regardless of name.

    The fitted model is applied as a filter, so the texts are not shuffled.
    """
    model, _ = train(docs, labels, supervision)
    return docs.filter(model.score(hits_in_text(docs, model.voters)) < THRESHOLD)
