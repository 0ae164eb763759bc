"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.3 contributes two guaranteed copies of every document, plus a sample of
30% of its words. The sample has a fixed size: documents are ranked by their random odds divided by their
inclusion odds, and the lowest-ranked are selected. Stratifying by document length controls the word count
almost as tightly as the document count. Within a stratum, a preference score adjusts inclusion probabilities.

Targets and sample sizes are computed as DataFrames, so there can be as many sources as documents.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.corpus import (
    document_key,
    replicate_documents,
    unique_column_name,
    text_or_empty,
    words,
)
from stationcast.llm.expressions import bind_once, record
from stationcast.operators.lookup import Lookup
from stationcast.operators.ranking import with_rank
from stationcast.runtime.local import create_small_df
from stationcast.runtime.scratch import materialize

_CLASSES_PER_DOUBLING = 4

# Preferences are scaled to integers up to this value so that their sums do not depend on row order.
_FULL_PREFERENCE = 1000

_STRATUM_COLUMNS = ["origin", "length_class"]


def prefer_varied(found: Column) -> Column:
    """Return the squared fraction of distinct words, since repetitive text is less useful for training."""
    return F.try_divide(F.size(F.array_distinct(found)), F.size(found)) ** 2


@dataclass(frozen=True)
class MixingConfig:
    """Configuration for the composition of the mixed corpus.

    ``weights`` is either a mapping from source to weight (0 if absent) or a function of the source's index.
    Sources are indexed from 0 in code point order, nulls last. They share a total of ``budget`` times the
    corpus word count. No source or document is repeated more than ``max_repeats`` times.

    ``preference`` computes a score from 0 to 1 from a document's words and any of its columns; null counts as 0.
    Within a source and length class, the inclusion probability increases linearly with this score. ``tilt``
    sets the slope: 0 samples uniformly, and 1 corresponds to the steepest slope that keeps probabilities valid.
    """

    weights: Mapping[str | None, float] | Callable[[Column], Column]
    budget: float = 1.0
    max_repeats: int = 3
    preference: Callable[[Column], Column] = prefer_varied
    tilt: float = 0.25
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.tilt < 1:
            raise ValueError(f"The tilt must lie in [0, 1), not at {self.tilt}")

    def with_targets(self, sources: DataFrame) -> DataFrame:
        """Add the ``target`` word count for each ``origin``, given its ``source_size`` in words.

        Budget that exceeds a source's cap is redistributed by weight, with one aggregation per iteration.
        """
        weighted = materialize(self._with_weights(sources), "sources")
        weight = F.col("weight")
        max_words = self.max_repeats * F.col("source_size")
        budget_words = self.budget * F.sum("source_size")
        words_per_weight = 0.0
        prev_n_capped = None
        while True:
            is_capped = words_per_weight * weight >= max_words
            capped_words = F.sum(F.when(is_capped, max_words).otherwise(0))
            uncapped_weight = F.sum(F.when(~is_capped, weight))
            n_capped, next_words_per_weight = weighted.agg(
                F.count_if(is_capped),
                F.try_divide(budget_words - capped_words, uncapped_weight),
            ).first()
            if n_capped == prev_n_capped or next_words_per_weight is None:
                return weighted.withColumn(
                    "target",
                    F.least(words_per_weight * weight, max_words.cast("double")),
                )
            prev_n_capped = n_capped
            words_per_weight = max(next_words_per_weight, words_per_weight)

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        """Add each source's ``weight``, cast to decimal so that sums do not depend on row order."""
        if callable(self.weights):
            with_sort_key = sources.withColumn(
                "order", F.struct(F.isnull("origin.source"), "origin")
            )
            indexed = with_rank(with_sort_key, [], "order", F.lit(1), "number")
            weighted = indexed.withColumn("weight", self.weights(F.col("number")))
        else:
            weight_rows = (
                ({"source": source}, float(weight))
                for source, weight in self.weights.items()
            )
            weights_df = create_small_df(
                sources.sparkSession,
                weight_rows,
                "origin struct<source: string>, weight double",
            )
            weighted = Lookup.stored(weights_df).join(
                sources, ["origin"], spread_by=["origin"]
            )
        return weighted.select(
            *sources.columns,
            F.greatest("weight", F.lit(0)).cast("decimal(28, 12)").alias("weight"),
        )


def _build_sampling_units(docs: DataFrame, config: MixingConfig) -> DataFrame:
    """Return one row per distinct document. Rows with the same id, text and source are sampled as one unit."""
    words_col = unique_column_name(docs, "words")
    preference = (
        F.least(F.greatest(config.preference(F.col(words_col)), F.lit(0.0)), F.lit(1.0))
        * _FULL_PREFERENCE
    )
    doc_stats = docs.withColumn(words_col, words(text_or_empty())).select(
        document_key("source").alias("key"),
        record(source=F.col("source").cast("string")).alias("origin"),
        F.size(words_col).cast("long").alias("size"),
        preference.cast("long").alias("preference"),
    )
    return (
        doc_stats.groupBy("key", "origin", "size")
        .agg(F.count("*").alias("repeats"), F.max("preference").alias("preference"))
        .withColumn("words", F.col("size") * F.col("repeats"))
        .withColumn(
            "length_class",
            F.floor(_CLASSES_PER_DOUBLING * F.log2(F.col("words") + 1)).cast("int"),
        )
    )


def _sample_sizes(strata: Column, fraction: Column) -> Column:
    """Compute the sample size of each length class, carrying rounding error from longer classes to shorter ones."""

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_words = acc.owed + fraction * stratum.words
        mean_words = stratum.words / stratum.units
        sample_size = F.least(
            F.greatest(F.floor(F.try_divide(target_words, mean_words) + 0.5), F.lit(0)),
            stratum.units,
        )
        return bind_once(
            sample_size,
            lambda size: record(
                owed=target_words - size * mean_words,
                sizes=F.array_append(acc.sizes, size),
            ),
        )

    return F.aggregate(
        strata,
        record(owed=F.lit(0.0), sizes=F.array().cast("array<bigint>")),
        allocate_stratum,
    ).sizes


def _build_sampling_plan(units: DataFrame, config: MixingConfig) -> Lookup:
    """Compute each stratum's guaranteed copies (``certain``), ``sample_size`` and inclusion probability coefficients."""
    strata = units.groupBy(*_STRATUM_COLUMNS).agg(
        F.count("*").alias("units"),
        F.sum("words").alias("words"),
        F.min("preference").alias("lowest"),
        F.max("preference").alias("highest"),
        (F.sum("preference") / F.count("*")).alias("usual"),
    )
    longest_first = F.sort_array(
        F.collect_list(F.struct(*strata.drop("origin").columns)), asc=False
    )
    sources = strata.groupBy("origin").agg(
        F.sum("words").alias("source_size"), longest_first.alias("strata")
    )
    sample_sizes = _sample_sizes(F.col("strata"), F.col("rate") % 1)
    sized_strata = F.zip_with(
        "strata",
        sample_sizes,
        lambda stratum, size: stratum.withField("sample_size", size),
    )
    max_slope_expr = "least(try_divide(sample_size, usual - lowest), try_divide(units - sample_size, highest - usual))"
    return Lookup.computed(
        config.with_targets(sources)
        .withColumn("rate", F.expr("target / greatest(source_size, 1)"))
        .select("origin", "source_size", "target", "rate", F.inline(sized_strata))
        .selectExpr(
            "* EXCEPT (rate, words, units, lowest, highest)",
            "int(IF(words > 0, floor(rate), 0)) AS certain",
            "sample_size / units AS usual_chance",
            f"coalesce({config.tilt} * {max_slope_expr} / units, 0) AS slope",
        )
    )


def _sample_copies(docs: DataFrame, config: MixingConfig) -> DataFrame:
    """Compute the number of ``copies`` of each sampling unit.

    A stratum's inclusion probabilities sum to its sample size, which Pareto sampling requires to preserve them.
    """
    units = materialize(_build_sampling_units(docs, config), "sizes")
    units_with_plan = _build_sampling_plan(units, config).join(
        units, _STRATUM_COLUMNS, spread_by=["key"], how="inner"
    )
    inclusion_prob = F.expr("usual_chance + slope * (preference - usual)")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "key"), 12) + 0.5
    ) / 2.0**52
    odds_ratio = F.try_divide(
        uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
    )
    with_sort_key = units_with_plan.withColumns(
        {"chance": inclusion_prob, "place": record(pareto=odds_ratio, key=F.col("key"))}
    )
    ranked = with_rank(
        with_sort_key.drop("usual_chance", "slope", "usual"),
        _STRATUM_COLUMNS,
        "place",
        F.lit(1),
        "rank",
    )
    return ranked.withColumn(
        "copies", F.col("certain") + (F.col("rank") < F.col("sample_size")).cast("int")
    )


def allocate_copies(docs: DataFrame, config: MixingConfig) -> DataFrame:
    """Return the number of copies of each row in the mix, without the text.

    The output has ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, the words ``taken``,
    ``copies``, ``source`` and ``chance``, the probability of an extra sampled copy. Null is treated as a regular
    source. Documents without words are never selected, long documents are never split, and duplicate rows get
    the same number of copies. Other columns are ignored, and empty input gives empty output. The result is
    deterministic regardless of partitioning.
    """
    rows = _sample_copies(docs, config).withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    )
    taken_expr = "size * copies AS taken"
    detail_cols = ("copies", "origin.source", "chance")
    return rows.selectExpr(
        "key.id AS doc_id", "size", "source_size", "target", taken_expr, *detail_cols
    )


def mix_corpus(docs: DataFrame, config: MixingConfig) -> DataFrame:
    """Replicate each row according to :func:`allocate_copies`, preserving all columns regardless of name."""
    return replicate_documents(
        docs, document_key("source"), _sample_copies(docs, config)
    )
