"""Quality classifier based on supervised subword embeddings, trained by stochastic gradient descent in NumPy.

A bounded sample of labelled documents is partitioned into shards of a few megabytes. In each epoch, every shard
runs mini-batch SGD from the broadcast model, and the resulting parameters are averaged on the executors
(Zinkevich et al., 2010). Sharding and ordering depend only on the documents and the seed, so failed tasks can be
retried safely and training is reproducible on any cluster. Scoring is map-only and needs no shuffle.
"""

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.corpus import (
    resolve_labels,
    map_text_batches,
    sample_at_most,
    text_or_empty,
)
from stationcast.llm.model_files import load_arrays, save_arrays
from stationcast.llm.subwords import Bags, HashingSettings, SubwordModel
from stationcast.models.matrices import (
    PARTIALS_SCHEMA,
    tree_reduce_partials,
    to_partial_row,
)
from stationcast.operators.lookup import join_large
from stationcast.runtime.local import broadcast_bounded
from stationcast.runtime.scratch import materialize
from stationcast.runtime.session import eager_shuffle_cleanup
from stationcast.runtime.shipping import ship_package

# Favour recall: discarding a good document costs more than keeping a borderline one.
THRESHOLD = 0.3

_BATCH_BYTES = 2 * 2**20

_MODEL_KIND = "quality classifier"


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The model is fitted on the full texts of at most ``max_examples`` labelled ids.

    In each epoch, a shard processes every mini-batch once, repeating them if needed to reach ``min_steps`` steps.
    Both learning rates decay linearly to 0. ``vector_rate`` is high because each embedding contributes only a
    small fraction of a text's mean vector.
    """

    hashing: HashingSettings = HashingSettings()
    dimensions: int = 8
    max_examples: int = 10_000
    epochs: int = 3
    batch_size: int = 8
    min_steps: int = 100
    vector_rate: float = 1500.0
    output_rate: float = 0.1
    shard_bytes: int = 2 * 2**20
    seed: int = 0


def _broadcast_model(docs: DataFrame, model: SubwordModel) -> Broadcast:
    return broadcast_bounded(
        docs.sparkSession, model, model.vectors.nbytes, "the subword vectors"
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample training examples as ``label``, ``text`` and ``draw``, a hash used for sharding and ordering."""
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    matched_labels = join_large(
        resolve_labels(labels, "quality"),
        texts.select("doc_id").distinct(),
        ["doc_id"],
        "left_semi",
    )
    sampled_labels = F.broadcast(
        sample_at_most(
            materialize(matched_labels, "labels"), settings.max_examples, "doc_id"
        )
    )
    row_hash = F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("draw")
    return materialize(
        texts.join(sampled_labels, "doc_id")
        .select(row_hash, "label", "text")
        .distinct(),
        "examples",
    )


def _train_shard(
    examples: pa.Table,
    broadcast_model: Broadcast,
    settings: TrainingSettings,
    epoch: int,
) -> pa.Table:
    shard = examples["shard"][0].as_py()
    sorted_examples = examples.sort_by("draw").combine_chunks()
    batches = [
        (
            Bags.of(batch["text"], settings.hashing),
            np.asarray(batch["label"]).astype(int),
        )
        for batch in sorted_examples.to_batches(settings.batch_size)
    ]
    model = SubwordModel(
        settings.hashing,
        **{
            name: array.copy()
            for name, array in broadcast_model.value.parameters.items()
        },
    )
    n_steps = max(len(batches), settings.min_steps)
    for step, index in enumerate(
        np.random.default_rng([settings.seed, epoch, shard]).permutation(n_steps)
    ):
        decay = 1 - (epoch + step / n_steps) / settings.epochs
        model.descend(
            *batches[index % len(batches)],
            decay * settings.vector_rate,
            decay * settings.output_rate,
        )
    return to_partial_row(shard, model.parameters | {"shards": 1})


def _train_epoch(
    examples: DataFrame,
    n_shards: int,
    model: SubwordModel,
    settings: TrainingSettings,
    epoch: int,
) -> SubwordModel:
    """Train a copy of ``model`` on each shard for one epoch and average the parameters."""
    broadcast_model = _broadcast_model(examples, model)
    sharded = examples.withColumn("shard", F.pmod("draw", F.lit(n_shards)).cast("int"))
    shards = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    partials = shards.applyInArrow(
        lambda rows: _train_shard(rows, broadcast_model, settings, epoch),
        PARTIALS_SCHEMA,
    )
    try:
        sums = tree_reduce_partials(partials, n_shards, model.vectors.nbytes)
    finally:
        broadcast_model.destroy()
    return SubwordModel(
        settings.hashing,
        **{name: sums[name] / sums["shards"] for name in model.parameters},
    )


def train(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> SubwordModel:
    """Fit a model to the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Null ids and null labels are ignored, duplicate rows count once, and conflicting labels resolve to 1.
    If there are no examples, returns an untrained model that scores every text 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = SubwordModel.untrained(
        settings.hashing, settings.dimensions, 2, settings.seed
    )
    with eager_shuffle_cleanup(spark):
        examples = _sample_examples(docs, labels, settings)
        total_bytes = examples.selectExpr(
            "coalesce(sum(octet_length(text) + 1), 0)"
        ).first()[0]
        if not (n_shards := math.ceil(total_bytes / settings.shard_bytes)):
            return model
        for epoch in range(settings.epochs):
            model = _train_epoch(examples, n_shards, model, settings, epoch)
    return model


def score(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that a text is good, and ``predicted``, which is 1 if ``score >= threshold``.

    Only ``text`` is read, and it is never truncated. Null is scored as an empty text, identical texts get the same
    score up to rounding, and empty input gives empty output. Existing ``score`` and ``predicted`` columns are
    overwritten; all others are preserved.
    """
    broadcast_model = _broadcast_model(docs, model)
    probability = map_text_batches(
        docs,
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)[:, 1]),
        "double",
        _BATCH_BYTES,
    )
    return docs.withColumn("score", probability).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def save(spark: SparkSession, model: SubwordModel, path: str) -> None:
    """Save a model and its feature hashing settings to a new file, so that later crawls are scored consistently."""
    save_arrays(spark, path, _MODEL_KIND, asdict(model.hashing) | model.parameters)


def load(spark: SparkSession, path: str) -> SubwordModel:
    """Load a model written by :func:`save`."""
    arrays = load_arrays(spark, path, _MODEL_KIND)
    hashing = HashingSettings(
        int(arrays.pop("buckets")), tuple(arrays.pop("ngram_lengths").tolist())
    )
    return SubwordModel(hashing, **arrays)
