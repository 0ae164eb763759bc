"""Convert raw documents to training token ids: filter toxicity, deduplicate, redact secrets, mix, and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and
``sf_dir`` is the input table directory. Every stage except the last preserves its input columns, regardless
of their names. Stages never truncate text, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from stationcast.llm import (
    mixing,
    near_duplicates,
    pieces,
    queries,
    secret_scan,
    toxicity,
)
from stationcast.llm.vocabularies import read_vocabulary
from stationcast.runtime.scratch import materialize
from stationcast.runtime.session import eager_shuffle_cleanup
from stationcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``docs`` and the training labels.

    Null or empty text is non-toxic. Classification uses only the text, so duplicate rows get the same result.
    """
    return toxicity.drop_toxic(docs, queries.read_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by 80% similarity of their five-word shingles.

    The lowest id is kept. A row with a null id or no words forms its own cluster, and duplicate rows are kept once.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars``.

    All rows are kept, including duplicates. Null or empty text is left unchanged.
    """
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights.

    A null source is treated as a regular source, and null or empty text is never sampled.
    Duplicate rows get the same number of copies.
    """
    return mixing.mix_corpus(docs, queries.MIXING_CONFIG)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its sampled ``piece_ids``, overwriting any existing column of that name.

    Each copy of a document is sampled independently. Null text yields null, and empty text yields an empty array.
    """
    return pieces.encode_copies(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    # Fail fast if the vocabulary is missing, rather than after four stages.
    read_vocabulary(pieces.SamplingSettings.model)
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
