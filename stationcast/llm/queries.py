"""Jobs that run each operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm import (
    fingerprints,
    mixing,
    near_duplicates,
    packing,
    periodic_runs,
    pieces,
    quality,
    quality_classifier,
    secret_scan,
    substrings,
    toxicity,
    warc,
    whitening,
)
from stationcast.sources.tables import Output, read_table, table_path


def rotating_weights(number: Column) -> Column:
    return number % 3 + 1


MIXING_CONFIG = mixing.MixingConfig(rotating_weights, tilt=0.9)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def pack_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as packed training sequences of 2,048 token ids, and read them back."""
    path = table_path(Output(spark, output_dir).folder, "sequences")
    return packing.write_packed(read_table(spark, data_dir, "documents"), path)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words allocated to each document in a corpus-sized mix, with source weights cycling 1, 2, 3."""
    return mixing.allocate_copies(
        read_table(spark, data_dir, "documents"), MIXING_CONFIG
    )


def fingerprint_documents(
    spark: SparkSession, data_dir: str, width: int = 32
) -> DataFrame:
    """Compute a fingerprint per document, which can be stored to detect changed paragraphs in later versions."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprints.fingerprint_documents(docs, width).select(
        "doc_id", "fingerprint"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remaining text."""
    return substrings.remove_repeats(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label, if any, was held out from training."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as sampled piece ids and check that decoding them restores the text."""
    texts = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "sha2(text, 256) AS text_sha256"
    )
    decoded = pieces.decode(pieces.encode(texts))
    is_lossless = "sha2(text, 256) <=> text_sha256 AS lossless"
    return decoded.selectExpr(
        "doc_id", "piece_ids", "size(piece_ids) AS n_pieces", is_lossless
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of pattern matches, and all spans as ``kind:start:end``."""

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter(
        "secrets", lambda span: span.kind != secret_scan.ENTROPY_KIND
    )
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_findings(secret_pattern.kind)
            for secret_pattern in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(_format_spans(pattern_matches), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
        count_findings(secret_scan.ENTROPY_KIND),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back and return each record's metadata."""
    archive_dir = Output(spark, output_dir).path("archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed rules and its language's certified cutoffs."""
    evaluated = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return evaluated.drop("n_lines", "n_capitals")


def classify_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its near-duplicate cluster, linking at 80% similarity of four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(
        docs, near_duplicates.SimilaritySettings(shingle_words=4)
    )


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label, if any, was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier.score(
        docs, quality_classifier.train(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def collapse_periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs, and its text with every run collapsed to a single period."""
    return periodic_runs.find_runs(read_table(spark, data_dir, "documents")).select(
        "doc_id", "runs", "collapsed"
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``whitened`` vector to each embedding, with uncorrelated components of unit variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))
