"""Document helpers shared by the operators: word tokenization, document keys and labels."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.arrays import split_batches
from stationcast.runtime.shipping import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<id: bigint, content: bigint>"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int,
) -> Column:
    """Return a column computed by applying ``batch_fn`` to batches of about ``batch_bytes`` of text.

    Texts are never split across batches, and nulls are treated as empty.
    """
    ship_package(docs.sparkSession)

    def apply_in_batches(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        return (
            batch_fn(batch["text"])
            for batch in split_batches(batches, "text", batch_bytes)
        )

    return F.arrow_udf(apply_in_batches, result_type)(text_or_empty())


def document_key(*extra_cols: Column | str) -> Column:
    """Build a row key that tolerates null or duplicate ids. Rows with the same id, text and ``extra_cols`` share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(text_or_empty(), *extra_cols).alias("content"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def replicate_documents(
    docs: DataFrame, join_key: Column, copy_counts_df: DataFrame
) -> DataFrame:
    """Replicate each row of ``docs`` according to ``copy_counts_df`` (``key``, ``copies``), dropping unmatched rows."""
    temp_col = unique_column_name(docs, "decision")
    selected_df = copy_counts_df.filter("copies > 0").select(
        F.struct("key", "copies").alias(temp_col)
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the texts.
    joined_df = docs.join(
        selected_df.hint("shuffle_hash"), join_key == F.col(f"{temp_col}.key")
    )
    return joined_df.withColumn(
        temp_col, F.explode(F.sequence(F.lit(1), f"{temp_col}.copies"))
    ).drop(temp_col)


def resolve_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``. Nulls are ignored, and conflicting labels resolve to positive (1)."""
    non_null_df = labels.select(
        F.col("doc_id").cast("long"), (F.col(column).cast("int") == 1).alias("label")
    ).dropna()
    return non_null_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_at_most(df: DataFrame, max_rows: int, *key_cols: Column | str) -> DataFrame:
    """Return a deterministic sample for model fitting: the ``max_rows`` rows with the smallest hashes of ``key_cols``.

    The input is prefiltered to about twice ``max_rows`` to keep the final sort small.
    """
    uniform_hash = F.xxhash64(F.lit("sample"), *key_cols) / 2.0**64 + 0.5
    return (
        df.filter(uniform_hash <= 2 * max_rows / max(df.count(), 1))
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
