"""SentencePiece encoding with sampled segmentations (subword regularization), and lossless decoding.

Both operations process rows independently in bounded batches, without a shuffle. Texts are not normalised.
Out-of-vocabulary characters, including a literal SentencePiece space marker, use byte fallback.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.numeric import quoted
from stationcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    split_batches,
    lengths_to_offsets,
)
from stationcast.llm.corpus import document_key, unique_column_name
from stationcast.llm.lattice import load_model, sample_pieces
from stationcast.llm.vocabularies import read_vocabulary
from stationcast.runtime.shipping import ship_package

_BATCH_BYTES = 2**20
_BATCH_IDS = 2**19


@dataclass(frozen=True)
class SamplingSettings:
    """An ``alpha`` of 0 samples segmentations uniformly; higher values favour the most likely segmentation.

    Vary ``seed``, for example by using the epoch number, to sample different segmentations.
    """

    alpha: float = 0.3
    seed: int = 0
    model: str = "piece_bpe_32k.model"


def _propagate_nulls(source: pa.Array, values: pa.Array) -> pa.Array:
    return pc.if_else(source.is_valid(), values, None) if source.null_count else values


def _encode_partition(
    batches: Iterable[pa.RecordBatch], model: bytes, alpha: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        ids = to_list_array(
            *sample_pieces(
                load_model(model), batch["text"], batch["seed"].to_numpy(), alpha
            )
        )
        yield pa.record_batch(
            {"row": batch["row"], "piece_ids": _propagate_nulls(batch["text"], ids)}
        )


def _decode_partition(
    batches: Iterable[pa.RecordBatch], model: bytes
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "piece_ids", _BATCH_IDS):
        ids = batch["piece_ids"]
        data, offsets = load_model(model).spell(ids.flatten().fill_null(-1).to_numpy())
        decoded = to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        yield batch.append_column("text", _propagate_nulls(ids, decoded))


def _with_passthrough_struct(df: DataFrame, *input_cols: Column | str) -> DataFrame:
    """Select ``input_cols`` and nest the passthrough columns in a ``row`` struct to avoid name collisions."""
    return df.select(
        F.struct(*map(quoted, df.drop("text", "piece_ids").columns)).alias("row"),
        *input_cols
    )


def encode(
    docs: DataFrame,
    settings: SamplingSettings = SamplingSettings(),
    key: str | Column = "doc_id",
) -> DataFrame:
    """Replace ``text`` with ``piece_ids``. A null text gives null, and an empty text gives an empty array.

    The ids depend only on the text, the row's ``key`` and ``settings``, not on partitioning or task retries.
    Duplicate rows therefore get identical ids, and null is a valid key. Any segmentation can be sampled,
    regardless of text length. Other columns are preserved, except that an existing ``piece_ids`` column is
    overwritten. Empty input gives empty output.
    """
    ship_package(docs.sparkSession)
    text = F.col("text").cast("string")
    # Prepend a space (SentencePiece's dummy prefix) to match how the model was trained.
    prefixed_text = F.when(text != "", F.concat(F.lit(" "), text)).otherwise(text)
    input_df = _with_passthrough_struct(
        docs,
        prefixed_text.alias("text"),
        F.xxhash64(F.lit(settings.seed), key).alias("seed"),
    )
    encode_fn = partial(
        _encode_partition, model=read_vocabulary(settings.model), alpha=settings.alpha
    )
    schema = input_df.selectExpr("row", "CAST(NULL AS array<int>) AS piece_ids").schema
    return input_df.mapInArrow(encode_fn, schema).select("row.*", "piece_ids")


def encode_copies(
    docs: DataFrame, settings: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Like :func:`encode`, but add a copy number to the key so that duplicates are segmented independently."""
    copy_col = unique_column_name(docs, "copy")
    numbered = docs.withColumn(
        copy_col,
        F.row_number().over(Window.partitionBy(document_key()).orderBy("doc_id")),
    )
    return encode(numbered, settings, F.struct("doc_id", copy_col)).drop(copy_col)


def decode(encoded: DataFrame, model: str = SamplingSettings.model) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column. A null array gives a null text.

    Control ids are skipped, invalid UTF-8 bytes are replaced with U+FFFD, and an unknown id raises an error.
    """
    ship_package(encoded.sparkSession)
    input_df = _with_passthrough_struct(encoded, "piece_ids")
    schema = input_df.selectExpr("*", "binary(NULL) AS text").schema
    decoded = input_df.mapInArrow(
        partial(_decode_partition, model=read_vocabulary(model)), schema
    )
    text_expr = "make_valid_utf8(string(if(startswith(text, x'20'), substr(text, 2), text))) AS text"
    return decoded.selectExpr("row.*", "piece_ids", text_expr)
