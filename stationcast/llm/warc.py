"""Read and write web archives in the ``.warc.zst`` format: a Zstandard dictionary, then one frame per WARC record.

Separate frames allow random access to records, and the dictionary offsets the poor compression of small
frames. Executors read and write the files directly through Arrow file systems. A manifest table committed
by Spark lists the completed files, so orphaned files from failed task attempts are never read.
"""

import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.llm.corpus import sample_at_most
from stationcast.llm.task_folders import TaskFolder
from stationcast.operators.lookup import Lookup
from stationcast.runtime.shipping import ship_package
from stationcast.sources.tables import table_path

# A skippable frame starts with its magic number and length; this magic number identifies the dictionary frame.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
_BATCH_BYTES = 8 * 2**20

_MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Writer settings. The dictionary is trained on up to ``sample_records`` records truncated to ``sample_bytes``."""

    min_revisit_bytes: int = 100
    archive_bytes: int = 256 * 2**20
    level: int = 3
    dictionary_bytes: int = 110 * 2**10
    sample_records: int = 2000
    sample_bytes: int = 8 * 2**10


def _record_id(page_id: int | None, digest: str) -> str:
    """Derive a record id from the page id and payload digest, or generate a random one if the page has no id.

    Deterministic ids let a revisit record reference a response in another task's file.
    """
    record_uuid = (
        uuid.uuid4()
        if page_id is None
        else uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{digest}")
    )
    return f"<{record_uuid.urn}>"


def _format_record(page: dict[str, Any], date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else page["payload"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _PLACEHOLDER_URL, safe=_PRINTABLE),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["refers_to"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join((b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"))


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_records(stream: BinaryIO, archive: str) -> Iterator[dict[str, Any]]:
    while version := stream.readline():
        fields = _read_fields(stream)
        block = io.BytesIO(stream.read(int(fields.get("content-length", 0))))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{archive} holds a broken record")
        http_fields = _read_fields(block)
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        payload = block.read() if fields["warc-type"] == "response" else None
        if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"Record {fields['warc-record-id']} of {archive} does not match its digest"
            )
        yield {
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": (
                None
                if fields["warc-target-uri"] == _PLACEHOLDER_URL
                else fields["warc-target-uri"]
            ),
            "record_type": fields["warc-type"],
            "refers_to": (
                int(fields["refers-to-page-id"])
                if "refers-to-page-id" in fields
                else None
            ),
            "payload_bytes": int(http_fields["content-length"]),
            "payload_digest": digest,
            "payload": payload,
            "archive": archive,
        }


def _train_dictionary(
    records: DataFrame, date: str, settings: ArchiveSettings
) -> bytes:
    truncated = records.withColumns(
        {
            name: F.substring(name, 1, settings.sample_bytes)
            for name in ("payload", "url")
        }
    )
    sample = (
        sample_at_most(truncated, settings.sample_records, "page_id")
        .toArrow()
        .to_pylist()
    )
    if not sample:
        return b""
    # Dictionary training fails with too few samples, so repeat the records of a very small crawl.
    examples = [_format_record(page, date) for page in sample] * -(-16 // len(sample))
    return zstandard.train_dictionary(
        settings.dictionary_bytes, examples, k=512, d=8, level=settings.level
    ).as_bytes()


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    folder: TaskFolder,
    dictionary: bytes,
    date: str,
    settings: ArchiveSettings,
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        settings.level, compression_dict, write_checksum=True
    )
    frames = (
        compressor.compress(_format_record(page, date))
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_frame in frames:
        name = f"{uuid.uuid4().hex}.warc.zst"
        n_records = 0
        filesystem, path = folder.locate(name)
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=2**20
        ) as stream:
            n_bytes = stream.write(
                _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary
            )
            for frame in chain([first_frame], frames):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(frame)
                if n_bytes >= settings.archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as a
    response, even if its row is repeated, and the others as revisit records that refer to it. A null ``html``
    is an empty payload. A page without an id can be a revisit but never the target of one, and a missing
    url is written as ``about:invalid``. Other columns are ignored. Empty input produces no archives.
    Fails if the folder already has a manifest.
    """
    spark = pages.sparkSession
    output_folder = TaskFolder.of(pages.sparkSession, folder)
    ship_package(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).selectExpr("*", "octet_length(payload) AS size", "sha2(payload, 256) AS digest")
    canonical_ids = Lookup.computed(
        payloads.where(F.col("size") >= settings.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.when(F.count("*") > 1, F.min("page_id")).alias("refers_to"))
        .dropna()
    )
    records = canonical_ids.join(payloads, ["digest"], spread_by=["page_id", "url"])
    records = records.withColumn("refers_to", F.nullif("refers_to", "page_id"))

    dictionary = _train_dictionary(
        payloads.withColumn("refers_to", F.lit(None).cast("long")), date, settings
    )
    write = partial(
        _write_partition,
        folder=output_folder,
        dictionary=dictionary,
        date=date,
        settings=settings,
    )
    records.mapInArrow(write, _MANIFEST_SCHEMA).write.mode("errorifexists").parquet(
        table_path(folder, "manifest")
    )
    return _read_manifest(spark, folder)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(table_path(folder, "manifest"))


def _read_archive(folder: TaskFolder, archive: str) -> Iterator[dict[str, Any]]:
    filesystem, path = folder.locate(archive)
    with filesystem.open_input_stream(path, compression=None) as stream:
        magic, length = _FRAME_HEADER.unpack(stream.read(_FRAME_HEADER.size))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{archive} does not start with a dictionary")
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(stream.read(length))
        )
        reader = io.BufferedReader(
            decompressor.stream_reader(stream, read_across_frames=True)
        )
        yield from _parse_records(reader, archive)


def _read_partition(
    batches: Iterable[pa.RecordBatch], folder: TaskFolder
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        buffer, buffer_bytes, n_records = [], 0, 0
        for record in _read_archive(folder, entry["archive"]):
            buffer.append(record)
            buffer_bytes = buffer_bytes + record["payload_bytes"] + 1024
            n_records = n_records + 1
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffer_bytes = [], 0
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['archive']} holds {n_records} of its {entry['n_records']} records"
            )
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record written by :func:`write_archives`. Files are streamed; corruption raises an error.

    ``payload_bytes`` and ``payload_digest`` describe the full payload; ``payload`` is null for a revisit.
    Spaces, control characters and non-ASCII characters in a url are returned percent-encoded.
    """
    ship_package(spark)
    manifest = _read_manifest(spark, folder)
    n_archives, n_bytes = manifest.selectExpr(
        "count(*)", "coalesce(sum(n_bytes), 0)"
    ).first()
    n_partitions = min(
        n_archives, max(spark.sparkContext.defaultParallelism, n_bytes // _BATCH_BYTES)
    )
    read = partial(_read_partition, folder=TaskFolder.of(spark, folder))
    return manifest.repartition(max(n_partitions, 1)).mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )
