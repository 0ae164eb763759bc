import hashlib
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from stationcast.llm import task_folders, warc
from stationcast.runtime.local import create_small_df
from tests.llm.corpora import random_text, count_rows, with_clashing_columns


def pages(spark, rows):
    return create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(2)


def make_site_pages(spark):
    template = f"<html><nav>{random_text('menu', 150)}</nav><p>{{}}</p></html>"
    return pages(
        spark,
        [
            (n, f"https://site.test/{n}", template.format(random_text(n, 20)))
            for n in range(300)
        ],
    )


@pytest.mark.parametrize("plan", ["spark", "as_if_huge"])
def test_records_round_trip_and_large_duplicates_become_revisit_records(
    spark, tmp_path, plan, request
):
    request.getfixturevalue(plan)
    # The third payload is crafted to look like a WARC record boundary.
    large = "é" * 50
    small = "x" * 99
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    cases = [
        *((page_id, large, 3) for page_id in (*range(20, 120), None)),
        *((page_id, large, None) for page_id in (3, 3)),
        *(
            (page_id, html, None)
            for page_id, html in enumerate(
                [small, small, fake_boundary, None, "", random_text(0, 300_000)], 4
            )
        ),
        (None, None, None),
    ]
    rows = [
        (page_id, None if page_id == 4 else "http://a.test/ü b\r\nX: y", html)
        for page_id, html, _ in cases
    ]
    folder = str(tmp_path / "with space")
    warc.write_archives(
        with_clashing_columns(pages(spark, rows)),
        folder,
        warc.ArchiveSettings(archive_bytes=3000),
    )
    expected = Counter()
    for page_id, html, original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        url = None if page_id == 4 else "http://a.test/%C3%BC%20b%0D%0AX:%20y"
        digest = hashlib.sha256(payload).hexdigest()
        expected[
            page_id,
            url,
            record_type,
            original_id,
            len(payload),
            digest,
            None if original_id else payload,
        ] += 1
    assert count_rows(warc.read_archives(spark, folder).drop("archive")) == expected


def test_archive_contains_dictionary_then_one_frame_per_record(spark, tmp_path):
    entry = warc.write_archives(make_site_pages(spark), str(tmp_path)).first()
    content = (tmp_path / entry.archive).read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    assert (magic, content[8:12], len(content)) == (
        0x184D2A5D,
        b"\x37\xa4\x30\xec",
        entry.n_bytes,
    )
    remaining, records = content[8 + dict_size :], []
    while remaining:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
        ).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(records) == entry.n_records
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"</html>\r\n\r\n")
        for record in records
    )
    assert (
        len(content) - dict_size
        < sum(len(zstandard.compress(record)) for record in records) / 2
    )


def test_read_ignores_orphan_files_and_fails_on_truncated_archive(spark, tmp_path):
    entry = warc.write_archives(make_site_pages(spark), str(tmp_path)).first()
    # Both files are corrupted on purpose.
    (tmp_path / "failed-attempt.warc.zst").write_bytes(b"half a file")
    assert warc.read_archives(spark, str(tmp_path)).count() == 300
    (tmp_path / entry.archive).write_bytes(
        (tmp_path / entry.archive).read_bytes()[:-1000]
    )
    with pytest.raises(PythonException, match=entry.archive):
        warc.read_archives(spark, str(tmp_path)).count()


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_and_all_null_crawls_round_trip(spark, tmp_path, rows):
    warc.write_archives(pages(spark, rows), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == len(rows)


def test_archive_paths_resolve_through_viewfs_mount_table(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./data", tmp_path.as_uri()
    )
    folder = "viewfs://crawl/data/my archives"
    warc.write_archives(pages(spark, [(1, "https://a.test/", "<p>hello</p>")]), folder)
    assert [
        row.payload_bytes for row in warc.read_archives(spark, folder).collect()
    ] == [12]
    assert len(list((tmp_path / "my archives").glob("*.warc.zst"))) == 1


def test_tasks_inherit_session_s3_config_and_unsupported_filesystem_is_rejected(
    spark, monkeypatch
):
    # The access key is a dummy value.
    settings = {
        "access.key": "general",
        "bucket.crawl.access.key": "made-up",
        "endpoint": "https://store.test",
    }
    for name, value in settings.items():
        spark._jsc.hadoopConfiguration().set(f"fs.s3a.{name}", value)
    folder = task_folders.TaskFolder.of(spark, "s3a://crawl/pages")
    assert folder.s3_options == {
        "access_key": "made-up",
        "endpoint_override": "https://store.test",
    }
    assert "made-up" not in repr(folder)
    monkeypatch.setattr(task_folders, "_behind_mounts", lambda session, path: path)
    with pytest.raises(ValueError, match="cannot stream"):
        warc.write_archives(pages(spark, []), "ftp://host.test/pages")
