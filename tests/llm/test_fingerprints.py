from itertools import product

from pyspark.sql import functions as F

from stationcast.llm import fingerprints
from stationcast.runtime.local import create_small_df
from tests.llm.corpora import make_edge_case_rows, documents, with_clashing_columns


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def versions(spark, pairs):
    return create_small_df(spark, pairs, "text string, other string")


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    cases = product((1, 7, 60, 900), (0, 1, 5, 40, 700))
    pairs = [
        (lines(range(size)), lines(range(shift, size + 2 * shift)))
        for size, shift in cases
    ]
    pairs += [
        (text, other)
        for _, text, *_ in make_edge_case_rows()
        for other in (None, "word")
    ]
    diff_df = fingerprints.compare_versions(
        with_clashing_columns(versions(spark, pairs)), "other"
    )
    digests = [
        fingerprints.paragraph_digests(F.col(name)).alias(name)
        for name in ("text", "other")
    ]
    rows = diff_df.select("other_change.*", *digests).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        left, right = set(row.text), set(row.other)
        assert row.complete
        assert (sorted(row.removed), sorted(row.added)) == (
            sorted(left - right),
            sorted(right - left),
        )
        assert row.likeness == (
            len(left & right) / len(left | right) if left | right else 1
        )
        assert fingerprints.ROWS * row.width >= len(left ^ right)
    assert len({row.width for row in rows}) >= 4


def test_stored_fingerprints_decode_small_diff_of_long_text(spark):
    pairs = [
        (lines(range(5000)), lines(range(2, 5001))),
        (lines(range(5000)), lines(range(500, 5000))),
    ]
    diff_df = fingerprints.compare_versions(versions(spark, pairs), "other")
    stored_df = versions(
        spark, diff_df.select("fingerprint", "other_fingerprint").collect()
    )
    assert all(
        len(fingerprint) < 1100 for row in stored_df.collect() for fingerprint in row
    )
    difference = fingerprints.subtract_sketches(
        *(fingerprints.deserialize_sketch(F.col(name)) for name in ("text", "other"))
    )
    small_diff, large_diff = (
        row.found
        for row in stored_df.select(
            fingerprints.decode_difference(difference).alias("found")
        ).collect()
    )
    assert (small_diff.complete, len(small_diff.removed), len(small_diff.added)) == (
        True,
        2,
        1,
    )
    assert not large_diff.complete


def test_fingerprint_depends_only_on_paragraph_set(spark):
    texts = [None, "", "\n\n", "a\nb", "b\n\na\nb", "a\nc"]
    fingerprinted_df = fingerprints.fingerprint_documents(
        documents(spark, list(enumerate(texts)))
    )
    actual = dict(fingerprinted_df.select("doc_id", "fingerprint").collect())
    assert actual[0] == actual[1] == actual[2] == "0"
    assert actual[3] == actual[4] != actual[5]
    assert fingerprints.compare_versions(versions(spark, []), "other").collect() == []
