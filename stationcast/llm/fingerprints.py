"""Document fingerprints for set reconciliation: invertible Bloom lookup tables (IBLTs) of paragraph digests.

A sketch has ``ROWS`` rows of ``width`` cells. Each digest is hashed to one cell per row, and a cell stores a
count, the XOR of its digests and the XOR of their checksums. Subtracting two sketches cancels any number of
shared paragraphs, and peeling recovers the digests of the rest (Goodrich and Mitzenmacher, 2011; Eppstein
et al., 2011). Storage is sparse, so empty cells take no space. Everything is a per-row column expression
and needs no shuffle or Python worker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.corpus import text_or_empty
from stationcast.llm.expressions import sequence_to, bind_once, record

ROWS = 3

# Widths tried in order during reconciliation. Fingerprints default to the first, which decodes about 15 differences.
SKETCH_WIDTHS = tuple(8 * 4**attempt for attempt in range(14))


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's non-empty lines, or an empty array for null."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def _build_cell_entries(digests: Column, sign: int, width: Column) -> Column:
    def build_digest_entries(digest: Column) -> Column:
        indexes = (
            row * width + F.pmod(F.xxhash64(digest, width + row), width).cast("int")
            for row in range(ROWS)
        )
        return F.array(
            *(
                record(
                    place=index,
                    held=F.lit(sign),
                    digest=digest,
                    check=F.xxhash64(digest),
                )
                for index in indexes
            )
        )

    return F.flatten(F.transform(digests, build_digest_entries))


def _merge_cells(cell: Column, other: Column) -> Column:
    digest = cell.digest.bitwiseXOR(other.digest)
    checksum = cell.check.bitwiseXOR(other.check)
    return record(
        place=cell.place, held=cell.held + other.held, digest=digest, check=checksum
    )


def _cells(entries: Column) -> Column:
    """Aggregate entries by cell index (``place``) and drop cells that cancel to zero."""

    def aggregate_by_index(sorted_entries: Column) -> Column:
        def merge_run(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                sorted_entries[start],
                _merge_cells,
            )

        def merge_all_runs(bounds: Column) -> Column:
            return F.transform(
                sequence_to(F.size(bounds) - 1),
                lambda run: merge_run(bounds[run - 1], bounds[run]),
            )

        def is_run_boundary(index: Column) -> Column:
            return ~F.get(sorted_entries, index).place.eqNullSafe(
                F.get(sorted_entries, index - 1).place
            )

        return bind_once(
            F.filter(F.sequence(F.lit(0), F.size(sorted_entries)), is_run_boundary),
            merge_all_runs,
        )

    cells = bind_once(F.sort_array(entries), aggregate_by_index)
    return F.filter(
        cells, lambda cell: (cell.held != 0) | (cell.digest != 0) | (cell.check != 0)
    )


def sketch(digests: Column, width: Column | int = SKETCH_WIDTHS[0]) -> Column:
    """Build the IBLT of ``digests`` and return its non-empty cells, sorted by cell index."""
    return _cells(_build_cell_entries(digests, 1, F.lit(width)))


def subtract_sketches(left: Column, right: Column) -> Column:
    """Return the cell-wise difference of two sketches of the same width."""
    return _cells(
        F.concat(
            left, F.transform(right, lambda cell: cell.withField("held", -cell.held))
        )
    )


def decode_difference(
    difference: Column, width: Column | int = SKETCH_WIDTHS[0]
) -> Column:
    """Decode a sketch difference into ``(complete, removed, added)``.

    ``removed`` digests occur only in the left sketch and ``added`` digests only in the right. A pure cell holds
    exactly one digest, and removing that digest from its other cells may make them pure too. Peeling continues
    until the table is empty (``complete``) or no pure cell remains.
    """

    def find_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell.held == sign) & (cell.check == F.xxhash64(cell.digest)),
        )
        return F.array_distinct(pure_cells.digest)

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(decoded: Column) -> Column:
            inverse_entries = _build_cell_entries(
                decoded.removed, -1, F.lit(width)
            ), _build_cell_entries(decoded.added, 1, F.lit(width))
            next_state = record(
                cells=_cells(F.concat(state.cells, *inverse_entries)),
                removed=F.concat(state.removed, decoded.removed),
                added=F.concat(state.added, decoded.added),
                stuck=F.lit(False),
            )
            is_stuck = F.size(decoded.removed) + F.size(decoded.added) == 0
            return F.when(is_stuck, state.withField("stuck", F.lit(True))).otherwise(
                next_state
            )

        decoded = record(
            removed=find_pure_digests(state.cells, 1),
            added=find_pure_digests(state.cells, -1),
        )
        return F.when(state.stuck, state).otherwise(bind_once(decoded, remove_digests))

    def finalize(state: Column) -> Column:
        return record(
            complete=F.size(state.cells) == 0, removed=state.removed, added=state.added
        )

    def peel(cells: Column) -> Column:
        initial_state = record(
            cells=cells,
            removed=_empty_digests(),
            added=_empty_digests(),
            stuck=F.lit(False),
        )
        # Every iteration that decodes a digest empties a cell, so the cell count bounds the number of iterations.
        return F.aggregate(
            sequence_to(F.size(cells)), initial_state, peel_once, finalize
        )

    return bind_once(difference, peel)


def _empty_digests() -> Column:
    return F.array().cast("array<bigint>")


def reconcile_digests(left: Column, right: Column) -> Column:
    """Compare two digest sets using their sketches, retrying at four times the width whenever decoding fails.

    Returns a struct of ``complete``, ``removed``, ``added``, the ``width`` that succeeded and ``likeness``: the
    Jaccard similarity of the two sets, or 1 if both are empty.
    """

    def reconcile_pair(pair: Column) -> Column:
        def try_width(previous: Column, width: Column) -> Column:
            is_too_narrow = ROWS * width < F.abs(F.size(pair.left) - F.size(pair.right))
            decoded = decode_difference(
                subtract_sketches(sketch(pair.left, width), sketch(pair.right, width)),
                width,
            )
            current = bind_once(
                decoded, lambda result: result.withField("width", width)
            )
            return F.when(previous.complete | is_too_narrow, previous).otherwise(
                current
            )

        def add_similarity(result: Column) -> Column:
            jaccard = F.try_divide(
                F.size(pair.left) - F.size(result.removed),
                F.size(pair.left) + F.size(result.added),
            )
            return result.withField("likeness", F.coalesce(jaccard, F.lit(1.0)))

        initial_result = record(
            complete=F.lit(False),
            removed=_empty_digests(),
            added=_empty_digests(),
            width=F.lit(0),
        )
        return F.aggregate(
            F.lit(list(SKETCH_WIDTHS)), initial_result, try_width, add_similarity
        )

    return bind_once(record(left=left, right=right), reconcile_pair)


def serialize_sketch(cells: Column) -> Column:
    """Serialize a sketch as its cell count followed by ``,place:count:digest:checksum`` for each cell."""
    parts = F.transform(
        cells,
        lambda cell: F.concat_ws(
            ":", cell.place, cell.held, F.hex(cell.digest), F.hex(cell.check)
        ),
    )
    return bind_once(
        parts,
        lambda serialized: F.concat_ws(
            ",", F.size(serialized).cast("string"), serialized
        ),
    )


def deserialize_sketch(fingerprint: Column) -> Column:
    """Parse the output of :func:`serialize_sketch`, so that versions can be compared without their texts."""

    def parse_cell(fields: Column) -> Column:
        digest, checksum = (
            F.conv(fields[index], 16, -10).cast("long") for index in (2, 3)
        )
        return record(
            place=fields[0].cast("int"),
            held=fields[1].cast("int"),
            digest=digest,
            check=checksum,
        )

    return F.transform(
        F.regexp_extract_all(fingerprint, F.lit(",([^,]+)")),
        lambda part: bind_once(F.split(part, ":"), parse_cell),
    )


def fingerprint_documents(docs: DataFrame, width: int = SKETCH_WIDTHS[0]) -> DataFrame:
    """Add a ``fingerprint`` column. Two fingerprints can identify up to about ``2 * width`` differing paragraphs.

    A fingerprint takes at most ``128 * width`` bytes regardless of text length. Texts with the same paragraphs have
    the same fingerprint, and null or empty texts get "0". An existing ``fingerprint`` column is overwritten and all
    other columns are preserved. Empty input produces empty output.
    """
    return docs.withColumn(
        "fingerprint",
        serialize_sketch(sketch(paragraph_digests(text_or_empty()), width)),
    )


def compare_versions(docs: DataFrame, other: str) -> DataFrame:
    """Add ``fingerprint``, ``<other>_fingerprint`` and ``<other>_change``, the result of :func:`reconcile_digests`.

    The two texts are compared row by row. Paragraph order and duplicates are ignored, and null has no paragraphs.
    Existing columns with these three names are overwritten and all other columns are preserved.
    """
    text_digests = paragraph_digests(text_or_empty())
    other_digests = paragraph_digests(F.col(other).cast("string"))
    new_columns = {
        f"{other}_fingerprint": serialize_sketch(sketch(other_digests)),
        f"{other}_change": reconcile_digests(text_digests, other_digests),
    }
    return fingerprint_documents(docs.withColumns(new_columns))
