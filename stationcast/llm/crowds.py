"""Near-duplicate linking within crowds: large groups of similar but rarely linked documents, such as templated pages.

Short LSH bands cannot separate these documents, and they have no rare shingle to index by. They therefore get a
longer sketch and a band length that grows with the group (see :mod:`stationcast.llm.banding`). Outer bands
partition them into cells. A cell too large for one task is split into blocks, and each pair of blocks forms a tile.
Within a task, inner bands generate candidate pairs, a likelihood test filters them and exact Jaccard similarity
verifies them. Each task emits only a spanning forest.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.arrays import (
    to_binary_array,
    split_batches,
    lengths_to_offsets,
    runs,
    spread,
)
from stationcast.llm.banding import NUM_REGISTERS, Banding, choose_banding
from stationcast.llm.setsketch import REGISTER_TYPE, estimate_pairs, sketch_sets
from stationcast.llm.tiles import iter_payload_arrays
from stationcast.operators.lookup import Lookup, join_size_aware
from stationcast.runtime.scratch import materialize

# Target size of one block's shingle sets and sketches. A task holds at most two blocks.
BLOCK_BYTES = 40 * 2**20

_SAMPLED_NODES = 64
_PAIRS_PER_BATCH = 2048
_SKETCHED_ROWS, _SKETCHED_SHINGLES = 64, 2**18

_REGISTER_BYTES = REGISTER_TYPE.itemsize
_MEMBER_BYTES_EXPR = f"8 * size + {_REGISTER_BYTES * NUM_REGISTERS}"

_BANDING_COLUMNS = ("group", *Banding._fields)


def _add_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "payload", _SKETCHED_SHINGLES):
        for batch in (
            chunk.slice(start, _SKETCHED_ROWS)
            for start in range(0, len(chunk), _SKETCHED_ROWS)
        ):
            shingles = batch["payload"].flatten().to_numpy().view(np.uint64)
            registers = sketch_sets(
                shingles, lengths_to_offsets(batch["size"].to_numpy()), NUM_REGISTERS
            )
            yield batch.append_column(
                "sketch",
                to_binary_array(
                    registers, registers.strides[0] * np.arange(len(batch) + 1)
                ),
            )


def _choose_group_bandings(
    slots: pa.Table, percent: int, max_evidence: float
) -> pa.Table:
    sample = np.frombuffer(
        b"".join(slots["sketch"].to_pylist()), REGISTER_TYPE
    ).reshape(-1, NUM_REGISTERS)
    left, right = np.triu_indices(len(sample), 1)
    match_rates = np.sort((sample[left] == sample[right]).mean(axis=1))
    n_nodes, n_blocks = (sum(slots[name].to_pylist()) for name in ("nodes", "blocks"))
    banding = len(left) and choose_banding(
        match_rates, n_nodes, n_blocks, percent / 100, max_evidence
    )
    rows = [{"group": slots["group"][0].as_py()} | banding._asdict()] if banding else []
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_BANDING_COLUMNS, pa.int64()))
    )


def _bandings(sketched_df: DataFrame, percent: int, max_evidence: float) -> Lookup:
    """Return a lookup of :class:`Banding` fields for each ``group`` that benefits from banding."""
    slots_df = sketched_df.groupBy(
        "group", F.pmod(F.hash("node"), F.lit(_SAMPLED_NODES)).alias("slot")
    ).agg(
        F.count("*").alias("nodes"),
        F.expr(f"sum({_MEMBER_BYTES_EXPR}) / {BLOCK_BYTES} AS blocks"),
        F.min_by("sketch", F.xxhash64("node")).alias("sketch"),
    )
    schema = ", ".join(f"{name} long" for name in _BANDING_COLUMNS)
    return Lookup.computed(
        slots_df.groupBy("group").applyInArrow(
            lambda slots: _choose_group_bandings(slots, percent, max_evidence), schema
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to a ``cell`` per outer ``band``, and replicate it to every ``tile`` that includes its block."""
    register_expr = f"substring(sketch, 1 + {_REGISTER_BYTES} * int(pmod(xxhash64(band, draw), {NUM_REGISTERS})), {_REGISTER_BYTES})"
    cell_expr = f"xxhash64(group, band, transform(array_repeat(0, int(outer_registers)), (unused, draw) -> {register_expr}))"
    banded_df = members.withColumn(
        "band", F.expr("explode(sequence(1, outer_bands))")
    ).withColumn("cell", F.expr(cell_expr))
    cells_df = banded_df.groupBy("cell").agg(
        F.expr(
            f"ceil(sum(least({_MEMBER_BYTES_EXPR}, {BLOCK_BYTES})) / {BLOCK_BYTES}) AS blocks"
        )
    )
    joined_df = Lookup.computed(cells_df.filter("blocks > 1")).join(
        banded_df, ["cell"], spread_by=["node"]
    )
    block_expr = "pmod(xxhash64(node), blocks)"
    tiles_expr = f"transform(sequence(0, blocks - 1), other -> least({block_expr}, other) * blocks + greatest({block_expr}, other))"
    return joined_df.withColumn(
        "tile", F.expr(f"explode(coalesce({tiles_expr}, array(0L)))")
    )


def _iter_candidate_pairs(
    buckets: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs that share a bucket but not a label. The caller may merge ``labels`` between batches."""
    order = np.argsort(buckets << 32 | labels.astype(np.uint64))
    bucket_ends, label_ends = (
        np.repeat(starts + lengths, lengths)
        for starts, lengths in (
            runs(buckets[order]),
            runs(buckets[order], labels[order]),
        )
    )
    probes = np.flatnonzero(bucket_ends > label_ends)
    counts = (bucket_ends - label_ends)[probes]
    for start, length in zip(
        *runs(lengths_to_offsets(counts)[:-1] // _PAIRS_PER_BATCH), strict=True
    ):
        batch_probes = probes[start : start + length]
        batch_counts = counts[start : start + length]
        left = order[np.repeat(batch_probes, batch_counts)]
        right = order[spread(label_ends[batch_probes], batch_counts)]
        if (is_unmerged := labels[left] != labels[right]).any():
            yield left[is_unmerged], right[is_unmerged]


def search_tile(
    roots: np.ndarray,
    sketches: np.ndarray,
    sets: Sequence[np.ndarray],
    bands: np.ndarray,
    percent: int,
    max_evidence: float,
) -> np.ndarray:
    """Return the smallest root in each member's connected component. Each row of ``bands`` lists a band's registers."""
    unique_roots, labels = np.unique(roots, return_inverse=True)
    sizes = np.array([len(shingles) for shingles in sets])
    by_register = np.ascontiguousarray(sketches.T)
    multipliers = np.random.default_rng(0).integers(
        2**64, size=bands.shape[1], dtype=np.uint64
    )
    for band in bands:
        for lefts, rights in _iter_candidate_pairs(
            multipliers @ by_register[band] >> 32, labels
        ):
            _, evidence = estimate_pairs(sketches, sizes, lefts, rights, percent / 100)
            for left, right in zip(
                lefts[evidence <= max_evidence],
                rights[evidence <= max_evidence],
                strict=True,
            ):
                low, high = sorted((labels[left], labels[right]))
                if low != high:
                    overlap = len(
                        np.intersect1d(sets[left], sets[right], assume_unique=True)
                    )
                    if 100 * overlap >= percent * (
                        sizes[left] + sizes[right] - overlap
                    ):
                        labels[labels == high] = low
    return unique_roots[labels]


def _search_partition(
    batches: Iterable[pa.RecordBatch], percent: int, max_evidence: float
) -> Iterator[pa.RecordBatch]:
    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        *numeric_columns, sketches, sets = batch.columns
        return zip(
            *(column.to_numpy().tolist() for column in numeric_columns),
            iter_payload_arrays(sketches),
            iter_payload_arrays(sets),
            strict=True,
        )

    tiles = groupby(
        (row for batch in batches for row in iter_rows(batch)), itemgetter(slice(5))
    )
    for (_, _, outer_band, *shape), members in tiles:
        *_, roots, sketches, sets = zip(*members, strict=True)
        if min(roots) < max(roots):
            bands = np.random.default_rng(outer_band).integers(
                NUM_REGISTERS, size=shape
            )
            registers = np.stack(sketches).view(REGISTER_TYPE)
            merged_roots = search_tile(
                np.array(roots), registers, sets, bands, percent, max_evidence
            )
            yield pa.record_batch({"node": np.array(roots), "root": merged_roots})


def link_crowds(
    members: DataFrame, sets: DataFrame, percent: int, max_evidence: float
) -> tuple[DataFrame, DataFrame]:
    """Return verified links between the roots of ``members``, and the members of groups that banding cannot speed up.

    ``members`` has ``group``, ``node``, ``size`` and each node's current ``root``. ``sets`` has each ``node``'s
    shingles as ``payload``. The unprocessed groups are small, or their similarity is only just below the threshold.
    """
    payloads_df = join_size_aware(
        sets, members.select("group", "node", "size", "root"), ["node"]
    )
    sketched_df = materialize(
        payloads_df.mapInArrow(
            _add_sketches, f"{payloads_df.schema.toDDL()}, sketch binary"
        ),
        "crowds",
    )
    bandings = _bandings(sketched_df, percent, max_evidence)
    assigned_df = _assign_tiles(
        bandings.join(sketched_df, ["group"], spread_by=["node"], how="inner")
    )
    tiles_df = assigned_df.select(
        "cell",
        "tile",
        "band",
        "inner_bands",
        "inner_registers",
        "root",
        "sketch",
        "payload",
    )
    sorted_df = tiles_df.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile"
    )
    links_df = sorted_df.mapInArrow(
        partial(_search_partition, percent=percent, max_evidence=max_evidence),
        "node long, root long",
    )
    return links_df.filter("node != root"), bandings.join(
        members, ["group"], spread_by=["node"], how="left_anti"
    )
