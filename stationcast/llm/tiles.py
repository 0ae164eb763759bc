"""Connected components within groups of any size, without materializing candidate pairs.

A group's members are compared in tiles of bounded size, and each tile emits only a spanning forest. A
large group is hash-partitioned into blocks, and a few pivots are replicated to every block, which connects a
group of near-duplicates in linear time. Only members left outside the group's largest component are then
compared against every block, so no edge that could change a component is missed. A group with many such
members is a hot group: it would need quadratically many comparisons, so it is passed to the caller's
shortcut first.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.arrays import to_byte_buffer, lengths_to_offsets
from stationcast.llm.components import connected_components
from stationcast.operators.lookup import Lookup, join_large, join_size_aware
from stationcast.runtime.scratch import materialize

# Computes the adjacency matrix of a tile's members from their payloads and sizes.
type Comparison = Callable[[Sequence[np.ndarray], np.ndarray], np.ndarray]

# Takes the members of hot groups, each with its current ``root``. Returns edges and the members of unhandled groups.
type Shortcut = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

# A group is hot if the members outside its largest component fill more than this many blocks.
_HOT_GROUP_BLOCKS = 2

# A member occupies one slot in a block per this many units of its size, rounded up.
_SIZE_PER_SLOT = 2048

_PIVOTS = 4
_TILES_PER_BATCH = 1024


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    adjacency = adjacency | adjacency.T
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


def iter_payload_arrays(payloads: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over a list or binary column, yielding each value as a NumPy view of its elements."""
    if pa.types.is_nested(payloads.type):
        values, offsets = payloads.flatten().to_numpy(), lengths_to_offsets(
            payloads.value_lengths().to_numpy()
        )
    else:
        values, offsets = to_byte_buffer(payloads)
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    columns = (
        batch[name].to_numpy().tolist() for name in ("group", "tile", "node", "size")
    )
    return zip(*columns, iter_payload_arrays(batch["payload"]), strict=True)


def _link_tiles_partition(
    batches: Iterable[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    def build_spanning_forest(rows: Iterable[tuple]) -> np.ndarray:
        _, _, nodes, sizes, payloads = zip(*rows, strict=True)
        return np.array(
            [
                nodes,
                np.array(nodes)[_label_components(compare(payloads, np.array(sizes)))],
            ]
        )

    tiles = groupby(
        (row for batch in batches for row in _rows(batch)), itemgetter(0, 1)
    )
    for forests in batched(
        (build_spanning_forest(rows) for _, rows in tiles), _TILES_PER_BATCH
    ):
        yield pa.record_batch(list(np.hstack(forests)), ["node", "root"])


def _link_within_tiles(
    members: DataFrame, tiles_expr: str, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Return edges from each member to the smallest node it can reach in each tile listed by ``tiles_expr``."""
    with_payloads = join_large(members, payloads, ["node"])
    exploded = with_payloads.selectExpr(
        "group", f"explode({tiles_expr}) AS tile", "node", "size", "payload"
    )
    ordered = exploded.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "node"
    )
    return ordered.mapInArrow(
        partial(_link_tiles_partition, compare=compare), "node long, root long"
    ).filter("node != root")


def join_whole(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge each hot group into one component. A shortcut for prefilters, which can tolerate false positives."""
    roots = members.select("group", F.col("root").alias("node")).distinct()
    min_roots = Lookup.computed(roots.groupBy("group").agg(F.min("node").alias("root")))
    edges = min_roots.join(roots, ["group"], spread_by=["node"], how="inner")
    return edges.select("node", "root").filter("node != root"), members.limit(0)


def link_within(
    members: DataFrame,
    payloads: DataFrame,
    compare: Comparison,
    slots_per_block: int,
    shortcut: Shortcut,
) -> DataFrame:
    """Return the :func:`connected_components` of the edges that ``compare`` finds within each group.

    ``members`` has columns ``group``, ``node`` and ``size``, and ``payloads`` has ``node`` and ``payload``.
    Both should be materialized.
    """
    join_on_group = partial(Lookup.join, on=["group"], spread_by=["node"])
    slots_expr = f"sum(least(ceil(size / {_SIZE_PER_SLOT}), {slots_per_block}))"
    pivots = F.array(
        *(F.min_by("node", F.xxhash64("node", F.lit(seed))) for seed in range(_PIVOTS))
    )
    layouts = members.groupBy("group").agg(
        F.expr(f"ceil({slots_expr} / {slots_per_block}) AS blocks"),
        pivots.alias("pivots"),
    )
    large_groups = Lookup.computed(layouts.filter("blocks > 1"))
    with_blocks = join_on_group(large_groups, members).withColumn(
        "block", F.expr("coalesce(pmod(xxhash64(node), blocks), 0)")
    )
    first_pass_tiles = (
        "if(array_contains(pivots, node), sequence(0, blocks - 1), array(block))"
    )
    edges = connected_components(
        _link_within_tiles(with_blocks, first_pass_tiles, payloads, compare)
    )
    if large_groups.table.isEmpty():
        return edges

    with_roots = join_size_aware(
        with_blocks.filter("blocks > 1"), edges, ["node"], "left"
    )
    labelled = materialize(
        with_roots.withColumn("root", F.coalesce("root", "node")), "classed"
    )
    components = labelled.groupBy("group", "root").agg(
        F.expr(f"{slots_expr} AS places")
    )
    n_probe_blocks = F.expr(
        f"ceil((sum(places) - max(places)) / {slots_per_block}) AS turns"
    )
    group_stats = components.groupBy("group").agg(
        F.max_by("root", "places").alias("largest"), n_probe_blocks
    )
    disconnected_groups = Lookup.computed(group_stats.filter("turns > 0"))
    if disconnected_groups.table.isEmpty():
        return edges

    candidates = join_on_group(disconnected_groups, labelled, how="inner")
    if not disconnected_groups.table.filter(
        is_hot := F.col("turns") > _HOT_GROUP_BLOCKS
    ).isEmpty():
        shortcut_edges, unhandled = shortcut(candidates.filter(is_hot))
        edges = edges.union(shortcut_edges)
        candidates = candidates.filter(~is_hot).unionByName(unhandled)

    own_block_tiles = "transform(sequence(0, turns - 1), turn -> turn * blocks + block)"
    probe_tiles = "transform(sequence(0, blocks - 1), other -> pmod(hash(node), turns) * blocks + other)"
    second_pass_tiles = f"if(root = largest, {own_block_tiles}, array_union({own_block_tiles}, {probe_tiles}))"
    return connected_components(
        edges.union(
            _link_within_tiles(candidates, second_pass_tiles, payloads, compare)
        )
    )
