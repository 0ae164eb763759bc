"""Cluster near-duplicates using SetSketch LSH, a likelihood test to screen candidates, and exact verification.

Candidate pairs are never materialized. Documents with identical shingle sets collapse into one node. Nodes that
share an LSH bucket are compared in tiles of bounded size, and each task emits only a spanning forest. The
resulting connected components contain every plausible edge, and are tiled the same way for verification against
the full shingle sets. Large, sparse components, such as pages built from one template, are searched with longer
bands instead.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    split_batches,
    runs,
    spread,
)
from stationcast.llm.corpus import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    unique_column_name,
)
from stationcast.llm.crowds import link_crowds
from stationcast.llm.setsketch import (
    REGISTER_TYPE,
    estimate_pairwise_jaccard,
    sketch_sets,
)
from stationcast.llm.shingles import shingle_sets
from stationcast.llm.tiles import join_whole, link_within
from stationcast.operators.lookup import Lookup, join_large, join_size_aware
from stationcast.operators.reshape import union_all
from stationcast.runtime.scratch import materialize
from stationcast.runtime.session import eager_shuffle_cleanup
from stationcast.runtime.shipping import ship_package

_BATCH_BYTES = 2**20
_BATCH_ROWS = 1024
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent`` percent.

    With the defaults, a pair at the threshold shares no band with a probability of 5 in 100 million, and is
    about as unlikely to be rejected for exceeding ``max_evidence``. ``block_places`` only controls tile size:
    a document occupies one slot, or more if it is long.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_registers: int = 4
    max_evidence: float = 15.0
    block_places: int = 256


def _sketch_partition(
    batches: Iterable[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _BATCH_BYTES):
        for batch in (
            chunk.slice(first_row, _BATCH_ROWS)
            for first_row in range(0, len(chunk), _BATCH_ROWS)
        ):
            shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
            registers = sketch_sets(
                shingles, offsets, similarity.bands * similarity.band_registers
            )
            digests = [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ]
            payloads = to_binary_array(
                registers, registers.strides[0] * np.arange(len(offsets))
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": np.diff(offsets),
                    "digest": digests,
                    "payload": payloads,
                }
            )


def sketch_documents(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and ``digest``, and sketch registers as ``payload``."""
    ship_package(docs.sparkSession)
    schema = f"key {KEY_TYPE}, size long, digest binary, payload binary"
    return select_keyed_texts(docs).mapInArrow(
        partial(_sketch_partition, similarity=similarity), schema
    )


def with_lsh_buckets(
    sketches: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Explode each sketch into one row per band, and hash the band's registers into a ``bucket``."""
    band_bytes = similarity.band_registers * REGISTER_TYPE.itemsize
    banded = sketches.withColumn(
        "band", F.explode(F.lit(list(range(similarity.bands))))
    )
    return banded.withColumn(
        "bucket",
        F.expr(
            f"xxhash64(band, substring(payload, 1 + band * {band_bytes}, {band_bytes}))"
        ),
    )


def _shingle_partition(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "payload": to_list_array(shingles.view(np.int64), offsets),
            }
        )


def _screen_candidate_pairs(
    payloads: Sequence[np.ndarray], sizes: np.ndarray, similarity: SimilaritySettings
) -> np.ndarray:
    _, evidence = estimate_pairwise_jaccard(
        np.stack(payloads).view(REGISTER_TYPE), sizes, similarity.percent / 100
    )
    passes_size_filter = 100 * np.minimum.outer(
        sizes, sizes
    ) >= similarity.percent * np.maximum.outer(sizes, sizes)
    return passes_size_filter & (evidence <= similarity.max_evidence)


def _verify_candidate_pairs(
    payloads: Sequence[np.ndarray], sizes: np.ndarray, similarity: SimilaritySettings
) -> np.ndarray:
    """Check exact Jaccard similarity for all pairs by multiplying membership matrices of the shared shingles."""
    shingles = np.concatenate(payloads)
    order = np.argsort(shingles)
    starts, lengths = runs(shingles[order])
    starts = starts[lengths > 1]
    lengths = lengths[lengths > 1]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    intersections = np.zeros((len(sizes), len(sizes)))
    for offset in range(0, len(starts), _MATRIX_COLUMNS):
        chunk_starts = starts[offset : offset + _MATRIX_COLUMNS]
        chunk_lengths = lengths[offset : offset + _MATRIX_COLUMNS]
        membership = np.zeros((len(sizes), len(chunk_starts)), np.float32)
        membership[
            set_indices[spread(chunk_starts, chunk_lengths)],
            np.repeat(np.arange(len(chunk_starts)), chunk_lengths),
        ] = 1
        intersections += membership @ membership.T
    return 100 * intersections >= similarity.percent * (
        np.add.outer(sizes, sizes) - intersections
    )


def _group_by_lsh_bucket(nodes: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return the members of each LSH bucket whose node count, ``holders``, is greater than one.

    Buckets with identical members are deduplicated into one ``group``.
    """
    entries = with_lsh_buckets(nodes, similarity).select("node", "size", "bucket")
    buckets = entries.groupBy("bucket").agg(
        F.bit_xor(F.xxhash64("node")).alias("group"), F.count("*").alias("holders")
    )
    groups = (
        buckets.filter("holders > 1")
        .groupBy("group", "holders")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = Lookup.computed(groups).join(
        entries, ["bucket"], spread_by=["node"], how="inner"
    )
    return materialize(members.select("group", "node", "size", "holders"), "members")


def _load_shingle_sets(
    node_keys: DataFrame, docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Recompute each requested ``node``'s shingle set from its text, to avoid storing sets for the whole corpus.

    ``node_keys`` must be a materialized table with one row per node, including its ``key``.
    """
    key_lookup = Lookup.stored(node_keys.select("node", "key"))
    node_texts = key_lookup.join(
        select_keyed_texts(docs), ["key"], spread_by=["key"], how="inner"
    ).select("node", "text")
    shingle_fn = partial(_shingle_partition, shingle_words=similarity.shingle_words)
    sets = materialize(
        node_texts.mapInArrow(shingle_fn, "node long, payload array<long>"), "sets"
    )
    # Only duplicate input rows produce duplicate sets, so skip deduplication when the counts match.
    return (
        sets
        if sets.count() == node_keys.count()
        else materialize(sets.distinct(), "sets")
    )


def _group_by_rare_shingles(
    sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Group nodes by rare shingles, meaning those that occur in at most ``block_places`` nodes.

    A match can lack at most ``spare`` of a document's shingles, so it must contain one of any ``spare + 1``
    (prefix filtering: Chaudhuri et al., 2006). If a node has that many rare shingles, ``is_needed`` marks the
    groups of its rarest ones, which together contain all of its matches.
    """
    entries = sets.selectExpr(
        "node", "bigint(size(payload)) AS size", "explode(payload) AS shingle"
    )
    frequent_shingles = Lookup.computed(
        entries.groupBy("shingle")
        .count()
        .filter(F.col("count") > similarity.block_places)
    )
    rare_entries = frequent_shingles.join(
        entries, ["shingle"], spread_by=["node"], how="left_anti"
    )
    shingle_window = Window.partitionBy("shingle")
    with_groups = rare_entries.withColumns(
        {
            "group": F.bit_xor(F.xxhash64("node")).over(shingle_window),
            "holders": F.count("*").over(shingle_window),
        }
    )
    # Repartition by node so that the aggregation and the window functions share one shuffle.
    groups = (
        with_groups.repartition("node")
        .groupBy("group", "node", "size", "holders")
        .agg(F.count("*").alias("shingles"))
    )
    ranked = groups.selectExpr(
        "*",
        f"size - ceil({similarity.percent} * size / 100) AS spare",
        "sum(shingles) OVER (PARTITION BY node) AS total",
        "sum(shingles) OVER (PARTITION BY node ORDER BY holders, group) - shingles AS rarer",
    )
    is_needed_expr = "total > spare AND rarer <= spare AS is_needed"
    return materialize(
        ranked.selectExpr("group", "node", "size", "holders", is_needed_expr), "rare"
    )


def _prune_hot_buckets(
    members: DataFrame,
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Shrink hot buckets, where dissimilar documents collide on shared boilerplate, without losing any match.

    A document with enough rare shingles moves from its hot buckets to the small groups that share its rarest ones.
    """
    is_hot = F.col("holders") > similarity.block_places
    hot_members = members.filter(is_hot)
    cold_members = members.filter(~is_hot)
    if hot_members.isEmpty():
        return members
    hot_node_keys = materialize(
        join_size_aware(
            nodes.select("node", "key"),
            hot_members.select("node"),
            ["node"],
            "left_semi",
        ),
        "keys",
    )
    rare_groups = _group_by_rare_shingles(
        _load_shingle_sets(hot_node_keys, docs, similarity), similarity
    )
    prefix_groups = materialize(rare_groups.filter("is_needed"), "rarest")
    remaining_hot = join_size_aware(
        hot_members, prefix_groups.select("node"), ["node"], "left_anti"
    )
    regrouped = join_size_aware(
        rare_groups,
        prefix_groups.filter("holders > 1").select("group"),
        ["group"],
        "left_semi",
    )
    return materialize(
        union_all([cold_members, remaining_hot, regrouped])
        .select(*members.columns)
        .distinct(),
        "members",
    )


def _component_members(edges: DataFrame) -> DataFrame:
    """Return every ``node`` of the connected components, including roots, with its root as ``group``."""
    endpoints = edges.select("root", F.explode(F.array("node", "root")).alias("node"))
    return endpoints.groupBy("node").agg(F.min("root").alias("group"))


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the cluster id, as ``group``, of each ``node`` that has at least one near-duplicate."""
    screen, verify = (
        partial(compare, similarity=similarity)
        for compare in (_screen_candidate_pairs, _verify_candidate_pairs)
    )
    members = _prune_hot_buckets(
        _group_by_lsh_bucket(nodes, similarity), docs, nodes, similarity
    ).drop("holders")
    candidate_edges = link_within(
        members,
        nodes.select("node", "payload"),
        screen,
        similarity.block_places,
        join_whole,
    )
    enriched_members = join_large(
        _component_members(candidate_edges),
        nodes.select("node", "size", "key"),
        ["node"],
    )
    candidates = materialize(enriched_members, "neighbours")
    sets = _load_shingle_sets(candidates, docs, similarity)
    link_with_longer_bands = partial(
        link_crowds,
        sets=sets,
        percent=similarity.percent,
        max_evidence=similarity.max_evidence,
    )
    verified_edges = link_within(
        candidates.drop("key"),
        sets,
        verify,
        similarity.block_places,
        link_with_longer_bands,
    )
    return _component_members(verified_edges)


def _cluster_documents(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's ``key`` and ``size``, and the smallest key in its cluster as ``first``."""
    can_link = F.expr("size > 0 AND key.id IS NOT NULL")
    with eager_shuffle_cleanup(docs.sparkSession):
        sketches = materialize(sketch_documents(docs, similarity), "sketches")
        by_shingle_set = sketches.filter(can_link).groupBy("digest", "size", "payload")
        distinct_sets = by_shingle_set.agg(
            F.min("key").alias("key"), F.count("*").alias("rows")
        )
        nodes = materialize(
            distinct_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        clustered_nodes = join_large(
            nodes, _cluster_nodes(docs, nodes, similarity), ["node"], "left"
        )
        duplicate_nodes = clustered_nodes.filter("group IS NOT NULL OR rows > 1")
        cluster_members = materialize(
            duplicate_nodes.selectExpr(
                "digest", "key", "coalesce(group, node) AS group"
            ),
            "repeated",
        )
        canonical_by_group = Lookup.computed(
            cluster_members.groupBy("group").agg(F.min("key").alias("first"))
        )
        canonical_by_digest = Lookup.computed(
            canonical_by_group.join(
                cluster_members, ["group"], spread_by=["key"]
            ).select("digest", "first")
        )
    rows = canonical_by_digest.join(
        sketches.drop("payload"), ["digest"], spread_by=["key"]
    )
    return rows.select(
        "key",
        "size",
        F.coalesce(F.when(can_link, F.col("first")), "key").alias("first"),
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle counts as
    one shingle. Rows with a null id, a null text or no words never match and are always kept. Duplicate rows
    get identical results, and different texts with the same id are treated as separate documents. Texts are
    never truncated. Other columns are ignored, and empty input gives empty output.
    """
    columns = (
        "key.id AS doc_id",
        "size AS n_shingles",
        "first.id AS component_id",
        "key.id <=> first.id AS kept",
    )
    return _cluster_documents(docs, similarity).selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep only the first row of each :func:`find_near_duplicates` cluster, also dropping exact duplicates of it.

    All columns are preserved regardless of name. Texts are shuffled only if there are too many keys to broadcast.
    """
    key_counts = (
        _cluster_documents(docs, similarity)
        .groupBy("key", F.expr("key = first AS is_first"))
        .count()
    )
    key_col = unique_column_name(docs, "key")
    duplicate_keys = Lookup.computed(
        key_counts.filter("count > 1 OR NOT is_first").select(
            F.col("key").alias(key_col), "is_first"
        )
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    repeated_canonical_keys = replace(
        duplicate_keys, table=duplicate_keys.table.filter("is_first")
    )
    deduplicated = duplicate_keys.join(
        keyed_docs, [key_col], spread_by=[key_col], how="left_anti"
    )
    if not repeated_canonical_keys.table.isEmpty():
        deduplicated = deduplicated.union(
            repeated_canonical_keys.join(
                keyed_docs, [key_col], spread_by=[key_col], how="left_semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)
