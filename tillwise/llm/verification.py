"""Exact Jaccard verification of all sets that share a bucket, for buckets of any size.

Each set is first compared with its *anchor*, a central set from one of its buckets. Sets that match
are marked ``settled``: they are connected through the anchor and need no pairwise comparison. A
large group of near-duplicates therefore costs one comparison per member.

An anchor's matched sets form one group (the ``party`` column), and its unmatched sets another.
Groups that share a bucket are compared with each other. Their candidates are split into blocks of
bounded size, and each pair of blocks is compared in a *tile*. No candidate is dropped, and
candidate pairs are never materialized as rows.
"""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.links import select_anchors, get_spanning_edges
from tillwise.llm.tasks import Rows, map_groups
from tillwise.operators.joins import splittable_join
from tillwise.sources.workspace import materialize

# Sets with more elements than this count proportionally more towards the block size.
_TYPICAL_SET_SIZE = 8192
_FULL_GROUP_COMPARISON_THRESHOLD = 2


def _compare_tile(threshold: Fraction, tile: tuple, rows: list) -> Rows:
    """Return edges connecting similar sets across a tile's two blocks, or within a single block."""
    _, first_block, second_block = tile
    sides, nodes, packed = zip(*sorted(rows))
    sizes = np.array([len(elements) // 8 for elements in packed])
    offsets = np.cumsum(sizes) - sizes
    distinct, elements = np.unique(
        np.frombuffer(b"".join(packed), "<u8"), return_inverse=True
    )
    left_count = sides.count(False)
    right_start = 0 if first_block == second_block else left_count
    if not left_count or right_start == len(nodes):
        return ()
    adjacency = np.zeros((left_count, len(nodes) - right_start), bool)
    in_left_set = np.zeros(len(distinct), bool)
    right_elements = elements[offsets[right_start] :]
    right_offsets = offsets[right_start:] - offsets[right_start]
    for row in range(left_count):
        left_elements = elements[offsets[row] : offsets[row] + sizes[row]]
        in_left_set[left_elements] = True
        intersection = np.add.reduceat(
            in_left_set[right_elements], right_offsets, dtype=np.int64
        )
        in_left_set[left_elements] = False
        union = sizes[row] + sizes[right_start:] - intersection
        adjacency[row] = (
            intersection * threshold.denominator >= union * threshold.numerator
        )
    return (
        (nodes[src], nodes[dst])
        for src, dst in get_spanning_edges(adjacency, len(nodes))
    )


def _assign_tiles(replicas: DataFrame) -> DataFrame:
    """Assign each row a tile and side. Each group pair's tiles are consecutive, to balance load.

    Blocks are ordered as plain numbers. Structs would have to be built, cast and compared for each
    row, and compiling that code uses about 500 MB of off-heap memory per executor.
    """
    group, other_group, block, other_block = map(
        F.col, ("party", "other", "own", "facing")
    )
    side, row, column = map(F.col, ("side", "row", "column"))
    is_same_group = group == other_group
    assigned = (
        replicas.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn(
            "side",
            F.when(is_same_group, block > other_block).otherwise(group > other_group),
        )
        .withColumn("row", F.when(side, block).otherwise(other_block))
        .withColumn("column", F.when(side, other_block).otherwise(block))
    )
    min_group = F.least(group, other_group)
    max_group = F.greatest(group, other_group)
    width = F.when(side, F.col("its_blocks")).otherwise(F.col("blocks"))
    row_offset = F.when(is_same_group, F.shiftright(row * (row + 1), 1)).otherwise(
        row * width
    )
    return assigned.select(
        (F.hash(min_group, max_group) + row_offset + column).alias("turn"),
        F.xxhash64(min_group, max_group, column).alias("first"),
        F.xxhash64(max_group, min_group, row).alias("second"),
        "side",
        "node",
        "elements",
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Compare the candidates of each (``party``, ``other``) pair with those of the reverse pair."""
    pair_keys = ["party", "other"]
    candidates = materialize(candidates)
    block_counts = candidates.groupBy(pair_keys).agg(
        F.ceil(F.sum("room") / block_size).alias("blocks")
    )
    multi_block_pairs = materialize(block_counts.filter("blocks > 1"))
    replicas = (
        candidates.join(multi_block_pairs, pair_keys, "left")
        .join(multi_block_pairs.toDF("other", "party", "its_blocks"), pair_keys, "left")
        .fillna(1, ["blocks", "its_blocks"])
        .transform(splittable_join, sets, ["node"])
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("its_blocks") - 1)))
    )
    tiles = _assign_tiles(replicas)
    compare = partial(_compare_tile, threshold)
    output_schema = "node long, partner long"
    return materialize(
        map_groups(tiles, tiles.columns[:3], compare, output_schema, in_turn=True)
    )


def _get_anchor_candidates(anchored: DataFrame) -> DataFrame:
    members = anchored.filter("node != anchor")
    member_group, anchor_group = (
        F.xxhash64("anchor", F.lit(role)) for role in ("following", "leading")
    )
    anchors = members.select(
        "anchor", F.lit(1.0), anchor_group, member_group
    ).distinct()
    candidates = members.select("node", "room", member_group, anchor_group).union(
        anchors
    )
    return candidates.toDF("node", "room", "party", "other")


def _get_group_pairs(group_members: DataFrame) -> DataFrame:
    """Return the group pairs to compare in each bucket, with the node ``count`` of ``party``.

    An unmatched group must also be compared with itself.
    """
    group_counts = materialize(
        group_members.groupBy("bucket", "party", "settled").count()
    )
    other_groups = group_counts.select("bucket", F.col("party").alias("other"))
    return group_counts.join(other_groups, "bucket").filter(
        "party != other OR (NOT settled AND count > 1)"
    )


def _get_group_candidates(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each node with the groups it must be compared against.

    Near-duplicates share most of their buckets, and each bucket would emit the same candidates
    again. A group with several candidate rows per node is therefore compared in full, and only the
    remaining groups are expanded node by node.
    """
    group_members = materialize(members.join(groups, "node").drop("mates"))
    group_pairs = materialize(_get_group_pairs(group_members))
    full_group_pairs = materialize(
        group_pairs.groupBy("party", "other")
        .agg(F.sum("count").alias("invitations"))
        .join(groups.groupBy("party").count(), "party")
        .filter(
            F.col("invitations") >= _FULL_GROUP_COMPARISON_THRESHOLD * F.col("count")
        )
    )
    columns = ["node", "room", "party", "other"]
    node_candidates = group_members.join(
        group_pairs.join(full_group_pairs, ["party", "other"], "anti"),
        ["bucket", "party"],
    )
    return (
        groups.join(full_group_pairs, "party")
        .select(columns)
        .union(node_candidates.select(columns).distinct())
    )


def find_verified_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return verified edges (node, partner) that connect all similar sets sharing a bucket.

    ``members`` has a row per ``node`` and ``bucket``, with the bucket size in ``mates``. ``sets``
    has each node's ``elements``: one or more distinct 64-bit values, packed as bytes.
    """
    weight = F.greatest(
        F.lit(1.0), F.octet_length("elements") / (8 * _TYPICAL_SET_SIZE)
    ).alias("room")
    anchored = materialize(
        select_anchors(members).join(sets.select("node", weight), "node")
    )
    anchor_edges = _verify_candidates(
        _get_anchor_candidates(anchored), sets, threshold, block_size
    )
    matches = anchor_edges.toDF("node", "anchor").withColumn("matches", F.lit(True))
    groups = materialize(
        anchored.join(matches, ["node", "anchor"], "left")
        .withColumn("settled", F.coalesce("matches", F.col("node") == F.col("anchor")))
        .select(
            "node", "room", "settled", F.xxhash64("anchor", "settled").alias("party")
        )
    )
    group_edges = _verify_candidates(
        _get_group_candidates(members, groups), sets, threshold, block_size
    )
    return anchor_edges.union(group_edges)
