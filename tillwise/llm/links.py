"""Graph helpers for clustering near-duplicates without enumerating every matching pair."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.components import connected_components
from tillwise.operators.joins import splittable_join
from tillwise.sources.workspace import materialize


def get_spanning_edges(
    adjacency: np.ndarray, n_nodes: int
) -> Iterator[tuple[int, int]]:
    """Return at most one edge per node, pointing to the smallest node in its connected component.

    Out of ``n_nodes`` nodes, ``adjacency`` has rows for the first ones and columns for the last.
    """
    labels = np.arange(n_nodes)
    column_labels = labels[n_nodes - adjacency.shape[1] :]
    for row in np.flatnonzero(adjacency.any(axis=1)):
        merge_mask = np.zeros(n_nodes, bool)
        merge_mask[column_labels[adjacency[row]]] = merge_mask[labels[row]] = True
        labels[merge_mask[labels]] = merge_mask.argmax()
    non_root_nodes = np.flatnonzero(labels != np.arange(n_nodes))
    return zip(non_root_nodes.tolist(), labels[non_root_nodes].tolist())


def select_anchors(members: DataFrame) -> DataFrame:
    """Select each node's ``anchor``: the node in its buckets with the largest total bucket size.

    ``members`` has one row per ``node`` and ``bucket``, with the bucket size in ``mates``. A node
    can be its own anchor.
    """
    rank = F.struct(
        F.sum("mates").over(Window.partitionBy("node")).alias("pull"), "node"
    )
    best_per_bucket = (
        members.withColumn("rank", rank)
        .groupBy("bucket")
        .agg(F.max("rank").alias("best"))
    )
    candidates = splittable_join(
        members.select("node", "bucket"), best_per_bucket, ["bucket"]
    )
    return candidates.groupBy("node").agg(F.max("best")["node"].alias("anchor"))


def get_component_min_ids(
    edges: DataFrame, node_ids: DataFrame | None = None
) -> DataFrame:
    """Return each ``node`` with the minimum id in its connected component as ``least_id``.

    ``edges`` has columns (node, partner). ``node_ids`` maps each node to its ``id``, which defaults
    to the node itself.
    """
    components = connected_components(edges, "node", "partner")
    if node_ids is None:
        members = materialize(components.withColumn("id", F.col("node")))
    else:
        members = materialize(components.join(node_ids, "node"))
    min_ids = members.groupBy("component").agg(F.min("id").alias("least_id"))
    return splittable_join(members, min_ids, ["component"]).select("node", "least_id")
