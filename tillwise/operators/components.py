"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges nodes into a nearby leader, removing a constant fraction of them regardless of
graph topology. Even a long chain therefore takes only O(log n) iterations over shrinking tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import splittable_join
from tillwise.sources.workspace import materialize


def _symmetrize_edges(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    def build_edge(source: str, target: str) -> Column:
        return F.struct(F.col(source).alias("node"), F.col(target).alias("neighbour"))

    edges = links.filter(F.col(src_col) != F.col(dst_col)).select(
        F.inline(F.array(build_edge(src_col, dst_col), build_edge(dst_col, src_col)))
    )
    return materialize(edges.distinct())


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node the leader within two hops with this iteration's lowest random rank.

    Using two hops lets a hub of any degree contract in a single iteration.
    """

    def random_rank(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(iteration)).alias("draw"), F.col(node).alias("id")
        )

    min_ranks = edges.groupBy("neighbour").agg(
        F.least(random_rank("neighbour"), F.min(random_rank("node"))).alias("first")
    )
    leader = F.min("first")["id"].alias("component")
    return materialize(
        splittable_join(edges, min_ranks, ["neighbour"]).groupBy("node").agg(leader)
    )


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one member's ID."""
    edges = _symmetrize_edges(links, src_col, dst_col)
    leader_mappings = []
    while not edges.isEmpty():
        leaders = _select_leaders(edges, len(leader_mappings))
        leader_mappings.append(leaders)
        relabeled = edges.join(leaders.toDF("node", "a"), "node")
        edges = _symmetrize_edges(
            relabeled.join(leaders.toDF("neighbour", "b"), "neighbour"), "a", "b"
        )

    components = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "component")
    )
    for leaders in reversed(leader_mappings):
        merged = leaders.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = merged.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components
