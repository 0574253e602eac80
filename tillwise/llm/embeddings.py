"""Near-duplicate vector detection with Euclidean locality-sensitive hashing (LSH).

Based on Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme based on p-stable
distributions" (SoCG 2004). Unit vectors with cosine c lie sqrt(2 - 2c) apart, so close ones tend to
fall into the same cell of a random projection. Each table's bucket key combines several projections.

Only a compact sketch of each vector is shuffled to its bucket in every table. Vectors in a bucket
that are connected by similar sketches form a *candidate group* (the ``circle`` column), and full
vectors are joined in to compute exact cosine similarities within each group.

A large set of near-duplicates would skew a bucket in every table. Vectors within half the threshold
angle of a central vector form an *anchor cluster* (the ``home`` column). The triangle inequality
guarantees that they are all linked, so their links are counted without pairwise comparison.
"""

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType
from xxhash import xxh3_128_digest

from tillwise.llm.links import select_anchors, get_component_min_ids, get_spanning_edges
from tillwise.llm.sign_sketches import hamming_distances, sign_sketch, hamming_threshold
from tillwise.llm.tasks import Rows, map_groups, with_computed
from tillwise.operators.joins import splittable_join
from tillwise.sources.workspace import materialize

CELL_WIDTH = 2.0

_MIN_PROJECTIONS = 4
_QUANTIZATION_STEP = 2.0**-20
_ROUNDING_TOLERANCE = 1e-9
# Fraction of the false-negative budget allocated to the sketches; the hash tables get the rest.
_SKETCH_SHARE = 0.1


def collision_probability(cosine: float) -> float:
    """Return the probability that two unit vectors with this cosine collide in one projection."""
    width_ratio = CELL_WIDTH / math.sqrt(max(2 - 2 * cosine, 1e-12))
    tail = math.sqrt(2 / math.pi) / width_ratio * (1 - math.exp(-(width_ratio**2) / 2))
    return math.erf(width_ratio / math.sqrt(2)) - tail


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round values so that dot products are exact and every task computes the same cells."""
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


@dataclass(frozen=True)
class HashTables:
    """``tables`` hash tables, each keyed by the cells of ``projections`` random projections."""

    projections: int
    tables: int
    seed: int = 77

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_chance: float, bucket_size: int
    ) -> "HashTables":
        """Choose enough projections for about ``bucket_size`` unrelated vectors per bucket, and
        enough tables to cap the false-negative rate at the threshold at ``miss_chance``.
        """
        required = math.log(
            max(num_vectors / bucket_size, 1), 1 / collision_probability(0)
        )
        projections = max(math.ceil(required), _MIN_PROJECTIONS)
        table_recall = collision_probability(threshold) ** projections
        return cls(
            projections, math.ceil(math.log(miss_chance) / math.log1p(-table_recall))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key in every table for each row of ``vectors``."""
        directions, shifts, factors = _sample_hash_parameters(self, vectors.shape[1])
        normalized = _quantize(
            vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        )
        cells = np.floor((normalized @ directions + shifts) / CELL_WIDTH).astype(
            np.int64
        )
        return (
            ((2 * cells + 1) * factors)
            .reshape(-1, self.tables, self.projections)
            .sum(axis=2)
        )


@lru_cache(maxsize=4)
def _sample_hash_parameters(
    hashing: HashTables, dimensions: int
) -> tuple[np.ndarray, ...]:
    count = hashing.tables * hashing.projections
    rng = np.random.default_rng([hashing.seed, dimensions])
    return (
        _quantize(rng.standard_normal((dimensions, count))),
        _quantize(rng.uniform(0, CELL_WIDTH, count)),
        rng.integers(-(2**63), 2**63, count, np.int64),
    )


def _unpack_scaled_vectors(packed: list[bytes], kind: str) -> np.ndarray:
    """Unpack vectors to float64, scaling each by a power of two so that squares stay finite."""
    vectors = (
        np.frombuffer(b"".join(packed), kind)
        .reshape(len(packed), -1)
        .astype(np.float64)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _hash_vectors(rows: DataFrame, hashing: HashTables, kind: str) -> DataFrame:
    """Add a unique ``node`` id to each row, and pack and hash its vector if finite and nonzero."""

    def pack_and_hash(values: list[float] | None) -> tuple:
        if values is None:
            return None, None, None, None
        packed = np.array(values, kind).tobytes()
        matrix = _unpack_scaled_vectors([packed], kind)
        return (
            packed,
            xxh3_128_digest(packed),
            sign_sketch(matrix[0]),
            hashing.buckets(matrix)[0],
        )

    cleaned = rows.withColumn(
        "vector", F.when(_is_finite_nonzero("vector"), F.col("vector"))
    )
    output_schema = (
        "packed binary, fingerprint binary, sketch binary, buckets array<long>"
    )
    hashed = with_computed(cleaned, pack_and_hash, ["vector"], output_schema).drop(
        "vector"
    )
    return materialize(hashed.withColumn("node", F.monotonically_increasing_id()))


def _find_candidate_groups(tolerance: int, tile: tuple, rows: list) -> Rows:
    """Yield the groups of nodes in a tile that are connected by similar sketches, split by block."""
    table, _, first_block, second_block = tile
    if len(rows) < 2:
        return
    sides, nodes, cluster_ids, sketches = zip(*sorted(rows))
    cluster_ids = np.array(cluster_ids)
    left_end = sides.count(False)
    right_start = 0 if first_block == second_block else left_end
    is_candidate = (
        hamming_distances(sketches[:left_end], sketches[right_start:]) <= tolerance
    )
    is_candidate &= cluster_ids[:left_end, None] != cluster_ids[right_start:]
    groups: dict[int, list[int]] = {}
    for member, root in get_spanning_edges(is_candidate, len(nodes)):
        groups.setdefault(root, [root]).append(member)
    for members in groups.values():
        left_nodes, right_nodes = (
            [nodes[i] for i in members if sides[i] == s] for s in (False, True)
        )
        yield table, left_nodes, right_nodes


def _compare_candidates(
    hashing: HashTables, threshold: float, kind: str, circle: tuple, rows: list
) -> Rows:
    """Yield link counts and spanning edges across a group's two sides, or within its only side."""
    _, table = circle
    sides, nodes, cluster_ids, copies, packed = zip(*sorted(rows))
    vectors = _unpack_scaled_vectors(packed, kind)
    cluster_ids = np.array(cluster_ids)
    copies = np.array(copies)
    left_end = sides.count(False)
    right_start = left_end if any(sides) else 0
    squared_norms = (vectors * vectors).sum(axis=1)
    cosines = vectors[:left_end] @ vectors[right_start:].T
    cosines /= np.sqrt(np.outer(squared_norms[:left_end], squared_norms[right_start:]))
    linked = cosines >= threshold if right_start else np.triu(cosines >= threshold, 1)
    linked &= cluster_ids[:left_end, None] != cluster_ids[right_start:]

    # Count each pair only in the first table in which it collides.
    left_idx, right_idx = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(
        linked.any(axis=0)
    )
    if not len(left_idx):
        return
    linked, right_idx = linked[np.ix_(left_idx, right_idx)], right_idx + right_start
    left_buckets = hashing.buckets(vectors[left_idx])
    right_buckets = hashing.buckets(vectors[right_idx])
    for earlier_table in range(table):
        linked &= (
            left_buckets[:, earlier_table, None] != right_buckets[:, earlier_table]
        )
        if not linked.any():
            return
    linked_nodes = [nodes[i] for i in (*left_idx, *right_idx)]
    roots = dict(get_spanning_edges(linked, len(linked_nodes)))
    link_counts = np.concatenate(
        [linked @ copies[right_idx], copies[left_idx] @ linked]
    )
    for i in np.flatnonzero(link_counts).tolist():
        yield linked_nodes[i], int(link_counts[i]), linked_nodes[roots.get(i, i)]


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select(
        "node", *columns, F.posexplode("buckets").alias("table", "bucket")
    )


def _assign_anchor_clusters(
    skewed_nodes: DataFrame, packed_vectors: DataFrame, threshold: float, kind: str
) -> DataFrame:
    """Return the nodes in skewed buckets that are close to their ``anchor``, a central bucket member.

    Cluster ids (``home``) are negative so that any other node can use its node id as a cluster id.
    """
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE

    def is_close(packed: bytes, packed_anchor: bytes) -> tuple[bool]:
        a, b = _unpack_scaled_vectors([packed, packed_anchor], kind)
        return (bool(a @ b >= min_cosine * math.sqrt((a @ a) * (b @ b))),)

    anchored = select_anchors(skewed_nodes).join(packed_vectors, "node")
    paired = splittable_join(
        anchored, packed_vectors.toDF("anchor", "centre"), ["anchor"]
    )
    members = with_computed(
        paired, is_close, ["packed", "centre"], "close boolean"
    ).filter("close")
    return materialize(members.selectExpr("node", "anchor", "-1 - anchor AS home"))


def _build_intra_cluster_links(clusters: DataFrame) -> DataFrame:
    totals = clusters.groupBy("home").agg(F.sum("copies").alias("total"))
    link_count = F.col("total") - F.col("copies")
    return splittable_join(clusters, totals, ["home"]).select(
        "node", link_count, "anchor"
    )


def _count_bucket_blocks(
    skewed_nodes: DataFrame, clusters: DataFrame, block_size: int
) -> DataFrame:
    """Count blocks per skewed bucket: ``inner`` for its largest cluster, ``outer`` for the rest."""
    cluster_size = F.when(F.col("home").isNotNull(), F.col("count"))
    max_cluster_size = F.coalesce(F.max(cluster_size), F.lit(0))
    node_counts = (
        skewed_nodes.join(clusters, "node", "left").groupBy("bucket", "home").count()
    )
    return materialize(
        node_counts.groupBy("bucket").agg(
            F.max_by("home", cluster_size).alias("main_home"),
            F.ceil(max_cluster_size / block_size).alias("inner"),
            F.ceil((F.sum("count") - max_cluster_size) / block_size).alias("outer"),
        )
    )


def _replicate_to_tiles(nodes: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Replicate each sketch to its tiles (block pairs). Inner blocks pair only with outer blocks."""
    num_inner = F.coalesce("inner", F.lit(0))
    num_outer = F.coalesce("outer", F.lit(1))
    is_inner = F.col("home") == F.col("main_home")
    node_hash = F.xxhash64("node")
    block = F.when(is_inner, num_outer + F.pmod(node_hash, num_inner)).otherwise(
        F.pmod(node_hash, num_outer)
    )
    num_tiles = F.when(is_inner, num_outer).otherwise(num_outer + num_inner)
    return (
        _explode_buckets(nodes, "home", "sketch")
        .join(block_counts, "bucket", "left")
        .filter(num_outer > 0)
        .select(
            "*",
            block.alias("own"),
            F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
        )
        .select(
            "table",
            "bucket",
            F.least("own", "other").alias("first"),
            F.greatest("own", "other").alias("second"),
            (F.col("own") > F.col("other")).alias("side"),
            "node",
            "home",
            "sketch",
        )
    )


def _assign_candidate_groups(tiles: DataFrame, tolerance: int) -> DataFrame:
    """Return one row per candidate group and node, keeping the first table for duplicate groups."""
    groups = map_groups(
        tiles,
        ["table", "bucket", "first", "second"],
        partial(_find_candidate_groups, tolerance),
        "table int, ours array<long>, theirs array<long>",
    )
    return materialize(
        groups.groupBy("ours", "theirs")
        .agg(F.min("table").alias("table"))
        .withColumns(
            {"circle": F.monotonically_increasing_id(), "left": F.size("ours")}
        )
        .select("circle", "table", "left", F.posexplode(F.concat("ours", "theirs")))
        .selectExpr("circle", "table", "pos >= left AS side", "col AS node")
    )


def _find_links(
    distinct: DataFrame,
    packed_vectors: DataFrame,
    kind: str,
    hashing: HashTables,
    tolerance: int,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return rows of a ``node``, a partial ``links`` count and a ``partner`` in its component."""
    bucket_sizes = (
        _explode_buckets(distinct).groupBy("bucket").agg(F.count("*").alias("mates"))
    )
    skewed_buckets = materialize(bucket_sizes.filter(F.col("mates") > block_size))
    skewed_nodes = materialize(
        _explode_buckets(distinct).join(skewed_buckets, "bucket").drop("table")
    )
    clusters = _assign_anchor_clusters(skewed_nodes, packed_vectors, threshold, kind)
    nodes = distinct.join(clusters, "node", "left").withColumn(
        "home", F.coalesce("home", "node")
    )
    candidates = _assign_candidate_groups(
        _replicate_to_tiles(
            nodes, _count_bucket_blocks(skewed_nodes, clusters, block_size)
        ),
        tolerance,
    )
    candidate_vectors = candidates.join(nodes, "node").join(packed_vectors, "node")
    verified_links = map_groups(
        candidate_vectors.select(*candidates.columns, "home", "copies", "packed"),
        ["circle", "table"],
        partial(_compare_candidates, hashing, threshold, kind),
        "node long, links long, partner long",
    )
    return materialize(
        verified_links.union(
            _build_intra_cluster_links(clusters.join(distinct, "node"))
        )
    )


def _is_finite_nonzero(vector: str) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists(vector, lambda x: x != 0)


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_chance: float = 1e-4,
    key: str = "vec_id",
    vector: str = "embedding",
    block_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates and return each row's key, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked only if their double-precision cosine similarity is at least ``threshold``. For
    a pair exactly at the threshold, the combined false-negative rate of the hash tables and sketches
    is at most ``miss_chance`` for any input size; it is far lower for closer pairs. ``n_links``
    counts the other rows linked directly. ``component_id`` is the smallest key in the connected
    component, and the row with that key is marked ``kept``.

    Vectors that are null, empty, zero, or contain a null or non-finite value are never linked, nor
    are vectors of different lengths. Null or duplicate keys get no special handling, and other
    columns are ignored. Identical vectors are deduplicated before comparison, and a task compares
    at most two blocks of about ``block_size`` vectors at a time.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    kind = "<f4" if rows.schema["vector"].dataType.elementType == FloatType() else "<f8"
    sketch_miss_chance = _SKETCH_SHARE * miss_chance
    tolerance = hamming_threshold(threshold, sketch_miss_chance)
    bucket_size = block_size // 2
    hashing = HashTables.sized_for(
        rows.count(), threshold, miss_chance - sketch_miss_chance, bucket_size
    )
    hashed = _hash_vectors(rows, hashing, kind)
    distinct = materialize(
        hashed.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(
            F.min("node"),
            F.min("id"),
            F.count("*"),
            F.first("sketch"),
            F.first("buckets"),
        )
        .toDF("fingerprint", "node", "id", "copies", "sketch", "buckets")
    )
    packed_vectors = hashed.select("node", "packed")
    links = _find_links(
        distinct, packed_vectors, kind, hashing, tolerance, threshold, block_size
    )
    results = (
        distinct.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            get_component_min_ids(links, distinct.select("node", "id")), "node", "left"
        )
        .select(
            "fingerprint",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("least_id", "id").alias("least_id"),
        )
    )
    component_id = F.coalesce("least_id", "id")
    return splittable_join(hashed, results, ["fingerprint"], "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )
