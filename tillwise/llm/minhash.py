"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each table's key is a pair
of *half keys* from a small collection, so m half keys cover m (m - 1) / 2 tables. Based on Andoni
and Indyk, "Efficient algorithms for substring near neighbor problem" (SODA 2006), and Christiani,
"Fast locality-sensitive hashing frameworks for approximate near neighbor search" (SISAP 2019).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillwise.llm.links import get_component_min_ids
from tillwise.llm.selection import semi_join_keys, anti_join_keys
from tillwise.llm.tasks import to_utf8, with_computed
from tillwise.llm.verification import find_verified_edges
from tillwise.llm.words import hash_ngrams, hash_words
from tillwise.operators.joins import splittable_join
from tillwise.sources.workspace import materialize

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings: independent ``collections`` of ``halves`` half keys, each of ``rows`` minhashes.

    The defaults give 198 tables with keys of 8 minhashes, using 144 minhashes instead of 1,584.
    Their false negative rate is 5 per million pairs at a similarity of 0.8, and far lower above it.
    """

    collections: int = 3
    halves: int = 12
    rows: int = 4
    seed: int = 77

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative probability: no collection has two matching half keys."""
        p_match = similarity**self.rows
        p_at_most_one = (1 - p_match) ** (self.halves - 1) * (
            1 + (self.halves - 1) * p_match
        )
        return p_at_most_one**self.collections

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        n_hashes = self.collections * self.halves * self.rows
        odd_factors = (
            np.random.default_rng(self.seed).integers(
                0, 2**64, (2, n_hashes), np.uint64
            )
            | 1
        )
        return odd_factors[0].astype(np.uint32)[:, None], odd_factors[1]

    def half_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the half keys of a non-empty set of hashed shingles, ordered by collection."""
        permutation_factors, mixing_factors = self._factors
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)
        starts = range(0, len(hashes32), _SHINGLE_BATCH_SIZE)
        batches = (hashes32[start : start + _SHINGLE_BATCH_SIZE] for start in starts)
        minhashes = np.minimum.reduce(
            [(permutation_factors * batch).min(axis=1) for batch in batches]
        )
        return (
            (minhashes * mixing_factors)
            .reshape(-1, self.rows)
            .sum(axis=1)
            .view(np.int64)
        )


def hash_shingles(text: bytes, size: int) -> np.ndarray:
    """Return sorted, distinct hashes of ``size``-word shingles. A shorter text is one shingle."""
    word_hashes = hash_words(text.lower())
    hashes = np.sort(hash_ngrams(word_hashes, min(size, len(word_hashes))))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _assign_lsh_buckets(
    distinct_sketches: DataFrame, banding: BandingConfig
) -> DataFrame:
    """Assign each node a ``bucket`` in every table where it could collide with another node.

    Keys collide only if both halves match, so singleton half keys are dropped before pairing.
    """
    half_keys = distinct_sketches.select(
        "node", F.posexplode("halves").alias("slot", "half")
    )
    shared_half_keys = materialize(
        half_keys.groupBy("half").count().filter("count > 1").select("half")
    )
    collections = materialize(
        half_keys.join(shared_half_keys, "half", "semi")
        .groupBy("node", F.floor(F.col("slot") / banding.halves).alias("collection"))
        .agg(F.sort_array(F.collect_set("half")).alias("halves"))
        .filter(F.size("halves") > 1)
    )
    first_halves = collections.select(
        "node", "halves", F.posexplode("halves").alias("at", "first")
    )
    second_halves = F.slice("halves", F.col("at") + 2, F.size("halves"))
    pairs = first_halves.select(
        "node", "first", F.explode(second_halves).alias("second")
    )
    return pairs.select("node", F.xxhash64("first", "second").alias("bucket"))


def _get_bucket_members(node_buckets: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, deduplicating buckets with identical members."""
    membership_aggs = F.count("*").alias("mates"), F.bit_xor(F.xxhash64("node")).alias(
        "roster"
    )
    shared_buckets = (
        node_buckets.groupBy("bucket").agg(*membership_aggs).filter("mates > 1")
    )
    distinct_buckets = (
        shared_buckets.groupBy("mates", "roster")
        .agg(F.min("bucket").alias("bucket"))
        .drop("roster")
    )
    return materialize(node_buckets.join(distinct_buckets, "bucket"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: BandingConfig = BandingConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = 128,
) -> DataFrame:
    """Return the integer key, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard
    similarity of their full sets of hashed shingles is at least ``threshold``. ``component_id`` is
    the minimum key in the connected component, and the document with that key is kept.

    Null texts and texts with no words never match. Rows with a null key never match and are kept.
    Rows with the same key are treated as one document, and other columns are ignored.
    ``block_size`` controls the size of the set comparison tasks. Raises ``ValueError`` if the false
    negative rate of ``banding`` at ``threshold`` exceeds 0.1%.
    """
    if banding.miss_chance(threshold) > 1e-3:
        raise ValueError(f"{banding} is too selective for a similarity of {threshold}")

    def compute_sketch(text: bytes) -> tuple:
        shingles = hash_shingles(text, shingle_words)
        if not len(shingles):
            return 0, None, None
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            banding.half_keys(shingles),
        )

    texts = docs.select(
        F.col(key_col).cast("long").alias("id"), to_utf8(text_col).alias("text")
    )
    sketch_schema = "n_shingles long, fingerprint binary, halves array<long>"
    sketches = materialize(
        with_computed(texts, compute_sketch, ["text"], sketch_schema).drop("text")
    )
    distinct_sketches = materialize(
        sketches.dropna(subset=["id", "fingerprint"])
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node"), F.first("halves").alias("halves"))
    )
    members = _get_bucket_members(_assign_lsh_buckets(distinct_sketches, banding))
    candidates = with_computed(
        semi_join_keys(texts, texts["id"], members.select("node")),
        lambda text: (hash_shingles(text, shingle_words).tobytes(),),
        ["text"],
        "elements binary",
    )
    shingle_sets = materialize(
        candidates.select(F.col("id").alias("node"), "elements").distinct()
    )
    edges = find_verified_edges(
        members, shingle_sets, Fraction(threshold).limit_denominator(), block_size
    )

    components = distinct_sketches.join(get_component_min_ids(edges), "node", "left")
    min_ids = components.select(
        "fingerprint", F.coalesce("least_id", "node").alias("least_id")
    )
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("least_id", "id"))
    return splittable_join(sketches, min_ids, ["fingerprint"], "left").select(
        F.col("id").alias(key_col),
        "n_shingles",
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def keep_representatives(
    docs: DataFrame, components: DataFrame, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``components``, deduplicated by key."""
    key_stats = (
        components.dropna(subset=key_col)
        .groupBy(key_col)
        .agg(F.count("*"), F.bool_or("kept"))
    )
    affected_keys = materialize(
        key_stats.toDF("id", "rows", "kept").filter("rows > 1 OR NOT kept")
    )
    unaffected_docs = anti_join_keys(docs, docs[key_col], affected_keys.select("id"))
    duplicate_key_docs = semi_join_keys(
        docs, docs[key_col], affected_keys.filter("kept").select("id")
    )
    return unaffected_docs.union(duplicate_key_docs.dropDuplicates([key_col]))
