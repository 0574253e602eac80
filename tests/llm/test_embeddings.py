import math

import numpy as np
import pytest

from tests.llm.support import reference_components, with_conflicting_columns
from tests.support import assert_count_near, assert_matches_sql, rows
from tillwise.llm import definitions, queries
from tillwise.llm.embeddings import (
    HashTables,
    collision_probability,
    cluster_similar_vectors,
)
from tillwise.sources.tables import replace_table, create_small_df

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def make_vectors_df(spark, vectors, element_type="double"):
    return create_small_df(
        spark, list(enumerate(vectors)), f"vec_id long, embedding array<{element_type}>"
    )


def make_clustered_vectors():
    """Generate a dense cluster, near-threshold clusters, exact duplicates and unrelated vectors."""
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((12, 32))
    dense = centroids[0] + 0.05 * rng.standard_normal((150, 32))
    borderline = centroids[np.arange(240) % 12] + 0.35 * rng.standard_normal((240, 32))
    groups = [
        dense,
        borderline,
        borderline[:20],
        borderline[:20],
        rng.standard_normal((200, 32)),
    ]
    return rng.permutation(np.concatenate(groups))


def test_link_counts_and_components_match_brute_force(scattered):
    matrix = make_clustered_vectors()
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = reference_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    result_df = cluster_similar_vectors(
        make_vectors_df(scattered, matrix.tolist()), miss_chance=1e-7, block_size=40
    )
    assert rows(result_df) == [
        (k, adjacency[k].sum() - 1, components[k], components[k] == k)
        for k in components
    ]


def test_counts_dense_cluster_links_without_pairwise_comparison(spark):
    # A block size of 20 would produce more than 100,000 tiles per hash table.
    vectors = 1 + 0.01 * np.random.default_rng(1).standard_normal((10_000, 8))
    result_df = cluster_similar_vectors(
        make_vectors_df(spark, vectors.tolist()), miss_chance=0.01, block_size=20
    )
    assert rows(result_df) == [
        (vec_id, 9_999, 0, vec_id == 0) for vec_id in range(10_000)
    ]


def test_handles_edge_case_vectors_threshold_boundary_and_conflicting_columns(spark):
    boundary = [[3.0, 1.0, 0.0], [3.0, 0.0, 1.0], [3.0, 0.0, -1.001]]
    extremes = [[1e300, 1e300], [1e-300, 1e-300], [-1.0, -1.0], [1.0, 1.0, 0.0, 0.0]]
    df = with_conflicting_columns(
        make_vectors_df(spark, [*boundary, *extremes, *INVALID_VECTORS * 2]),
        "kept",
        "vector",
    )
    actual = rows(
        cluster_similar_vectors(df, miss_chance=1e-7),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert actual[:5] == [(0, 1, 0), (1, 1, 0), (2, 0, 2), (3, 1, 3), (4, 1, 3)]
    assert actual[5:] == [(vec_id, 0, vec_id) for vec_id in range(5, 21)]


def test_preserves_rows_with_null_and_duplicate_keys(spark):
    records = [
        (7, [1.0, 0.0]),
        (7, [1.0, 0.0]),
        (None, [1.0, 0.01]),
        (None, [0.0, 1.0]),
    ]
    result_df = cluster_similar_vectors(
        create_small_df(spark, records, "vec_id long, embedding array<float>")
    )
    assert rows(result_df) == [
        (None, 0, None, True),
        (None, 2, 7, False),
        *[(7, 2, 7, True)] * 2,
    ]


def test_handles_empty_input(spark):
    assert rows(cluster_similar_vectors(make_vectors_df(spark, []))) == []


@pytest.mark.parametrize("cosine", [0.0, 0.9])
def test_collision_rate_matches_theoretical_probability(cosine):
    a, b = HashTables(2, 20_000).buckets(
        np.array([[1, 0], [cosine, math.sqrt(1 - cosine**2)]])
    )
    assert_count_near((a == b).sum(), 20_000 * collision_probability(cosine) ** 2)


@pytest.mark.parametrize("size", [0, 10**4, 10**9])
def test_hash_tables_meet_target_recall_at_any_dataset_size(size):
    lsh = HashTables.sized_for(size, 0.9, 1e-4, 512)
    assert (1 - collision_probability(0.9) ** lsh.projections) ** lsh.tables <= 1e-4
    assert size * collision_probability(0) ** lsh.projections <= 512


def test_query_matches_reference_sql(spark, tmp_path):
    df = make_vectors_df(
        spark, [*make_clustered_vectors().tolist(), *INVALID_VECTORS], "float"
    )
    replace_table(df, data_dir := str(tmp_path), "embeddings")
    result_df = queries.near_duplicate_embeddings(spark, data_dir)
    assert_matches_sql(result_df, definitions.NEAR_DUPLICATE_EMBEDDINGS, data_dir)
