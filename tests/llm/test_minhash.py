import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    lower_ascii,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_count_near, assert_matches_sql, rows, settings_changed
from tillwise.llm import definitions, queries, verification
from tillwise.llm.links import get_spanning_edges
from tillwise.llm.minhash import BandingConfig, keep_representatives, near_duplicates
from tillwise.sources.tables import create_small_df


def brute_force_deduplicate(texts, shingle_size):
    def get_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = [get_shingles(split_words(lower_ascii(text))) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    components = reference_components(range(len(texts)), edges)
    return [
        (i, len(shingles), components[i], i == components[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def mutate_text(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_handles_edge_case_texts_threshold_boundary_and_conflicting_columns(spark):
    words = prose(1, 14).split()
    boundary_texts = [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    text_variants = [
        "ONE",
        "twice  THE same\ntext",
        "É",
        "é",
        EDGE_CASE_TEXTS[-1] + " and more",
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, *text_variants]
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "component_id", "fingerprint"
    )
    actual = rows(near_duplicates(docs))
    assert actual == brute_force_deduplicate(texts, 5)
    assert [component for _, _, component, _ in actual[11:]] == [
        11,
        11,
        13,
        3,
        4,
        16,
        17,
        10,
    ]


def test_skewed_buckets_chains_and_shared_passages_match_brute_force(scattered):
    base_text = prose(1, 120)
    passage = prose(2, 100)
    chain_words = prose(3, 400).split()
    texts = [
        *(mutate_text(base_text, 1, seed) for seed in range(60)),
        *(mutate_text(base_text, 4 + seed % 6, seed) for seed in range(120)),
        *(f"{passage} {prose(seed, 8 + seed % 25)}" for seed in range(10, 90)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)),
        *[prose(4)] * 50,
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_deduplicate(texts, 2)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    assert (
        rows(near_duplicates(documents(scattered, texts), 2, block_size=8)) == expected
    )


def test_tile_assignment_builds_no_extra_structs(spark, monkeypatch, capsys):
    """Compiling code that builds many structs per row uses hundreds of MB of executor memory."""
    original_map_groups = verification.map_groups
    struct_counts = []
    n_join_keys = 2

    def spy_map_groups(tiles_df, *args, **kwargs):
        with settings_changed(spark, {"spark.sql.adaptive.enabled": "false"}):
            tiles_df.select("*").explain("codegen")
        struct_counts.append(capsys.readouterr().out.count("GenericInternalRow("))
        return original_map_groups(tiles_df, *args, **kwargs)

    monkeypatch.setattr(verification, "map_groups", spy_map_groups)
    texts = [prose(1), f"{prose(1)} more", prose(2)]
    assert rows(near_duplicates(documents(spark, texts))) == brute_force_deduplicate(
        texts, 5
    )
    assert set(struct_counts) == {n_join_keys}


def test_preserves_null_keys_and_removes_duplicate_rows(spark):
    a, b, c = prose(1), prose(2), prose(3)
    records = [
        (1, a),
        (1, a),
        (2, a),
        (2, a),
        (3, b),
        (4, f"{b} x"),
        (None, c),
        (None, a),
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, records, "doc_id long, text string"), "kept", "rows"
    )
    components_df = near_duplicates(docs)
    assert rows(components_df, "doc_id", "component_id", "kept") == [
        *[(None, None, True)] * 2,
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 3, True),
        (4, 3, False),
    ]
    deduplicated_df = keep_representatives(docs, components_df)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id") == [(None,), (None,), (1,), (3,)]


def test_handles_empty_input(spark):
    assert rows(near_duplicates(documents(spark, []))) == []


def test_false_negative_rate_matches_theoretical_probability():
    banding = BandingConfig(collections=2, halves=4, rows=4)
    rng = np.random.default_rng(1)
    n_missed = 0
    for _ in range(3000):
        shingle_hashes = rng.integers(0, 2**64, 100, np.uint64)
        matches = banding.half_keys(shingle_hashes[:90]) == banding.half_keys(
            shingle_hashes[10:]
        )
        n_missed += matches.reshape(2, 4).sum(axis=1).max() < 2
    assert_count_near(n_missed, 3000 * banding.miss_chance(0.8))
    assert BandingConfig().miss_chance(0.8) < 5e-6


def test_rejects_threshold_too_low_for_banding_config(spark):
    with pytest.raises(ValueError, match="too selective"):
        near_duplicates(documents(spark, []), threshold=0.5)


@pytest.mark.parametrize("size", [30, 60])
def test_spanning_edges_preserve_connected_components(size):
    adjacency = np.random.default_rng(size).random((30, 30)) < 0.03
    edges = [
        (row, size - 30 + column) for row, column in np.argwhere(adjacency).tolist()
    ]
    components = reference_components(range(size), edges)
    assert dict(get_spanning_edges(adjacency, size)) == {
        k: v for k, v in components.items() if k != v
    }


def test_query_matches_reference_sql(spark, medium_shop):
    result_df = queries.near_duplicate_documents(spark, medium_shop)
    assert_matches_sql(result_df, definitions.NEAR_DUPLICATE_DOCUMENTS, medium_shop)
