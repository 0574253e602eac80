"""Tests for DataFrame operators against plain Python and Spark's single-task built-ins."""

import math
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    counting_reads,
    quick_settings,
    sort_rows,
    rows,
    settings_changed,
)
from tillwise.operators import (
    cleaning,
    joins,
    medians,
    ordering,
    quantiles,
    reshape,
    timelines,
)
from tillwise.operators.components import connected_components
from tillwise.operators.sampling import stratified_sample
from tillwise.sources.tables import create_small_df

# Use few distinct values, some in one band and some far apart, so bucket boundaries split ties.
values = st.sampled_from(
    [None, -1e9, -0.001, 0.0, 1.0, 1.0, 1.0, 100.0, 100.01, 100.02, 1e300]
)
skewed_keys = st.sampled_from(["hot", "hot", "hot", "a", "b", "z"])


@quick_settings
@given(st.lists(st.tuples(values, values), min_size=10, max_size=60))
@example([(1.0, None)] * 7)
@example([(3.0, 1.0), (2.0, 1.0), (None, 1.0)])
def test_quantile_scores_match_ntile(any_session, pairs):
    records = [(str(row_id), *pair) for row_id, pair in enumerate(pairs)]
    df = create_small_df(any_session, records, "id string, a double, b double")
    measures = {"by_a": F.col("a"), "by_b": -F.col("b")}
    ntile_cols = {
        name: F.ntile(5).over(Window.orderBy(value.asc_nulls_last(), "id"))
        for name, value in measures.items()
    }
    scores = quantiles.quantile_scores(df, measures, tie_break="id")
    assert rows(df.withColumns(scores)) == rows(df.withColumns(ntile_cols))
    bucketed = quantiles.with_bucket(df, F.col("a"), ties=["id"])
    assert rows(bucketed) == rows(df.withColumn("bucket", ntile_cols["by_a"]))


@pytest.mark.parametrize(("size", "expected"), [(3, [1, 1, 1]), (7, [2, 2, 1, 1, 1])])
def test_identical_rows_are_distributed_across_buckets(any_session, size, expected):
    duplicates = any_session.range(size).select(F.lit(9).alias("value"))
    buckets = (
        quantiles.with_bucket(duplicates, F.col("value"), ties=[])
        .groupBy("bucket")
        .count()
    )
    assert rows(buckets) == list(enumerate(expected, start=1))


def test_running_totals_carry_across_slices(scattered):
    amounts = [(n * 37) % 11 - 3 for n in range(200)]
    df = create_small_df(
        scattered, enumerate(amounts), "id int, amount int"
    ).repartition(5)
    ranked = ordering.accumulate_rows(df, ["id"], "amount")
    assert (ranked.size, ranked.total) == (200, sum(amounts))
    assert rows(ranked.rows, "position", "running_total") == list(
        enumerate(accumulate(amounts), 1)
    )


@quick_settings
@given(
    st.lists(st.tuples(skewed_keys, st.sampled_from([None] * 4 + [1, 2])), min_size=30)
)
def test_over_slices_matches_window_functions(scattered, events):
    records = [(step, *event) for step, event in enumerate(events)]
    df = create_small_df(scattered, records, "step int, key string, value int")
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("step")
    window_cols = {
        "before": F.last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "after": F.lead(value).over(window),
        "so_far": F.sum("step").over(window),
    }
    result = ordering.over_slices(
        ordering.slice_by_key(df, "key", ["step"]),
        "key",
        before=ordering.previous_non_null(value),
        after=ordering.following(value),
        so_far=ordering.running_sum(F.col("step")),
    )
    assert rows(result, "step", *window_cols) == rows(
        df.withColumns(window_cols), "step", *window_cols
    )


@quick_settings
@given(st.lists(st.tuples(skewed_keys | st.none(), values), min_size=10, max_size=60))
def test_group_medians_are_exact(any_session, records):
    df = create_small_df(any_session, records, "key string, price double")
    non_null = [record for record in records if None not in record]
    expected = {
        key: statistics.median(v for k, v in non_null if k == key)
        for key, _ in non_null
    }
    assert dict(rows(medians.group_medians(df, "price", by="key"))) == expected


def test_median_of_all_null_column_is_none(spark):
    df = create_small_df(spark, [(1.0, None), (2.0, None)], "a double, b double")
    assert medians.column_medians(df, ["a", "b"]) == {"a": 1.5, "b": None}


def test_semi_and_anti_joins_are_complementary(scattered):
    left = create_small_df(scattered, [("a",), ("a",), ("b",), (None,)], "key string")
    right = create_small_df(scattered, [("a",), ("a",), ("c",), (None,)], "key string")
    assert rows(joins.semi_join(left, right, "key")) == [("a",), ("a",)]
    assert rows(joins.anti_join(left, right, "key")) == [(None,), ("b",)]


def test_prune_by_range_keeps_key_range_and_handles_empty_keys(spark):
    df = spark.range(10)
    assert rows(joins.prune_by_range(df, spark.range(3, 6, 2), "id")) == [
        (3,),
        (4,),
        (5,),
    ]
    assert rows(joins.prune_by_range(df, spark.range(0), "id")) == []


def test_salted_join_matches_unsalted_join(scattered):
    df = scattered.range(100).withColumn("key", F.least(F.col("id"), F.lit(5)))
    lookup = create_small_df(
        scattered, [(5, "hot"), (1, "cold"), (9, "idle")], "key long, tag string"
    )
    salted = joins.salted_join(df, lookup, "key", spread_by="id")
    assert rows(salted) == rows(df.join(lookup, "key"))


def test_as_of_join_selects_latest_effective_version(scattered):
    versions = [
        ("a", None, "stored"),
        ("a", 10, "first"),
        ("a", 20, "second"),
        ("b", 15, "late"),
    ]
    events = [(key, ts) for key in "abc" for ts in range(30)]
    joined = joins.as_of_join(
        create_small_df(scattered, events, "key string, moment int"),
        create_small_df(scattered, versions, "key string, since int, label string"),
        key="key",
        at="moment",
        since="since",
        out="then",
    )

    def label_as_of(key, ts):
        return [
            None,
            *(v for k, since, v in versions if k == key and (since or 0) <= ts),
        ][-1]

    assert rows(joined, "key", "moment", "then.label") == [
        (*e, label_as_of(*e)) for e in events
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain, spokes = range(600), range(1001, 1400)
    edges = [
        *pairwise(chain),
        *((1000, spoke) for spoke in spokes),
        (2000, 2001),
        (2001, 2000),
    ]
    df = create_small_df(spark, [*edges, (3000, 3000)], "a int, b int")
    components = connected_components(df, "a", "b").groupBy("component")
    members = rows(
        components.agg(F.sort_array(F.collect_list("node")).alias("nodes")), "nodes"
    )
    assert members == [([*chain],), ([1000, *spokes],), ([2000, 2001],)]


def test_repeat_rows_handles_zero_and_large_counts(spark):
    df = create_small_df(
        spark, [("none", 0), (None, 2), ("many", 150_000)], "name string, times long"
    )
    repeated = reshape.repeat_rows(df, "times").groupBy("name").count()
    assert rows(repeated) == [(None, 2), ("many", 150_000)]


def test_first_and_last_per_key_keep_whole_rows(spark):
    df = create_small_df(
        spark, [("z", "a", 1), (None, "a", 2)], "note string, key string, step int"
    )
    assert rows(reshape.first_per_key(df, ["key"], ["step"])) == [("z", "a", 1)]
    assert rows(reshape.last_per_key(df, ["key"], ["step"])) == [(None, "a", 2)]


def test_share_of_total_is_null_when_total_is_zero(spark):
    df = create_small_df(spark, [(5,), (-5,)], "amount int")
    assert rows(reshape.share_of_total(df, "amount", "share")) == [
        (-5, None),
        (5, None),
    ]


def test_step_offsets_span_bitmask_boundaries(spark):
    steps = {"a": [58, 59, 59, 60, 70, 71, 500], "b": [-1, 0], "c": [120]}
    df = create_small_df(
        spark, [(k, s) for k in steps for s in steps[k]], "key string, step int"
    )
    expected = {(k, min(seq), s - min(seq)) for k, seq in steps.items() for s in seq}
    offsets = timelines.extract_step_offsets(
        timelines.build_step_bitmasks(df, "key", F.col("step")), "key", within=12
    )
    assert rows(offsets) == sort_rows(row for row in expected if row[2] <= 12)


def test_gaps_between_steps_are_filled_with_zeros(spark):
    totals = create_small_df(spark, [(4, 9), (1, 7)], "step int, total int")
    assert rows(timelines.fill_gaps(totals, "step")) == [(1, 7), (2, 0), (3, 0), (4, 9)]


def test_stratified_sample_is_exact_uniform_and_deterministic(scattered):
    sizes = {"large": 2001, "ten": 10, "one": 1, None: 11}
    records = [
        (name, f"{name}-{n:04}", n) for name, size in sizes.items() for n in range(size)
    ]
    df = create_small_df(scattered, records, "stratum string, id string, rank int")

    def sample(input_df, seed):
        sampled = stratified_sample(input_df, ["stratum"], "id", Fraction(1, 10), seed)
        return rows(sampled, "stratum", "draw_no", "rank", "weight")

    sampled = sample(df, seed=1)
    expected = [
        (name, n + 1)
        for name, size in sizes.items()
        for n in range(math.ceil(size / 10))
    ]
    assert [row[:2] for row in sampled] == sort_rows(expected)
    assert sum(weight for *_, weight in sampled) == pytest.approx(len(records))
    ranks = Counter(rank for name, _, rank, _ in sampled if name == "large")
    assert set(ranks.values()) == {1}
    assert statistics.mean(ranks) / 2000 == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(ranks))
    )
    assert sample(df.repartition(3), seed=1) == sampled != sample(df, seed=2)


def test_combined_imputation_matches_sequential_imputation(any_session):
    records = [
        ("a", 1.0, 1.0),
        ("a", 2.0, None),
        *[("a", None, 4.0)] * 3,
        ("b", 9.0, 7.0),
    ]
    records += [
        ("c", None, None),
        (None, 8.0, 7.0),
        (None, None, 7.0),
        ("b", 11.0, 8.0),
    ]
    df = create_small_df(
        any_session, records, "item string, price double, units double"
    )
    group_imputed = cleaning.impute_group_median(df, "price", by="item")
    imputed = rows(
        cleaning.impute_in_two_steps(df, "price", by="item", others=["units"])
    )
    assert imputed == rows(cleaning.impute_median(group_imputed, ["price", "units"]))
    assert {("a", 1.5, 4.0), ("c", 1.75, 5.5), (None, 1.75, 7.0)} <= set(imputed)


@pytest.mark.parametrize(
    "prices",
    [
        [],
        [None, None],
        [-7.0, -0.0, 0.0, 500.0, 500.5, 1e300],
        [100.01, 100.02, 100.02, 100.03, 100.04, 1.0, None, 9e9],
        [-math.inf, 3.0, 4.0, 5.0, 6.0, math.inf, math.nan],
    ],
)
def test_global_median_matches_sequential_imputation_on_edge_cases(spark, prices):
    records = [(("a", None)[n % 2], price, price) for n, price in enumerate(prices)]
    records += [("unpriced", None, None)] * bool(prices)
    df = create_small_df(spark, records, "item string, price double, units double")
    group_imputed = cleaning.impute_group_median(df, "price", by="item")
    expected = cleaning.impute_median(group_imputed, ["price", "units"]).collect()
    imputed = cleaning.impute_in_two_steps(
        df, "price", by="item", others=["units"]
    ).collect()
    assert sorted(map(repr, imputed)) == sorted(map(repr, expected))


def test_global_median_avoids_full_sort_on_high_cardinality_column(spark, tmp_path):
    size, reads = 40_000, []
    price = F.when(F.col("id") < size, 1000 + F.col("id") / 128)
    item = F.when(price.isNotNull(), F.col("id") % 20)
    df = spark.range(size + 1).select(item.alias("item"), price.alias("price"))
    small_group_conf = settings_changed(spark, {"spark.tillwise.rowsPerGroup": "5000"})
    with small_group_conf, counting_reads(spark, tmp_path, reads):
        imputed = cleaning.impute_in_two_steps(df, "price", by="item", others=[])
    assert rows(imputed.filter("item IS NULL")) == [(None, 1000 + (size - 1) / 256)]
    assert reads[0] < 5 * size
