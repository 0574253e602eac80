"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import rows, settings_changed
from tillwise.operators.joins import splittable_join, prune_by_range
from tillwise.operators.ordering import SLICE_COL, sort_into_slices
from tillwise.registry import get_queries
from tillwise.sources.tables import read_orders

QUERIES = get_queries()

# The JVM interprets larger methods instead of JIT-compiling them, however often they run.
MAX_JIT_METHOD_BYTES = 8000

# Queries that return a row per customer or order, which a plain window would compute in one task.
RANKED_QUERIES = [
    "rfm_scores",
    "order_value_quintiles",
    "revenue_concentration",
    "churn_survey_sample",
    "synth_orders",
    "tier_at_purchase",
]


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with settings_changed(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def skewed(scattered):
    """Return a 90,000-row DataFrame in which a third of the rows have ``key`` 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return scattered.range(90_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("sales_kpis", {"customer_id", "revenue"}),
        ("top_products", {"product_id", "revenue"}),
        ("cohort_retention", {"customer_id", "order_date"}),
        ("churn_summary", {"customer_id", "order_date", "revenue"}),
        ("sales_cube", {"customer_id", "product_id", "revenue"}),
    ],
)
def test_scans_orders_once_with_pushdown_and_pruning(
    spark, small_shop, plan_of, name, columns
):
    plan = plan_of(QUERIES[name](spark, small_shop))
    (scan,) = [line for line in plan.splitlines() if "shop_orders" in line]
    assert "EqualTo(status,Completed)" in scan
    assert set(re.findall(r"(\w+):", scan.split("ReadSchema:")[1])) == columns | {
        "status"
    }


@pytest.mark.parametrize("name", RANKED_QUERIES)
def test_rankings_avoid_single_partition_cross_join_and_python_udf(
    spark, small_shop, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_shop))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_category_ranking_applies_group_limit_before_shuffle(
    spark, small_shop, plan_of
):
    plan = plan_of(QUERIES["top_products_per_category"](spark, small_shop))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("name", ["segment_profile", "segment_migration"])
def test_scoring_codegen_stays_below_jit_method_limit(spark, small_shop, capsys, name):
    result = QUERIES[name](spark, small_shop)
    result.collect()
    result.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_identical_rows_are_distributed_across_slices(skewed):
    sizes = rows(
        sort_into_slices(skewed.select("key"), ["key"]).groupBy(SLICE_COL).count(),
        "count",
    )
    assert max(sizes) < (20_000,)


def test_skew_join_splits_hot_key_between_aggregations(scattered, skewed, plan_of):
    low_skew_thresholds = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with settings_changed(scattered, low_skew_thresholds):
        joined = splittable_join(skewed, skewed.groupBy("key").count(), ["key"])
        result = joined.groupBy("key").agg(F.max(F.col("id") + F.col("count")))
        assert len(rows(result)) == 60_001
        assert "skew=true" in plan_of(result)


def test_changed_id_range_is_pushed_down_to_scan(spark, small_shop, plan_of):
    changed_ids = spark.range(7, 9).select(
        F.concat(F.lit("ORD-"), "id").alias("order_id")
    )
    plan = plan_of(
        prune_by_range(read_orders(spark, small_shop), changed_ids, "order_id")
    )
    assert "GreaterThanOrEqual(order_id,ORD-7), LessThanOrEqual(order_id,ORD-8)" in plan
