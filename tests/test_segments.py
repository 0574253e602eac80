"""Tests for RFM scoring and segmentation."""

import math
from collections import Counter
from itertools import product

import pytest

from tests.support import customers, days_ago, orders, rows
from tillwise.schemas import REPORT_DATE
from tillwise.segments import comparison, queries, rfm
from tillwise.sources.tables import create_small_df


@pytest.fixture
def ladder(spark):
    """Return orders and customers where A to E rank best to worst on all three RFM measures."""
    sales = [
        {"customer_id": customer_id, "order_date": days_ago(1 + 100 * rank)}
        for rank, customer_id in enumerate("ABCDE")
        for _ in range(5 - rank)
    ]
    return orders(spark, *sales, {"customer_id": "stranger"}), customers(
        spark, *"ABCDE", "idle"
    )


def test_segment_rules_cover_all_score_combinations(spark):
    scores = create_small_df(
        spark, product(range(1, 6), repeat=3), "r int, f int, m int"
    )
    segments = scores.select(rfm.assign_segment(scores.r, scores.f, scores.m))
    assert Counter(name for (name,) in rows(segments)) == {
        "Champions": 8,
        "Loyal Customers": 19,
        "Potential Loyalists": 30,
        "At Risk": 18,
        "Cant Lose Them": 8,
        "Lost": 5,
        "Needs Attention": 37,
    }


@pytest.mark.parametrize(
    ("best_score", "best", "worst"),
    [
        ("low", ("111", "Lost"), ("555", "Champions")),
        ("high", ("555", "Champions"), ("111", "Lost")),
    ],
)
def test_segment_labels_are_inverted_unless_best_score_is_high(
    ladder, best_score, best, worst
):
    scores = rfm.rfm_scores(*ladder, REPORT_DATE, best_score=best_score)
    first, *middle, last = rows(scores, "customer_id", "rfm_code", "rfm_segment")
    assert (first, len(middle), last) == (("A", *best), 3, ("E", *worst))


def test_ties_break_by_lexicographic_id_and_null_dates_rank_last(spark):
    undated_order = {"customer_id": "C1", "order_date": None}
    sales = orders(spark, undated_order, {"customer_id": "C9"}, {"customer_id": "C10"})
    scores = rfm.rfm_scores(sales, customers(spark, "C1", "C9", "C10"), REPORT_DATE)
    assert rows(scores, "customer_id", "rfm_code") == [
        ("C1", "311"),
        ("C10", "122"),
        ("C9", "233"),
    ]


def test_empty_segment_filter_returns_no_rows(spark, small_shop):
    assert rows(queries.segment_profile(spark, small_shop, segments=[])) == []


def test_invalid_arguments_raise_value_error(ladder):
    with pytest.raises(ValueError, match="best_score"):
        rfm.rfm_scores(*ladder, REPORT_DATE, best_score="middle")
    with pytest.raises(ValueError, match="lies after"):
        comparison.segment_migration(*ladder, earlier=REPORT_DATE, later=days_ago(1))


def test_approx_rfm_scores_are_within_rank_tolerance(spark, any_shop):
    scores = queries.approx_rfm_scores(spark, any_shop).toPandas()
    tolerance = 0.01 + 1 / len(scores)
    sort_keys = (
        scores.recency_days.fillna(math.inf),
        -scores.frequency,
        -scores.monetary,
    )
    for name, values in zip(rfm.SCORE_COLUMNS, sort_keys):
        rank_fraction = (values.rank(method="min") - 1) / len(scores)
        lower, upper = (
            1 + (5 * (rank_fraction + error)) // 1 for error in (-tolerance, tolerance)
        )
        assert scores[name].between(lower.clip(1, 5), upper.clip(1, 5)).all()
        by_value = scores[name].groupby(values)
        assert by_value.min().equals(by_value.max())
        assert by_value.min().is_monotonic_increasing
