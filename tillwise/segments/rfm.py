"""RFM scoring and segmentation.

By default 1 is the best score, while the segment rules treat high scores as good. The labels are
therefore inverted: "Champions" are the least recent and least valuable customers, and "Lost" the
best. This matches the existing reports. Pass ``best_score="high"`` for labels with their
conventional meaning.
"""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import product
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.customers.activity import compute_customer_activity
from tillwise.functions.numbers import ratio, rounded_ratio
from tillwise.operators.quantiles import approx_quantile_scores, quantile_scores
from tillwise.orders import with_customers
from tillwise.sources.workspace import materialize

BestScore = Literal["low", "high"]

SCORE_COLUMNS = ("r_score", "f_score", "m_score")
ATTRIBUTE_COLUMNS = ("full_name", "tier", "region", "channel", "email")

_MEASURE_NAMES = {
    "days_since_order": "recency_days",
    "total_orders": "frequency",
    "total_spent": "monetary",
}

# Maps each segment to a predicate on the R, F and M scores. The first match wins.
SEGMENT_RULES = {
    "Champions": lambda r, f, m: min(r, f, m) >= 4,
    "Loyal Customers": lambda r, f, m: min(r, f, m) >= 3,
    "Potential Loyalists": lambda r, f, m: r >= 3 and f <= 2,
    "At Risk": lambda r, f, m: r <= 2 and min(f, m) >= 3,
    "Cant Lose Them": lambda r, f, m: r <= 2 and f >= 4,
    "Lost": lambda r, f, m: r == 1 and f == 1,
    "Needs Attention": lambda r, f, m: True,
}


def assign_segment(r: Column, f: Column, m: Column) -> Column:
    """Map three scores, each from 1 to 5, to a segment name.

    A lookup array of all 125 combinations references each score only once. A ``when`` chain would
    repeat the score expressions in every filter on the segment, exceeding the JVM's code size limit.
    """
    segment_lookup = [
        next(name for name, predicate in SEGMENT_RULES.items() if predicate(*scores))
        for scores in product(range(1, 6), repeat=3)
    ]
    return F.get(F.lit(segment_lookup), (r - 1) * 25 + (f - 1) * 5 + (m - 1))


def build_sort_keys(
    recency: Column, frequency: Column, monetary: Column
) -> dict[str, Column]:
    """Map each score column to an ascending sort key that ranks the best customers first."""
    return dict(zip(SCORE_COLUMNS, (recency, -frequency, -monetary)))


def _select_measures(activity: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    renamed = activity.withColumnsRenamed(_MEASURE_NAMES)
    return renamed.select("customer_id", *attributes, *_MEASURE_NAMES.values())


def _default_sort_keys() -> dict[str, Column]:
    return build_sort_keys(*map(F.col, _MEASURE_NAMES.values()))


def score_activity(
    activity: DataFrame, attributes: Sequence[str] = (), best_score: BestScore = "low"
) -> DataFrame:
    """Score a materialized ``compute_customer_activity`` result using exact quintiles.

    Ties are broken by ascending customer ID.
    """
    if best_score not in ("low", "high"):
        raise ValueError(f"best_score must be 'low' or 'high', not {best_score!r}")
    measures = _select_measures(activity, attributes)
    scores = quantile_scores(measures, _default_sort_keys(), tie_break="customer_id")
    if best_score == "high":
        scores = {name: 6 - score for name, score in scores.items()}
    r, f, m = map(F.col, SCORE_COLUMNS)
    return measures.withColumns(scores).withColumns(
        {
            "rfm_code": F.concat_ws("", r, f, m),
            "rfm_avg": rounded_ratio(r + f + m, F.lit(3), 2),
            "rfm_segment": assign_segment(r, f, m),
        }
    )


def rfm_scores(
    orders: DataFrame,
    customers: DataFrame,
    as_of: date,
    attributes: Sequence[str] = (),
    best_score: BestScore = "low",
) -> DataFrame:
    """Return the RFM measures, scores and segment of each known customer with a purchase."""
    activity = with_customers(
        compute_customer_activity(orders, as_of), customers, *attributes
    )
    return score_activity(materialize(activity), attributes, best_score)


def by_spend(scores: DataFrame) -> DataFrame:
    """Sort scored customers by spend descending, then by customer ID."""
    return scores.orderBy(F.desc("monetary"), "customer_id")


def approx_rfm_scores(
    orders: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Score customers using approximate quantiles. Avoids a sort; ties get the same score."""
    measures = materialize(
        _select_measures(
            with_customers(compute_customer_activity(orders, as_of), customers)
        )
    )
    return measures.withColumns(approx_quantile_scores(measures, _default_sort_keys()))


def _aggregate_by_segment(scores: DataFrame, **means: Column) -> DataFrame:
    return (
        scores.groupBy("rfm_segment")
        .agg(
            F.count("*").alias("customer_count"),
            *(mean.alias(name) for name, mean in means.items()),
            F.sum("monetary").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "rfm_segment")
    )


def rfm_summary(scores: DataFrame) -> DataFrame:
    """Return each segment's size, rounded averages and revenue, sorted by revenue descending."""

    def mean(measure: str, scale: int) -> Column:
        return rounded_ratio(F.sum(measure), F.count(measure), scale)

    return _aggregate_by_segment(
        scores,
        avg_recency_days=mean("recency_days", 0),
        avg_frequency=mean("frequency", 1),
        avg_monetary=mean("monetary", 2),
    )


def segment_profile(scores: DataFrame) -> DataFrame:
    """Return each segment's size, unrounded averages and revenue, sorted by revenue descending."""

    def mean(measure: str) -> Column:
        return ratio(F.sum(measure), F.count(measure))

    return _aggregate_by_segment(
        scores,
        avg_recency=mean("recency_days"),
        avg_frequency=mean("frequency"),
        avg_monetary=mean("monetary"),
    )


def select_segments(df: DataFrame, segments: Collection[str]) -> DataFrame:
    """Filter rows to the given segments. An empty collection matches no rows."""
    return df.filter(F.col("rfm_segment").isin(list(segments)))
