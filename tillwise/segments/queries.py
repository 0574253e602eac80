"""Segment reports computed from a directory of tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import add_months
from tillwise.operators.reshape import cast_decimals_to_double
from tillwise.schemas import REPORT_DATE
from tillwise.segments import comparison, rfm
from tillwise.sources.tables import read_customers, read_orders, read_shop

WATCHED_SEGMENTS = ("Champions", "At Risk", "Cant Lose Them", "Lost")


def _read_orders_and_customers(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_orders(spark, folder), read_customers(spark, folder)


def rfm_scores(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each customer's RFM quintile scores and segment, with 1 as the best score.

    One row per known buyer, sorted by spend descending. The segment rules treat high scores as
    good, so these labels are inverted; see ``rfm_scores_best_high``.
    """
    scores = rfm.rfm_scores(
        *_read_orders_and_customers(spark, folder), as_of, rfm.ATTRIBUTE_COLUMNS
    )
    return cast_decimals_to_double(rfm.by_spend(scores))


def rfm_scores_best_high(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return scores and segments with 5 as the best score, so Champions are the best customers.

    One row per known buyer. Uses the same quintiles as ``rfm_scores``, numbered in reverse.
    """
    scores = rfm.rfm_scores(
        *_read_orders_and_customers(spark, folder), as_of, best_score="high"
    )
    return cast_decimals_to_double(scores.drop("rfm_code", "rfm_avg"))


def approx_rfm_scores(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries.

    One row per known buyer, with 1 as the best score. Cheaper than ``rfm_scores``. Tied customers
    always get the same score, so the quintiles may differ in size.
    """
    return cast_decimals_to_double(
        rfm.approx_rfm_scores(*_read_orders_and_customers(spark, folder), as_of)
    )


def rfm_summary(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each segment's customer count, average RFM measures and revenue.

    One row per segment of ``rfm_scores``, sorted by revenue descending, with averages rounded for
    reporting.
    """
    scores = rfm.rfm_scores(*_read_orders_and_customers(spark, folder), as_of)
    return cast_decimals_to_double(rfm.rfm_summary(scores))


def segment_profile(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORT_DATE,
    segments: Collection[str] = WATCHED_SEGMENTS,
) -> DataFrame:
    """Return unrounded averages for ``segments``. All customers are scored before filtering."""
    scores = rfm.rfm_scores(*_read_orders_and_customers(spark, folder), as_of)
    return cast_decimals_to_double(
        rfm.select_segments(rfm.segment_profile(scores), segments)
    )


def segment_migration(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return customer transitions between segments over the six months up to ``as_of``.

    One row per pair of earlier and later segment, with those customers' spend during the period.
    Customers with no prior purchases start in ``New``.
    """
    tables = _read_orders_and_customers(spark, folder)
    return cast_decimals_to_double(
        comparison.segment_migration(*tables, add_months(as_of, -6), as_of)
    )


def segment_category_mix(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each segment's spend by category, for campaign targeting.

    One row per segment and category. An ``affinity`` above 1 means that the segment favours the
    category more than the overall customer base does.
    """
    orders, customers, products = read_shop(spark, folder)
    scores = rfm.rfm_scores(orders, customers, as_of)
    return cast_decimals_to_double(
        comparison.segment_category_mix(scores, orders, products)
    )
