"""Compute all standard analyses once and export the results."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.churn import status
from tillwise.cohorts.retention import (
    aggregate_purchase_months,
    cohort_checkpoints,
    cohort_matrix,
    compute_retention_from_months,
)
from tillwise.customers.activity import merge_partial_activity, purchase_aggregates
from tillwise.operators.reshape import union_all
from tillwise.orders import completed
from tillwise.plans.progress import raise_if_load_incomplete
from tillwise.plans.reports import write_report
from tillwise.sales.products import best_sellers
from tillwise.sales.revenue import categories_and_products, compute_kpis
from tillwise.segments import rfm
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import read_csv, write_csv
from tillwise.sources.tables import Shop, read_shop
from tillwise.sources.workspace import job_scope, materialize

log = logging.getLogger(__name__)

REPORT_NAME = "analysis_report.txt"

# The column summed as each export's control total, to detect data loss.
CONTROL_COLUMNS = {
    "rfm_scores": "monetary",
    "rfm_summary": "total_revenue",
    "category_revenue": "total_revenue",
    "top_products": "total_revenue",
    "cohort_retention": "active",
    "cohort_matrix": "m1",
    "churn_risk": "total_spent",
    "churn_summary": "total_spent",
}


class CustomerResults(NamedTuple):
    """KPIs, RFM scores and churn risk, computed from a single scan of the orders."""

    kpis: DataFrame
    scores: DataFrame
    risk: DataFrame

    def overall_summary(
        self, exported: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Return the KPIs with the number of segments and of inactive customers.

        If ``exported`` is given, both counts are computed from its small summary tables.
        """
        if exported:
            segment_count = exported["rfm_summary"].agg(F.count("rfm_segment"))
            inactive_count = exported["churn_summary"].agg(
                F.coalesce(F.sum("customer_count"), F.lit(0))
            )
        else:
            segment_count = self.scores.agg(F.count_distinct("rfm_segment"))
            inactive_count = self.risk.agg(F.count("*"))
        counts = {
            "rfm_segments": segment_count.scalar(),
            "silent_customers": inactive_count.scalar(),
        }
        return self.kpis.withColumns(counts)


def analyze_customers(activity: DataFrame, customers: DataFrame) -> CustomerResults:
    """Derive KPIs, RFM scores and churn risk from the output of ``compute_customer_activity``.

    The activity is materialized once. The scores and churn risk include whichever of their
    attribute columns are present in ``customers``.
    """
    attributes = [name for name in rfm.ATTRIBUTE_COLUMNS if name in customers.columns]
    customer_dim = customers.select(
        "customer_id", *attributes, F.lit(True).alias("is_known")
    )
    activity = materialize(activity.join(customer_dim, "customer_id", "left"))
    matched = activity.filter("is_known")
    return CustomerResults(
        kpis=compute_kpis(activity.withColumnRenamed("total_spent", "total_revenue")),
        scores=rfm.score_activity(matched, attributes),
        risk=status.silent_customers(
            matched, [a for a in status.ATTRIBUTES if a in attributes]
        ),
    )


class AnalysisResults(NamedTuple):
    """Materialized results that can be reused without rescanning the orders."""

    customers: CustomerResults
    categories: DataFrame
    top_products: DataFrame
    retention: DataFrame

    def exports(self) -> dict[str, DataFrame]:
        """Return the eight results to export, each sorted in report order."""
        _, scores, risk = self.customers
        return {
            "rfm_scores": rfm.by_spend(scores),
            "rfm_summary": rfm.rfm_summary(scores),
            "category_revenue": self.categories,
            "top_products": self.top_products,
            "cohort_retention": self.retention,
            "cohort_matrix": cohort_matrix(self.retention),
            "churn_risk": status.sort_by_spend(risk),
            "churn_summary": status.churn_summary(risk),
        }


def analyze_all(shop: Shop, as_of: date) -> AnalysisResults:
    """Run the standard analyses in two scans of the orders. Raises if any analysis fails."""
    orders, customers, products = shop
    spark = orders.sparkSession

    def run_customer_analyses() -> dict:
        purchase_months = materialize(
            aggregate_purchase_months(completed(orders), *purchase_aggregates())
        )
        tasks = {
            "customers": lambda: analyze_customers(
                merge_partial_activity(purchase_months, as_of), customers
            ),
            "retention": lambda: materialize(
                compute_retention_from_months(purchase_months)
            ),
        }
        return run_concurrently(spark, tasks)

    run_product_analyses = partial(categories_and_products, orders, products)
    customer_results, product_results = run_concurrently(
        spark, {"buyers": run_customer_analyses, "goods": run_product_analyses}
    ).values()
    categories, sales_by_name = product_results
    retention = customer_results["retention"].sort("cohort", "month_number")
    return AnalysisResults(
        customer_results["customers"],
        categories,
        best_sellers(sales_by_name),
        retention,
    )


def _export(result: DataFrame, path: str) -> DataFrame:
    write_csv(result, path)
    return read_csv(result.sparkSession, path, result.schema)


def export_analyses(shop: Shop, output: str, as_of: date) -> dict[str, DataFrame]:
    """Analyze the three tables, export each result to its own CSV directory and write the report.

    Existing exports are overwritten only after every analysis has succeeded. Returns the exports
    as read back from the written files.
    """
    spark = shop.orders.sparkSession
    with job_scope(spark):
        analyses = analyze_all(shop, as_of)
        write_tasks = {
            n: partial(_export, df, f"{output}/{n}")
            for n, df in analyses.exports().items()
        }
        exported = run_concurrently(spark, write_tasks)
        sections = {
            "Customer segments": exported["rfm_summary"].orderBy(
                F.desc("total_revenue")
            ),
            "Revenue by category": analyses.categories,
            "Retention of the first cohorts, in percent": cohort_checkpoints(
                analyses.retention
            ),
            "Silent customers": exported["churn_summary"].orderBy(
                F.desc("total_spent")
            ),
            "Overall": analyses.customers.overall_summary(exported),
        }
        write_report(
            spark, f"{output}/{REPORT_NAME}", f"Analysis report as of {as_of}", sections
        )
    log.info("exported the results as of %s to %s", as_of, output)
    return exported


def analyze_and_export(
    spark: SparkSession, location: str, output: str, as_of: date
) -> dict[str, DataFrame]:
    """Run ``export_analyses`` on the tables in ``location``. Raises if their load is incomplete."""
    raise_if_load_incomplete(spark, location)
    return export_analyses(read_shop(spark, location), output, as_of)


def control_totals(exported: Mapping[str, DataFrame]) -> DataFrame:
    """Return each export's row count and the sum of its control column."""

    def compute_totals(name: str, column: str) -> DataFrame:
        total = F.coalesce(F.sum(F.col(column).cast("decimal(28,2)")), F.lit(0))
        return exported[name].agg(
            F.lit(name).alias("result_name"),
            F.count("*").alias("row_count"),
            total.cast("double").alias("control_total"),
        )

    return union_all(
        compute_totals(name, column) for name, column in CONTROL_COLUMNS.items()
    )
