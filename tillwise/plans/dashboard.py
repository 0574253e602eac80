"""Dashboard datasets. Rendering is left to the visualization tool."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.churn import outreach, status
from tillwise.cohorts.retention import cohort_grid
from tillwise.functions.display import format_count, format_millions, format_money
from tillwise.operators.reshape import share_of_total
from tillwise.plans.analysis import analyze_all
from tillwise.segments import rfm
from tillwise.session import run_concurrently
from tillwise.sources.tables import Shop, replace_table
from tillwise.sources.workspace import materialize


def _distinct_labels(df: DataFrame, label_column: str) -> Column:
    """Return the distinct values of a low-cardinality column as an ascending array."""
    return df.agg(F.sort_array(F.collect_set(label_column))).scalar()


class Dashboard:
    """Scans the orders on construction and serves panels and filters from materialized results."""

    def __init__(self, shop: Shop, as_of: date):
        analyses = analyze_all(shop, as_of)
        self.kpis, self.scores, self.risk = analyses.customers
        self.segments = materialize(rfm.segment_profile(self.scores))
        self.categories = share_of_total(
            analyses.categories, "total_revenue", "share_pct"
        )
        self.cohorts = cohort_grid(analyses.retention)
        self.top_products = analyses.top_products

    def select_segments(self, segments: Collection[str]) -> DataFrame:
        """Return the profiles of the given segments, sorted by descending revenue."""
        selected = rfm.select_segments(self.segments, segments)
        return selected.orderBy(F.desc("total_revenue"), "rfm_segment")

    def select_statuses(self, statuses: Collection[str]) -> DataFrame:
        """Return the outreach list for the given churn statuses, with display column names."""
        return outreach.with_headings(outreach.build_worklist(self.risk, statuses))

    def snapshot(self) -> DataFrame:
        """Return one row with the KPI cards, the churn alert and the options for both filters."""
        alert = status.churn_alert(self.risk).select(F.struct("*")).scalar()
        return self.kpis.withColumn("alert", alert).select(
            format_millions(F.col("total_revenue")).alias("revenue_card"),
            "active_customers",
            format_count(F.col("total_orders")).alias("orders_card"),
            format_money(F.col("avg_order_value")).alias("avg_order_card"),
            "alert.*",
            _distinct_labels(self.segments, "rfm_segment").alias("segment_choices"),
            _distinct_labels(self.risk, "churn_status").alias("status_choices"),
        )

    def save(self, location: str) -> dict[str, DataFrame]:
        """Overwrite and return one table per panel, for tools that apply their own filters."""
        panels = {
            "snapshot": self.snapshot(),
            "scores": self.scores,
            "segments": self.segments,
            "categories": self.categories,
            "cohorts": self.cohorts,
            "top_products": self.top_products,
            "silent_customers": self.risk,
        }
        write_tasks = {
            n: partial(replace_table, panel, location, n) for n, panel in panels.items()
        }
        return run_concurrently(self.scores.sparkSession, write_tasks)
