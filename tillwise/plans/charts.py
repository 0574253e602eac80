"""Build the data series for the six charts from the exported results."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cohorts.retention import cohort_grid
from tillwise.operators.reshape import share_of_total, union_all
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import read_inferred_csv
from tillwise.sources.tables import replace_table

# The label column of each charted export.
LABEL_COLUMNS = {
    "rfm_summary": "rfm_segment",
    "category_revenue": "category",
    "cohort_retention": "cohort",
    "churn_summary": "churn_status",
    "top_products": "product_name",
}


def _build_series(
    df: DataFrame, label_column: str, measures: Sequence[str]
) -> DataFrame:
    wide_df = df.select(
        F.col(label_column).alias("label"), *(F.col(m).cast("double") for m in measures)
    )
    return wide_df.unpivot("label", list(measures), "measure", "value")


def write_chart_series(
    spark: SparkSession, export_dir: str, location: str
) -> DataFrame:
    """Overwrite one (``label``, ``measure``, ``value``) table per chart and return their union."""
    read_tasks = {
        n: partial(read_inferred_csv, spark, f"{export_dir}/{n}", [c])
        for n, c in LABEL_COLUMNS.items()
    }
    segments, categories, retention, churn, products = run_concurrently(
        spark, read_tasks
    ).values()
    # Cast back to decimal so that shares do not depend on summation order.
    revenue = categories.withColumn(
        "total_revenue", F.col("total_revenue").cast("decimal(28,2)")
    )
    shares = share_of_total(revenue, "total_revenue", "share_pct")
    grid = cohort_grid(retention)
    bubble_measures = ["avg_frequency", "avg_monetary", "customer_count"]
    charts = {
        "rfm_segments": _build_series(segments, "rfm_segment", bubble_measures),
        "rfm_revenue": _build_series(
            segments, "rfm_segment", ["total_revenue", "customer_count"]
        ),
        "category_revenue": _build_series(
            shares, "category", ["total_revenue", "share_pct"]
        ),
        "cohort_heatmap": _build_series(grid, "cohort", grid.columns[1:]),
        "churn_risk": _build_series(
            churn, "churn_status", ["customer_count", "total_spent"]
        ),
        "top_products": _build_series(products, "product_name", ["total_revenue"]),
    }
    write_tasks = {
        name: partial(replace_table, df, location, name) for name, df in charts.items()
    }
    written = run_concurrently(spark, write_tasks)
    return union_all(
        df.select(F.lit(name).alias("chart"), "*") for name, df in written.items()
    )
