"""Multi-step jobs that run on a directory of tables.

Files are written to ``location``, or to the workspace if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.customers.activity import compute_customer_activity
from tillwise.functions.draws import DEFAULT_SEED
from tillwise.operators.reshape import cast_decimals_to_double
from tillwise.plans import analysis, generate
from tillwise.plans.dashboard import Dashboard
from tillwise.schemas import REPORT_DATE
from tillwise.sources.tables import read_customers, read_orders, read_shop, read_table
from tillwise.sources.workspace import new_persistent_path


def overall_summary(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the summary metrics of the analysis report.

    The result is one row with the ``sales_kpis`` metrics, the number of distinct segments and the
    number of inactive customers.
    """
    orders = read_orders(spark, folder)
    customer_ids = read_customers(spark, folder).select("customer_id")
    results = analysis.analyze_customers(
        compute_customer_activity(orders, as_of), customer_ids
    )
    return cast_decimals_to_double(results.overall_summary())


def analyze_and_export(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORT_DATE,
    location: str | None = None,
) -> DataFrame:
    """Export the eight standard results and the report, and return the control totals.

    The result has one row per export, with its row count and control column sum as read back from
    the written files.
    """
    output = location or new_persistent_path(spark, "results")
    return analysis.control_totals(
        analysis.analyze_and_export(spark, folder, output, as_of)
    )


def dashboard_snapshot(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the dashboard's KPI cards, churn alert and filter options.

    The result is one row, formatted for display. Use ``Dashboard`` for panels and filtering.
    """
    return Dashboard(read_shop(spark, folder), as_of).snapshot()


def generate_raw_exports(
    spark: SparkSession,
    folder: str,
    seed: int = DEFAULT_SEED,
    location: str | None = None,
) -> DataFrame:
    """Generate dirty exports with as many customers as the shop has, and return fault counts.

    The result has one row per table and fault type, counted from the written files, for comparison
    with the cleaning audit.
    """
    output = location or new_persistent_path(spark, "exports")
    num_customers = read_customers(spark, folder).count()
    generate.generate_exports(
        read_table(spark, folder, "catalog_groups"), num_customers, seed, output
    )
    return generate.count_faults(spark, output)
