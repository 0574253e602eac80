"""End-to-end pipeline: load raw exports into tables, analyze them and export the results."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.churn.status import HIGH_VALUE_CHURNED
from tillwise.plans import load
from tillwise.plans.analysis import analyze_and_export

log = logging.getLogger(__name__)


def run_pipeline(
    spark: SparkSession, source: str, location: str, output: str, as_of: date
) -> DataFrame:
    """Load the exports into ``location``, analyze them and export the results to ``output``.

    Raises if a stage fails. A rerun skips the load if the same export files have already been
    loaded and verified. Returns totals and inactive customer counts per segment, computed from
    the exported files.
    """
    if load.is_loaded(spark, source, location):
        log.info("%s already holds a verified load of %s", location, source)
    else:
        load.clean_and_load(spark, source, location)
    load.key_dimensions(spark, location)
    exported = analyze_and_export(spark, location, output, as_of)
    return (
        exported["rfm_scores"]
        .join(
            exported["churn_risk"].select("customer_id", "churn_status"),
            "customer_id",
            "left",
        )
        .groupBy("rfm_segment")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("frequency").alias("total_orders"),
            F.sum("monetary").cast("double").alias("total_revenue"),
            F.count("churn_status").alias("silent_customers"),
            F.count_if(F.col("churn_status") == HIGH_VALUE_CHURNED).alias(
                "high_value_churned"
            ),
        )
    )
