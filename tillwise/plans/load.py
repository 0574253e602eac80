"""Clean three CSV exports, load them into tables and verify the load.

The exports are ``customers.csv``, ``products.csv`` and ``orders.csv`` in one directory; each may be
a single file or a directory of files.
"""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning import audit, exports
from tillwise.cleaning.integrity import split_by_unique_key
from tillwise.operators.reshape import union_all
from tillwise.plans.progress import LoadStage, read_progress, write_progress
from tillwise.plans.reports import write_report
from tillwise.schemas import EXPORT_SCHEMAS
from tillwise.session import run_concurrently
from tillwise.sources.csv_records import read_raw_csv
from tillwise.sources.tables import read_table, replace_table, create_small_df
from tillwise.sources.verification import LoadError, verify_counts
from tillwise.sources.workspace import job_scope, materialize

log = logging.getLogger(__name__)

# Cleaned orders are ready for analysis. Customers and products still need ``key_dimensions``.
TARGET_TABLES = {
    "customers": "clean_customers",
    "products": "clean_products",
    "orders": "shop_orders",
}

REPORT_NAME = "cleaning_report.txt"


class _CleaningResult(NamedTuple):
    rows: DataFrame
    audit: dict[str, int]


def export_path(folder: str, name: str) -> str:
    """Return the path of the named export."""
    return f"{folder}/{name}.csv"


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named export with every column as a string."""
    return read_raw_csv(spark, export_path(folder, name), EXPORT_SCHEMAS[name].names)


def _fingerprint_exports(spark: SparkSession, source: str) -> str:
    """Hash the export files' paths, sizes and modification times. Raises if an export is empty."""

    def list_files(name: str) -> DataFrame:
        files_df = spark.read.load(export_path(source, name), format="binaryFile")
        return files_df.filter(F.col("length") > 0).withColumn("export", F.lit(name))

    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    digests = dict(
        union_all(map(list_files, EXPORT_SCHEMAS))
        .groupBy("export")
        .agg(digest)
        .collect()
    )
    if empty := [name for name in EXPORT_SCHEMAS if name not in digests]:
        raise LoadError(f"not even a header in the export of {' and '.join(empty)}")
    return " ".join(str(digests[name]) for name in EXPORT_SCHEMAS)


def _clean_export(spark: SparkSession, source: str, name: str) -> _CleaningResult:
    """Return an export's cleaned rows and audit metrics, reading it only once."""
    raw = read_export(spark, source, name)
    if name == "customers":
        deduplicated = materialize(exports.deduplicate_with_counts(raw))
        cleaned = exports.standardize_customers(deduplicated)
        metrics = audit.audit_customers(deduplicated)
    elif name == "products":
        materialized = materialize(raw)
        cleaned = exports.clean_products(materialized)
        metrics = audit.audit_products(materialized)
    else:
        parsed = materialize(exports.parse_orders(raw))
        cleaned = exports.repair_orders(parsed)
        metrics = audit.audit_orders(parsed)
    return _CleaningResult(cleaned, dict(metrics.select("metric", "value").collect()))


def _store(rows: DataFrame, location: str, name: str) -> Row:
    stored = replace_table(rows, location, TARGET_TABLES[name])
    revenue = F.sum("revenue") if "revenue" in stored.columns else F.lit(None)
    return stored.agg(
        F.count("*").alias("rows"), revenue.cast("double").alias("revenue")
    ).first()


def _summary(
    spark: SparkSession,
    cleaned: Mapping[str, _CleaningResult],
    stored: Mapping[str, Row],
) -> DataFrame:
    count_metrics = ("raw_rows", "clean_rows", "removed_rows")
    return create_small_df(
        spark,
        [
            (name, *map(result.audit.get, count_metrics), *stored[name])
            for name, result in cleaned.items()
        ],
        """table_name string, raw_rows bigint, clean_rows bigint, removed_rows bigint,
           loaded_rows bigint, loaded_revenue double""",
    )


def _build_audit_metrics(
    spark: SparkSession, cleaned: Mapping[str, _CleaningResult]
) -> DataFrame:
    metrics = [
        (name, *metric)
        for name, result in cleaned.items()
        for metric in result.audit.items()
    ]
    return create_small_df(
        spark, metrics, "table_name string, metric string, value bigint"
    )


def clean_and_load(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Clean the exports, overwrite the target tables, verify them and write the cleaning report.

    Every export is read in full before any table is overwritten, so an invalid header leaves the
    previous load intact. Returns each table's row counts.
    """
    fingerprint = _fingerprint_exports(spark, source)
    with job_scope(spark):
        cleaned = run_concurrently(
            spark, {n: partial(_clean_export, spark, source, n) for n in EXPORT_SCHEMAS}
        )
        write_progress(spark, location, LoadStage.LOADING, fingerprint)
        write_tasks = {
            n: partial(_store, result.rows, location, n)
            for n, result in cleaned.items()
        }
        stored = run_concurrently(spark, write_tasks)
    verify_counts(
        expected={name: result.audit["clean_rows"] for name, result in cleaned.items()},
        found={name: result.rows for name, result in stored.items()},
    )

    summary = _summary(spark, cleaned, stored)
    sections = {
        "Removed and repaired": _build_audit_metrics(spark, cleaned),
        "Loaded": summary,
    }
    write_report(spark, f"{location}/{REPORT_NAME}", "Cleaning report", sections)
    write_progress(spark, location, LoadStage.VERIFIED, fingerprint)
    log.info("loaded %s into %s and verified it", source, location)
    return summary


def key_dimensions(spark: SparkSession, location: str) -> None:
    """Build ``shop_customers`` and ``shop_products`` from a verified load, deduplicated by id.

    A duplicate key would fan out its orders in every join. Rejected rows are quarantined in
    ``set_aside_customers`` and ``set_aside_products``. No-op if already done for this load.
    """
    progress = read_progress(spark, location)
    if progress is None or progress.stage < LoadStage.VERIFIED:
        raise LoadError(f"{location} holds no verified load")

    def deduplicate(name: str, key: str) -> None:
        unique, rejected = split_by_unique_key(
            read_table(spark, location, TARGET_TABLES[name]), key
        )
        replace_table(rejected, location, f"set_aside_{name}")
        replace_table(unique, location, f"shop_{name}")

    if progress.stage < LoadStage.KEYED:
        keys = {"customers": "customer_id", "products": "product_id"}
        run_concurrently(
            spark, {name: partial(deduplicate, name, key) for name, key in keys.items()}
        )
        write_progress(spark, location, LoadStage.KEYED, progress.fingerprint)


def is_loaded(spark: SparkSession, source: str, location: str) -> bool:
    """Return whether ``location`` contains a verified load of exactly these export files."""
    progress = read_progress(spark, location)
    if progress is None or progress.stage < LoadStage.VERIFIED:
        return False
    return progress.fingerprint == _fingerprint_exports(spark, source)
