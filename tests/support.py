"""Helpers for building test DataFrames and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.schemas import (
    CUSTOMER_FEED_SCHEMA,
    CUSTOMERS_SCHEMA,
    EXPORT_SCHEMAS,
    ORDER_FEED_SCHEMA,
    ORDERS_SCHEMA,
    REPORT_DATE,
)
from tillwise.sources.tables import replace_table, create_small_df

# Each Hypothesis example runs Spark jobs, so use a small, deterministic set.
quick_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

# Process small tables like large ones: many tasks and no automatic broadcast joins. The time zone
# observes DST and is behind UTC; results must not depend on it.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.tillwise.rowsPerGroup": "1",
}

FEED_START = datetime(2024, 10, 1, tzinfo=UTC)

_ORDER_DEFAULTS = {
    "order_date": date(2024, 1, 15),
    "customer_id": "C",
    "product_id": "P",
    "quantity": 1,
    "unit_price": 10,
    "discount": 0,
    "status": "Completed",
    "revenue": 10,
}


def days_ago(days):
    return REPORT_DATE - timedelta(days=days)


def at(**offset):
    """Return the timestamp at the given offset from ``FEED_START``."""
    return FEED_START + timedelta(**offset)


def make_arrow_table(records, schema):
    """Build an Arrow table from dicts, converting decimal fields and leaving missing ones null."""
    arrow_schema = to_arrow_schema(schema)
    decimal_cols = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    converted = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(converted, arrow_schema)


def table(spark, records, schema):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def orders(spark, *records):
    """Build an orders DataFrame, filling missing fields with completed-order defaults."""
    return table(spark, [_ORDER_DEFAULTS | record for record in records], ORDERS_SCHEMA)


def make_purchases_df(spark, **dates_by_customer):
    """Build a DataFrame with one completed order for each date listed for a customer."""
    records = [
        {"customer_id": customer, "order_date": order_date}
        for customer, dates in dates_by_customer.items()
        for order_date in dates
    ]
    return orders(spark, *records)


def products(spark, **category_by_id):
    """Build a products DataFrame in which every product has the same name."""
    records = [(id_, "Kite", category) for id_, category in category_by_id.items()]
    return create_small_df(
        spark, records, "product_id string, product_name string, category string"
    )


def customers(spark, *ids, **attributes):
    return table(
        spark, [{"customer_id": id_, **attributes} for id_ in ids], CUSTOMERS_SCHEMA
    )


def export(spark, name, *records):
    return table(spark, records, EXPORT_SCHEMAS[name])


def make_order_event(event_id, order_id, changed_at, **values):
    timestamps = {"changed_at": changed_at, "received_at": changed_at}
    return (
        _ORDER_DEFAULTS
        | timestamps
        | {"event_id": event_id, "order_id": order_id}
        | values
    )


def order_feed(spark, *events):
    return table(spark, events, ORDER_FEED_SCHEMA)


def make_customer_change(change_id, customer_id, changed_at, op="upsert", **values):
    timestamps = {"changed_at": changed_at, "received_at": changed_at}
    return (
        timestamps
        | {"change_id": change_id, "customer_id": customer_id, "op": op}
        | values
    )


def customer_feed(spark, *changes):
    return table(spark, changes, CUSTOMER_FEED_SCHEMA)


def store_tables(folder, **tables):
    """Write input tables for a named query to ``folder`` and return its path."""
    for name, df in tables.items():
        replace_table(df, str(folder), name)
    return str(folder)


@contextmanager
def counting_reads(spark, folder, totals):
    """Append to ``totals`` how many rows the enclosed jobs read from files, per the event log."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    name = f"events-{len(totals)}"
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener_args = name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args, conf)
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / name).read_text(encoding="utf-8").splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    totals.append(
        sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
    )


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a single-column function to ``values`` and collect the results."""
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(df["value"])).collect()]


def _normalize_value(value):
    """Normalize timestamps to UTC so results are comparable across engines."""
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-11, abs=1e-9) if type(value) is float else value


def _sort_key(row):
    return [
        (v is not None, float(f"{v:.8g}") if isinstance(v, float) else v) for v in row
    ]


def _to_tuples(result):
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(c.to_pylist() for c in result.columns))
    ]


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def sort_rows(tuples):
    return sorted(tuples, key=_sort_key)


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df, query, folder):
    assert_arrow_matches_sql(df.toArrow(), query, folder, ordered=False)


def assert_arrow_matches_sql(result, query, folder, ordered):
    relation = connect_duckdb(folder).sql(query)
    expected = [tuple(map(_normalize_value, row)) for row in relation.fetchall()]
    actual = _to_tuples(result)
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    assert result.column_names == relation.columns
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or row == tuple(map(_approx_if_float, expected_row))


def assert_count_near(count, expected):
    """Assert that ``count`` is within about five Poisson standard deviations of ``expected``."""
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 2


@contextmanager
def settings_changed(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner, name, when=lambda *args, **kwargs: True):
    """Patch ``owner.name`` to raise ``SimulatedCrash`` and assert that the enclosed job fails."""
    original = getattr(owner, name)

    def inject_crash(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_crash)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
