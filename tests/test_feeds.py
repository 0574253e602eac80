"""Tests that feed results are unaffected by batching, ordering, redelivery and failure recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import support
from tests.support import (
    assert_matches_sql,
    at,
    make_customer_change,
    counting_reads,
    make_order_event,
    rows,
    stopping_at,
)
from tillwise.definitions import load_definition
from tillwise.feeds import history, monthly, queries
from tillwise.feeds.activity import ActivitySummary
from tillwise.feeds.changes import ChangeLog
from tillwise.feeds.merge import MergedCustomers, MergedOrders
from tillwise.feeds.monthly import MonthlyOrders
from tillwise.sources import batches, files
from tillwise.sources.tables import read_orders, read_table

pytestmark = pytest.mark.usefixtures("short_generations")

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 15) for month in (1, 2, 3, 4))


def test_order_merge_handles_overlapping_batches_and_resumes_after_failure(
    spark, awkward_shop, tmp_path
):
    feed_df = read_table(spark, awkward_shop, "order_feed")
    batch_dfs = [
        feed_df.filter(F.col("event_id") % 3 == batch_index) for batch_index in range(3)
    ]
    merged = MergedOrders(spark, str(tmp_path))
    merged.start_from(read_orders(spark, awkward_shop))
    merged.merge(batch_dfs[2])
    rows_before_failure = rows(merged.read())
    with stopping_at(ChangeLog, "apply"):
        merged.merge(batch_dfs[0])

    resumed = MergedOrders(spark, str(tmp_path))
    resumed.start_from(support.orders(spark))
    assert rows(resumed.read()) == rows_before_failure
    for batch_df in batch_dfs:
        resumed.merge(batch_df)
    assert_matches_sql(
        resumed.read(), load_definition("merge_order_feed"), awkward_shop
    )
    invalid_df = feed_df.filter(
        "customer_id IS NULL OR product_id IS NULL OR revenue IS NULL"
    )
    assert rows(resumed.quarantined(), "event_id") == rows(
        invalid_df.distinct(), "event_id"
    )


def test_only_newer_upsert_restores_deleted_customer(spark, tmp_path):
    merged = MergedCustomers(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        merged.read()
    merged.start_from(support.customers(spark, "C", tier="Gold"))

    def merge_and_read(*changes):
        merged.merge(support.customer_feed(spark, *changes))
        return rows(merged.read(), "customer_id", "tier")

    assert (
        merge_and_read(
            make_customer_change(1, "C", at(days=5), "delete"),
            make_customer_change(2, "X", at(days=5), "delete"),
        )
        == []
    )
    assert merge_and_read(make_customer_change(3, "C", at(days=4), tier="Silver")) == []
    assert merge_and_read(make_customer_change(0, "C", at(days=5), tier="Silver")) == []
    assert merge_and_read(make_customer_change(4, "C", at(days=5))) == [("C", None)]


def test_history_skips_no_op_changes_and_leaves_gap_after_delete(spark):
    feed_df = support.customer_feed(
        spark,
        make_customer_change(1, "C", at(days=1), tier="Gold", full_name="Renamed"),
        make_customer_change(2, "C", at(days=2), tier="Overruled"),
        make_customer_change(3, "C", at(days=2), "delete"),
        make_customer_change(4, "C", at(days=3), "delete"),
        make_customer_change(5, "C", at(days=4), tier="Gold"),
    )
    versions_df = history.customer_history(
        support.customers(spark, "C", tier="Gold"), feed_df
    )
    assert rows(versions_df, "version_no", "tier", "valid_from", "valid_to") == [
        (1, "Gold", None, at(days=2)),
        (2, "Gold", at(days=4), None),
    ]


def test_as_of_join_includes_change_with_same_timestamp(spark):
    changes = [
        make_customer_change(1, "C", at(days=1), tier="Silver"),
        make_customer_change(2, "C", at(days=2), "delete"),
    ]
    events = [make_order_event(day, f"O{day}", at(days=day)) for day in range(3)]
    events += [
        make_order_event(3, "O0", at(days=9)),
        make_order_event(4, "O3", at(days=1), customer_id="X"),
    ]
    result = history.join_attributes_as_of_purchase(
        support.order_feed(spark, *events),
        support.customers(spark, "C", tier="Gold"),
        support.customer_feed(spark, *changes),
    )
    expected = [
        ("stored", "Gold"),
        ("feed", "Silver"),
        ("deleted", None),
        ("unknown", None),
    ]
    assert [row[1:] for row in rows(result, "order_id", "origin", "tier")] == expected


def test_returns_roll_back_activity_dates_exactly_once_after_failure(spark, tmp_path):
    stored_df = support.orders(
        spark,
        {"order_id": "early", "order_date": JANUARY},
        {"order_id": "late", "order_date": MARCH},
        {"order_id": "only", "customer_id": "D"},
    )
    return_events = [
        make_order_event(n, i, at(days=1), status="Returned")
        for n, i in enumerate(["late", "only"])
    ]
    summary = ActivitySummary(str(tmp_path), stored_df)
    summary.open()
    with stopping_at(files, "write_text"):
        summary.apply("returns", support.order_feed(spark, *return_events))
    assert rows(summary.read(), "customer_id", "total_orders") == [("C", 2), ("D", 1)]

    resumed = ActivitySummary(str(tmp_path), stored_df)
    for label in ("returns", "returns", "redelivered"):
        resumed.apply(label, support.order_feed(spark, *return_events))
        assert rows(resumed.read()) == [("C", 1, 10, JANUARY, JANUARY)]
    assert resumed.applied() == ["opening", "returns", "redelivered"]


def test_restatement_rewrites_only_affected_partitions(spark, tmp_path):
    def get_partition_mtimes(month):
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob(f"*={month}/*.parquet")
        }

    order_dates = {"stays": JANUARY, "moves": FEBRUARY, "undated": None}
    table = MonthlyOrders(spark, str(tmp_path))
    stored_records = (
        {"order_id": order_id, "order_date": day}
        for order_id, day in order_dates.items()
    )
    table.start_from(support.orders(spark, *stored_records))
    mtimes_before = get_partition_mtimes("2024-01")
    date_updates = [
        make_order_event(n, i, at(days=2), order_date=MARCH)
        for n, i in enumerate(["moves", "undated"])
    ]
    assert rows(table.restate(support.order_feed(spark, *date_updates))) == [
        (None, True, 1, 10, 0, 0),
        ("2024-01", False, 1, 10, 1, 10),
        ("2024-02", True, 1, 10, 0, 0),
        ("2024-03", True, 0, 0, 2, 20),
    ]
    assert mtimes_before and get_partition_mtimes("2024-01") == mtimes_before

    table.restate(
        support.order_feed(
            spark, make_order_event(9, "moves", at(days=1), order_date=APRIL)
        )
    )
    assert rows(table.read(), "order_date") == [(JANUARY,), (MARCH,), (MARCH,)]


def test_restatement_resumes_after_failure_between_partitions(spark, tmp_path):
    table = MonthlyOrders(spark, str(tmp_path))
    table.start_from(
        support.orders(spark, {"order_id": "moves", "order_date": FEBRUARY})
    )
    feed_df = support.order_feed(
        spark, make_order_event(1, "moves", at(days=1), order_date=MARCH)
    )
    with stopping_at(monthly, "write_parquet"):
        table.restate(feed_df)
    table.restate(feed_df)
    assert rows(table.read(), "order_date") == [(MARCH,)]


def test_successive_restatements_in_same_location_recover_from_failures(
    spark, tmp_path
):
    def restate(*events):
        support.store_tables(tmp_path, order_feed=support.order_feed(spark, *events))
        result = queries.restate_monthly_sales(spark, str(tmp_path), f"{tmp_path}/job")
        return rows(result, "sales_month", "rewritten", "orders_after")

    def get_january_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("job/*/*=2024-01/*")
        }

    support.store_tables(
        tmp_path, shop_orders=support.orders(spark, {"order_date": JANUARY})
    )
    with stopping_at(files, "write_text"):
        restate()
    restate(make_order_event(1, "first", at(days=1), order_date=FEBRUARY))
    mtimes_before = get_january_mtimes()
    with stopping_at(MonthlyOrders, "_write"):
        restate(make_order_event(2, "second", at(days=2), order_date=MARCH))
    assert restate(make_order_event(3, "third", at(days=3), order_date=APRIL)) == [
        ("2024-01", False, 1),
        ("2024-02", False, 1),
        ("2024-03", False, 1),
        ("2024-04", True, 1),
    ]
    assert mtimes_before and get_january_mtimes() == mtimes_before


def test_activity_refresh_handles_equal_sized_feeds_and_table_reload(spark, tmp_path):
    def refresh(revenue, event):
        folder = support.store_tables(
            tmp_path,
            shop_orders=support.orders(
                spark, {"order_id": "stored", "revenue": revenue}
            ),
            order_feed=support.order_feed(spark, event),
        )
        summary_df = queries.refresh_customer_activity(spark, folder, f"{folder}/job")
        return rows(summary_df, "total_orders", "total_spent")

    assert refresh(10, make_order_event(1, "new", at(days=1), revenue=5)) == [(2, 15)]
    assert refresh(10, make_order_event(2, "newer", at(days=2), revenue=7)) == [(3, 22)]
    assert refresh(
        110, make_order_event(3, "stored", at(days=3), status="Returned")
    ) == [(2, 12)]


@pytest.mark.parametrize("generation", [2, 32])
def test_apply_by_month_commits_one_summary_per_pending_month(
    spark, tmp_path, monkeypatch, generation
):
    monkeypatch.setattr(batches, "BATCHES_PER_GENERATION", generation)
    days = [date(2024, 1, day) for day in range(1, 8)]
    stored_df = support.orders(
        spark,
        *({"order_id": f"C{n}", "order_date": day} for n, day in enumerate(days)),
        {"order_id": "C6", "order_date": days[6]},
        {"order_id": None, "order_date": None},
        *(
            {"order_id": f"D{n}", "customer_id": "D", "order_date": days[n]}
            for n in range(4)
        ),
        {"order_id": "undated", "customer_id": "E", "order_date": None},
        *({"customer_id": "F", "order_date": day, "revenue": None} for day in days[:3]),
        {"order_id": "ownerless", "customer_id": None},
    )
    changes = [
        (0, "D3", {"customer_id": "D", "status": "Returned"}),
        (0, "new", {"customer_id": "G", "order_date": MARCH}),
        (0, "kept", {"customer_id": "G"}),
        (1, "C6", {"status": "Returned"}),
        (1, "brief", {"customer_id": "F", "order_date": days[1]}),
        (1, "again", {"customer_id": "D", "order_date": days[1]}),
        (2, "C5", {"customer_id": "H"}),
        (2, "new", {"customer_id": "H", "order_date": APRIL}),
        (2, "brief", {"status": None}),
        (2, "undated", {"status": "Returned"}),
        (2, "C4", {"status": "Returned", "revenue": None}),
    ]
    events = [
        make_order_event(n, i, at(days=31 * m), **values)
        for n, (m, i, values) in enumerate(changes)
    ]
    feed_df = support.order_feed(spark, *events, *events)
    summary = ActivitySummary(str(tmp_path), stored_df)
    summary.apply_by_month(feed_df.filter(F.col("event_id") < 3))
    with stopping_at(files, "write_text"):
        summary.apply_by_month(feed_df)

    original_record = ActivitySummary._record
    summaries = []

    def record_and_read(self, batch, label):
        original_record(self, batch, label)
        summaries.append(rows(self.read()))

    monkeypatch.setattr(ActivitySummary, "_record", record_and_read)
    for _ in range(2):
        ActivitySummary(str(tmp_path), stored_df).apply_by_month(feed_df)
    null_customer_row = (None, 1, 10, JANUARY, JANUARY)
    customer_d_row = ("D", 4, 40, days[0], days[2])
    november_rows, december_rows = summaries
    assert november_rows == [
        null_customer_row,
        ("C", 7, 70, days[0], days[5]),
        customer_d_row,
        ("E", 1, 10, None, None),
        ("F", 4, 10, days[0], days[2]),
        ("G", 2, 20, JANUARY, MARCH),
    ]
    assert december_rows == [
        null_customer_row,
        ("C", 6, 60, days[0], days[4]),
        customer_d_row,
        ("F", 3, 0, days[0], days[2]),
        ("G", 1, 10, JANUARY, JANUARY),
        ("H", 2, 20, JANUARY, APRIL),
    ]


def test_apply_by_month_scans_history_once_for_all_pending_months(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_GENERATION", 32)
    row_count, read_counts = 5000, []
    replicated_df = support.orders(spark, {}).crossJoin(spark.range(row_count))
    stored_df = replicated_df.withColumn(
        "order_date", F.date_sub("order_date", F.col("id").cast("int"))
    )
    summary = ActivitySummary(f"{tmp_path}/job", stored_df)
    summary.open()
    feed_df = support.order_feed(
        spark, *(make_order_event(n, f"O{n}", at(days=31 * n)) for n in range(3))
    )
    with counting_reads(spark, tmp_path, read_counts):
        summary.apply_by_month(feed_df)
    assert rows(summary.read(), "total_orders", "last_order_date") == [
        (row_count + 3, JANUARY)
    ]
    assert read_counts[0] < 2 * row_count
