"""Test that streaming results are independent of batching, arrival order, replays and restarts."""

import shutil
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests import support
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    days_ago,
    make_order_event,
    rows,
)
from tillwise.definitions import load_definition
from tillwise.registry import get_queries
from tillwise.schemas import ORDER_FEED_SCHEMA
from tillwise.sources import batches
from tillwise.streaming import job
from tillwise.streaming.alerts import InactivityAlerts
from tillwise.streaming.returns import ReturnMatching
from tillwise.streaming.sales import DailyCategorySales, LiveKpis
from tillwise.streaming.visits import ShoppingVisits

pytestmark = pytest.mark.usefixtures("short_generations")

STREAMS = {
    name: query for name, query in get_queries().items() if name.startswith("stream_")
}


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes a new event file, runs a job and returns its result rows."""
    source, file_counter = tmp_path / "feed", count()
    source.mkdir()

    def process_events(stream_job, *events):
        pq.write_table(
            make_arrow_table(events, ORDER_FEED_SCHEMA),
            source / f"{next(file_counter)}.parquet",
        )
        return rows(stream_job.catch_up(str(source)))

    return process_events


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def long_generations(short_generations, monkeypatch):
    """Defer log compaction so that it does not inflate per-batch read counts."""
    monkeypatch.setattr(batches, "BATCHES_PER_GENERATION", 32)


def test_kpis_are_published_after_every_batch(spark, location, deliver):
    kpis = LiveKpis(
        spark, location, support.orders(spark, {"order_id": "O"}, {"order_id": "O"})
    )
    assert deliver(kpis, make_order_event(1, "O", at(days=1), revenue=7)) == [
        (7, 1, 1, 7.0)
    ]
    assert deliver(kpis, make_order_event(2, "O", at(days=2), status="Returned")) == [
        (None, 0, 0, None)
    ]
    assert rows(kpis.figures.through(2), "batch", "total_orders") == [
        (0, 2),
        (1, 1),
        (2, 0),
    ]


def test_live_kpis_stay_correct_after_orders_reload(spark, tmp_path, location):
    def reload_and_run(revenue, event):
        stored_orders = support.orders(
            spark, {"order_id": "stored", "revenue": revenue}
        )
        folder = support.store_tables(tmp_path, shop_orders=stored_orders)
        support.order_feed(spark, event).write.parquet(
            f"{folder}/order_feed.parquet", "append"
        )
        return rows(
            STREAMS["stream_sales_kpis"](spark, folder, location), "total_revenue"
        )

    assert reload_and_run(10, make_order_event(1, "new", at(days=1), revenue=15)) == [
        (25,)
    ]
    assert reload_and_run(
        110, make_order_event(2, "stored", at(days=2), status="Returned")
    ) == [(15,)]


def test_alerts_and_rankings_respect_date_range(spark, tmp_path):
    folder = support.store_tables(
        tmp_path,
        shop_orders=support.orders(spark),
        shop_products=support.products(spark, P="Toys"),
        order_feed=support.order_feed(
            spark, make_order_event(1, "O", at(days=9), order_date=days_ago(-200))
        ),
    )
    date_range = {"since": days_ago(-200), "until": days_ago(-300)}
    alerts = STREAMS["stream_silence_alerts"](spark, folder, **date_range)
    ranking = STREAMS["stream_top_products"](spark, folder, **date_range)
    assert rows(alerts, "alert_date") == [(days_ago(-291),)]
    assert rows(ranking, "window_end") == [(days_ago(-206),)]


def test_daily_sales_drop_day_with_no_remaining_orders(spark, location, deliver):
    daily_sales = DailyCategorySales(spark, location, support.products(spark, P=None))
    for index, day in enumerate([days_ago(0), days_ago(1)]):
        event = make_order_event(index, "O", at(days=index), order_date=day)
        assert deliver(daily_sales, event) == [(day, None, 1, 1, 10)]


def test_late_arriving_purchase_retracts_inactivity_alert(spark, location, deliver):
    stored_orders = support.make_purchases_df(spark, C=[days_ago(91)])
    alerts = InactivityAlerts(
        spark, location, stored_orders, first=days_ago(0), last=days_ago(-30)
    )
    resolved_alert = ("C", days_ago(0), days_ago(91), days_ago(-1))
    assert deliver(
        alerts, make_order_event(1, "O1", at(days=1), order_date=days_ago(-1))
    ) == [resolved_alert]
    assert (
        deliver(alerts, make_order_event(2, "O2", at(days=0), order_date=days_ago(0)))
        == []
    )


@pytest.mark.usefixtures("long_generations")
def test_batch_reads_state_only_for_affected_customers(spark, location, tmp_path):
    def make_purchases(count):
        return [
            {"customer_id": f"C{n}", "order_date": days_ago(9)} for n in range(count)
        ]

    alerts = InactivityAlerts(
        spark,
        location,
        support.orders(spark, *make_purchases(20_000)),
        days_ago(0),
        days_ago(-90),
    )
    source, read_counts = str(tmp_path / "feed"), []
    for _ in range(2):
        events = [
            make_order_event(n, "O", at(days=0), **fields)
            for n, fields in enumerate(make_purchases(1000))
        ]
        support.order_feed(spark, *events).write.parquet(source, "append")
        with support.counting_reads(spark, tmp_path, read_counts):
            alerts.catch_up(source)
    assert alerts.result().count() == 20_000
    assert 1000 <= read_counts[1] < 5000


def test_late_arriving_event_merges_two_visits(spark, location, deliver):
    visits = ShoppingVisits(spark, location)
    initial_events = [
        make_order_event(minute, f"O{minute}", at(minutes=minute))
        for minute in (0, 100, 130, 190)
    ]
    assert len(deliver(visits, *initial_events)) == 3
    assert deliver(
        visits, make_order_event(160, "O100", at(minutes=160), product_id=None)
    ) == [
        ("C", at(minutes=0), at(minutes=0), 1, 1, 1),
        ("C", at(minutes=100), at(minutes=190), 4, 3, 1),
    ]


def test_long_visits_extend_and_merge_with_out_of_order_events(
    scattered, tmp_path, location, deliver
):
    rng = Random(1)
    events = [
        make_order_event(
            n,
            f"O{rng.randrange(90)}",
            at(minutes=minute),
            product_id=f"P{rng.randrange(40)}",
        )
        for n, minute in enumerate(range(0, 2400, 12))
    ]
    islands = (
        events[10:30]
        + events[60:100]
        + events[120:135]
        + events[150:153]
        + events[180:]
    )
    visits = ShoppingVisits(scattered, location)
    delivered_events = []
    for batch in (islands[::2], islands + events[:5], events[25:65], events[3:170]):
        deliver(visits, *batch)
        delivered_events += batch
        pq.write_table(
            make_arrow_table(delivered_events, ORDER_FEED_SCHEMA),
            tmp_path / "order_feed.parquet",
        )
        assert_matches_sql(
            visits.result(), load_definition("stream_shopping_visits"), tmp_path
        )


@pytest.mark.usefixtures("long_generations")
def test_reads_per_batch_stay_bounded_as_visit_grows(spark, tmp_path, location):
    (source := tmp_path / "order_feed.parquet").mkdir()
    read_counts = []
    for batch_id in range(5):
        events = [
            make_order_event(n, f"O{n:06d}", at(minutes=n), product_id=f"P{n % 50}")
            for n in range(3000 * batch_id, 3000 * (batch_id + 1))
        ]
        pq.write_table(
            make_arrow_table(events, ORDER_FEED_SCHEMA), source / f"{batch_id}.parquet"
        )
        with support.counting_reads(spark, tmp_path, read_counts):
            visits = STREAMS["stream_shopping_visits"](spark, str(tmp_path), location)
    assert rows(visits) == [
        ("C", at(minutes=0), at(minutes=14_999), 15_000, 15_000, 50)
    ]
    assert 3000 <= read_counts[4] < read_counts[1] + 1000


def test_return_matches_late_sale_and_earlier_sale_retracts_match(
    spark, location, deliver
):
    matching = ReturnMatching(spark, location)
    sold_at, returned_at = at(hours=1), at(hours=721)
    assert (
        deliver(matching, make_order_event(1, "O", returned_at, status="Returned"))
        == []
    )
    assert deliver(matching, make_order_event(2, "O", sold_at)) == [
        ("O", "C", "P", 10, sold_at, returned_at)
    ]
    assert deliver(matching, make_order_event(3, "O", at(minutes=59))) == []


def test_running_job_picks_up_new_files(spark, location, tmp_path):
    source = tmp_path / "feed"
    visits = ShoppingVisits(spark, location)
    with pytest.raises(FileNotFoundError):
        visits.start(str(source))
    source.mkdir()
    query = visits.start(str(source), every="100 milliseconds")
    try:
        support.order_feed(spark, make_order_event(1, "O", at(days=0))).write.parquet(
            str(source), "append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(visits.result(), "event_count") == [(1,)]
