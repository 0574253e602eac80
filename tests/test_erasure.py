"""Tests for closed-account data erasure. All names are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests import support
from tests.support import at, make_customer_change, rows, stopping_at
from tillwise.customers import erasure, queries
from tillwise.feeds.queries import merge_customer_feed
from tillwise.schemas import CONTACTS_SCHEMA


@pytest.fixture
def folder(spark, tmp_path):
    def make_customer_df(customer_id, name):
        return support.customers(spark, customer_id, full_name=name)

    return support.store_tables(
        tmp_path / "tables",
        shop_customers=make_customer_df("gone", "Secret Name").union(
            make_customer_df("back", "Open Name")
        ),
        customer_feed=support.customer_feed(
            spark,
            make_customer_change(1, "gone", at(days=1), full_name="Secret Name"),
            make_customer_change(2, "gone", at(days=1), "delete"),
            make_customer_change(3, "back", at(days=1), "delete"),
            make_customer_change(4, "back", at(days=2), full_name="Open Name"),
        ),
        shop_orders=support.orders(
            spark, {"customer_id": "gone"}, {"customer_id": "back"}
        ),
        order_feed=support.order_feed(
            spark, support.make_order_event(1, "O", at(days=1), customer_id="gone")
        ),
        campaign_contacts=support.table(
            spark, [{"customer_id": "gone"}, {}], CONTACTS_SCHEMA
        ),
    )


def test_rerun_after_failure_leaves_no_erased_values_in_output_files(
    spark, folder, tmp_path
):
    output_dir = support.store_tables(
        tmp_path / "copies", shop_customers=support.customers(spark, "gone")
    )
    with stopping_at(
        erasure, "replace_table", lambda df, location, name: "shop" in name
    ):
        queries.erase_closed_accounts(spark, folder, output_dir)
    report_df = queries.erase_closed_accounts(spark, folder, output_dir)
    assert rows(
        report_df, "table_name", "closed_rows", "rows_after", "revenue_after"
    ) == [
        ("campaign_contacts", 1, 1, None),
        ("customer_feed", 2, 4, None),
        ("order_feed", 1, 1, 10),
        ("shop_customers", 1, 1, None),
        ("shop_orders", 1, 2, 20),
    ]
    for path in tmp_path.glob("copies/**/part-*"):
        contents = str(pq.read_table(path).to_pylist())
        assert "Secret" not in contents and (
            "gone" not in contents or "customer_feed" in str(path)
        )
    assert rows(merge_customer_feed(spark, output_dir)) == rows(
        merge_customer_feed(spark, folder)
    )


@pytest.mark.parametrize(
    ("treatment", "fault"),
    [(lambda df: df, "still holds 1 rows"), (lambda df: df.limit(0), "revenue")],
)
def test_faulty_strategy_raises_erasure_error(
    spark, folder, monkeypatch, treatment, fault
):
    monkeypatch.setitem(erasure.ERASURE_STRATEGIES, "shop_orders", treatment)
    with pytest.raises(erasure.ErasureError, match=fault):
        queries.erase_closed_accounts(spark, folder)


def test_erasure_rejects_input_directory_as_output(spark, folder):
    with pytest.raises(ValueError, match="is an input"):
        queries.erase_closed_accounts(spark, folder, folder)
