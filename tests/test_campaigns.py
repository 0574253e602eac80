"""Tests for campaign launches and revenue attribution. All email addresses are synthetic."""

import math

import pytest

from tests import support
from tests.support import assert_matches_sql, at, days_ago, rows, stopping_at
from tillwise.campaigns import launch, queries
from tillwise.campaigns.attribution import attribute_revenue
from tillwise.definitions import load_definition
from tillwise.schemas import CONTACTS_SCHEMA, CUSTOMERS_SCHEMA
from tillwise.sources.tables import read_table


def make_contacts_df(spark, *records):
    """Build contacts from (campaign, customer, timestamp, held_out) tuples, with IDs from 0."""
    contacts = [
        dict(zip(CONTACTS_SCHEMA.names, (n, *record)))
        for n, record in enumerate(records)
    ]
    return support.table(spark, contacts, CONTACTS_SCHEMA)


@pytest.fixture
def churned_shop(spark, tmp_path):
    emails = {f"E{n}": f"e{n}@x.test" for n in range(18)} | {
        "none": " No-Email@x.test",
        "resting": "family@x.test",
        "spender": " Family@x.test\t",
        "frugal": "family@x.test",
        "rested": "rested@x.test",
        "control": "control@x.test",
    }
    revenue = dict.fromkeys(emails, 4000) | {"resting": 9000, "spender": 5000}
    sales = [
        {"customer_id": c, "order_date": days_ago(300), "revenue": revenue[c]}
        for c in emails
    ]
    accounts = [
        {"customer_id": customer, "email": email} for customer, email in emails.items()
    ]
    return support.store_tables(
        tmp_path / "tables",
        shop_orders=support.orders(spark, *sales * 3),
        shop_customers=support.table(spark, accounts, CUSTOMERS_SCHEMA),
        shop_products=support.products(spark, P="Toys"),
        order_feed=support.order_feed(spark),
        customer_feed=support.customer_feed(spark),
        campaign_contacts=make_contacts_df(
            spark,
            ("Advent", "resting", at(days=62), False),
            ("Advent", "rested", at(days=62, seconds=-1), False),
            ("Advent", "control", at(days=70), True),
        ),
    )


def test_launch_logs_treatment_and_holdout_exactly_once_after_crash(
    spark, churned_shop, tmp_path
):
    def run(**options):
        return queries.launch_winback_campaign(
            spark, churned_shop, location=location, **options
        )

    location = f"{tmp_path}/launch"
    with stopping_at(launch, "write_parquet"):
        run()
    decisions = rows(run(), "customer_id", "address", "verdict", "held_out")
    assert (
        rows(run(seed=1), "customer_id", "address", "verdict", "held_out") == decisions
    )
    assert {
        c: verdict for c, _, verdict, held_out in decisions if held_out is None
    } == {
        "none": "no_email",
        "resting": "recently_contacted",
        "frugal": "shared_email",
    }
    groups = [
        (c, held_out) for c, _, verdict, held_out in decisions if verdict == "eligible"
    ]
    assert (len(groups), sum(held_out for _, held_out in groups)) == (21, 3)
    log = read_table(spark, location, "campaign_contacts")
    assert rows(log, "contact_id") == [(n,) for n in range(24)]
    assert (
        rows(log.filter("campaign = 'New Year Return'"), "customer_id", "held_out")
        == groups
    )
    (send_list,) = tmp_path.glob("launch/launches/*/send_list.parquet")
    recipients = [
        (address, "Toys") for _, address, _, held_out in decisions if held_out is False
    ]
    assert rows(spark.read.parquet(str(send_list))) == sorted(recipients)

    second_launch = run(campaign="Second/try", as_of=days_ago(-93))
    assert second_launch.filter("verdict = 'recently_contacted'").count() == 18


def test_launch_rejects_input_folder_as_output_location(spark, churned_shop):
    with pytest.raises(ValueError, match="is an input"):
        queries.launch_winback_campaign(spark, churned_shop, location=churned_shop)


def test_verdicts_match_sql_definition_and_holdout_is_ten_percent(scattered, any_shop):
    decisions = queries.launch_winback_campaign(scattered, any_shop)
    assert_matches_sql(
        decisions.drop("held_out"), load_definition("winback_verdicts"), any_shop
    )
    groups = [
        held_out
        for (held_out,) in rows(decisions.filter("verdict = 'eligible'"), "held_out")
    ]
    assert sum(groups) == math.ceil(len(groups) / 10)


def test_attributes_revenue_to_contacts_within_30_day_lookback(spark):
    log = make_contacts_df(
        spark,
        ("too early", "C", at(days=-30, seconds=-1), False),
        ("first", "C", at(days=-30), False),
        ("first", "C", at(seconds=-1), False),
        ("last", "C", at(seconds=-1), False),
        ("same day", "C", at(days=0), False),
        ("held out", "C", at(days=-5), True),
    )
    sales = support.orders(spark, *[{"order_date": days_ago(0), "revenue": 15}] * 2)
    assert rows(attribute_revenue(log.union(log), sales)) == [
        ("first", 2, 2, 30, 0, 20),
        ("last", 1, 2, 0, 30, 10),
        ("same day", 1, 0, 0, 0, 0),
        ("too early", 1, 0, 0, 0, 0),
    ]
