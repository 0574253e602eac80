"""Build a send list and a control group from high-value churned customers. No messages are sent."""

import logging
from datetime import UTC, date, datetime, time, timedelta
from fractions import Fraction
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.campaigns.attribution import get_sent_messages
from tillwise.churn.outreach import build_winback_offers
from tillwise.functions.labels import classify
from tillwise.functions.text import strip
from tillwise.operators.joins import splittable_join, anti_join
from tillwise.operators.ordering import number_rows
from tillwise.operators.sampling import stratified_sample
from tillwise.schemas import CONTACTS_SCHEMA
from tillwise.sources.tables import (
    Shop,
    conform_to_schema,
    is_complete,
    read_table,
    check_not_overwriting_input,
    replace_table,
    write_if_incomplete,
    table_path,
    write_parquet,
)
from tillwise.sources.workspace import job_scope, materialize

log = logging.getLogger(__name__)

ELIGIBLE = "eligible"


class Campaign(NamedTuple):
    """Launch settings, including the post-message cooldown (``rest_days``) and holdout fraction."""

    name: str
    day: date
    seed: int
    rest_days: int = 30
    held_out_share: Fraction = Fraction(1, 10)


def _evaluate_eligibility(
    shop: Shop, contacts: DataFrame, campaign: Campaign
) -> DataFrame:
    cooldown_range = (
        campaign.day - timedelta(campaign.rest_days),
        campaign.day - timedelta(1),
    )
    recently_contacted = (
        get_sent_messages(contacts)
        .filter(
            (F.col("campaign") != campaign.name) & F.col("day").between(*cooldown_range)
        )
        .select("customer_id", F.lit(True).alias("is_resting"))
        .distinct()
    )
    address = F.col("address")
    exclusion_rules = {
        "no_email": address.isNull()
        | (address == "")
        | address.startswith("no-email@"),
        "recently_contacted": F.col("is_resting"),
    }
    candidates = materialize(
        build_winback_offers(shop, campaign.day)
        .withColumn("address", F.lower(strip(F.col("email"))))
        .join(recently_contacted, "customer_id", "left")
        .withColumn("obstacle", classify(exclusion_rules))
    )
    top_spender = F.min(F.struct(-F.col("total_spent"), "customer_id"))[
        "customer_id"
    ].alias("addressee")
    addressees = (
        candidates.filter(F.col("obstacle").isNull()).groupBy(address).agg(top_spender)
    )
    dedup_status = F.when(
        F.col("customer_id") == F.col("addressee"), ELIGIBLE
    ).otherwise("shared_email")
    eligibility_status = F.coalesce("obstacle", dedup_status).alias("verdict")
    joined = splittable_join(candidates, addressees, ["address"], "left")
    return joined.select(
        "customer_id", address, "total_spent", "offer_category", eligibility_status
    )


def assign_campaign_groups(
    shop: Shop, contacts: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return each high-value churned customer's ``verdict`` and, if eligible, their holdout flag.

    Exclusions apply in this order: customers with no email address, customers recently contacted by
    another campaign, and all but the highest spender among those sharing an email address.
    """
    candidates = materialize(_evaluate_eligibility(shop, contacts, campaign))
    is_eligible = F.col("verdict") == ELIGIBLE
    eligible = candidates.filter(is_eligible).select("verdict", "customer_id")
    holdout_fraction = campaign.held_out_share
    holdout_sample = stratified_sample(
        eligible, ["verdict"], "customer_id", holdout_fraction, campaign.seed
    )
    held_out = F.when(is_eligible, F.col("draw_no").isNotNull()).alias("held_out")
    joined = candidates.join(
        holdout_sample.select("customer_id", "draw_no"), "customer_id", "left"
    )
    return joined.select(*candidates.columns, held_out)


def _build_new_contacts(
    eligible: DataFrame, contacts: DataFrame, campaign: Campaign
) -> DataFrame:
    campaign_contacts = contacts.filter(F.col("campaign") == campaign.name)
    numbered = number_rows(
        anti_join(eligible, campaign_contacts, "customer_id"), ["customer_id"]
    ).rows
    (max_contact_id,) = contacts.agg(F.max("contact_id")).first()
    contact_columns = {
        "contact_id": F.col("position") + (max_contact_id or 0),
        "campaign": F.lit(campaign.name),
        "sent_at": F.lit(datetime.combine(campaign.day, time(), UTC)),
    }
    return conform_to_schema(numbered.withColumns(contact_columns), CONTACTS_SCHEMA)


def launch_campaign(
    shop: Shop, contacts: DataFrame, campaign: Campaign, location: str
) -> DataFrame:
    """Persist and return a campaign's decisions, log both groups, and write the send list.

    ``location`` holds the ``campaign_contacts`` table, a copy of the contact log that every launch
    appends to, and a folder per campaign under ``launches`` with ``decisions`` and ``send_list``.
    Launches are idempotent per campaign name: a rerun reuses stored decisions and completes missing
    outputs, so group assignments stay the same even if the input tables or the seed have changed.
    """
    spark = contacts.sparkSession
    campaign_key = f"campaign-{quote(campaign.name, safe='')}"
    launch_dir = f"{location}/launches/{campaign_key}"
    log_path = table_path(location, "campaign_contacts")
    check_not_overwriting_input(contacts, log_path)
    write_if_incomplete(
        conform_to_schema(contacts, CONTACTS_SCHEMA), f"{log_path}/origin=opening"
    )
    logged_contacts = read_table(spark, location, "campaign_contacts").select(
        CONTACTS_SCHEMA.names
    )
    all_contacts = logged_contacts.union(conform_to_schema(contacts, CONTACTS_SCHEMA))
    with job_scope(spark):
        if not is_complete(spark, table_path(launch_dir, "decisions")):
            replace_table(
                assign_campaign_groups(shop, all_contacts, campaign),
                launch_dir,
                "decisions",
            )
        decisions = read_table(spark, launch_dir, "decisions")
        eligible = decisions.filter(F.col("verdict") == ELIGIBLE)
        if not is_complete(
            spark, partition_path := f"{log_path}/origin={campaign_key}"
        ):
            write_parquet(
                _build_new_contacts(eligible, all_contacts, campaign), partition_path
            )
    recipients = eligible.filter(~F.col("held_out")).select("address", "offer_category")
    replace_table(recipients, launch_dir, "send_list")
    log.info("prepared the campaign %s in %s", campaign.name, launch_dir)
    return decisions
