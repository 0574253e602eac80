"""Household resolution: group accounts linked directly or transitively by email or phone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import strip
from tillwise.operators.components import connected_components
from tillwise.orders import completed, sum_columns
from tillwise.sources.workspace import materialize, materialize_job

PLACEHOLDER_EMAIL_PREFIX = "no-email@"


def _build_account_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the smallest ID with the same contact, avoiding all-pairs edges."""
    email, phone = F.col("email"), F.col("phone")
    valid_contacts = F.array(
        F.when((email != "") & ~email.startswith(PLACEHOLDER_EMAIL_PREFIX), email),
        F.when(phone != "", phone),
    )
    contacts = customers.withColumns(
        {"email": F.lower(strip(email)), "phone": F.regexp_replace(phone, "[^0-9]", "")}
    ).select("customer_id", F.posexplode(valid_contacts).alias("kind", "contact"))
    shared_contacts = (
        contacts.dropna(subset=["contact"])
        .groupBy("kind", "contact")
        .agg(
            F.min("customer_id").alias("first_account"), F.count("*").alias("accounts")
        )
        .filter(F.col("accounts") > 1)
    )
    return contacts.join(materialize(shared_contacts), ["kind", "contact"])


def resolve_households(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every account with its household's ID, size, spend and last order date.

    The household ID is its smallest customer ID. An unlinked account forms its own household.
    """
    components = materialize_job(
        customers.sparkSession,
        lambda: connected_components(
            _build_account_edges(customers), "customer_id", "first_account"
        ),
    )
    spend = (
        completed(orders)
        .groupBy("customer_id")
        .agg(
            F.sum("revenue").alias("spent"),
            F.max("order_date").alias("household_last_order"),
        )
    )
    accounts = materialize(
        customers.select("customer_id")
        .join(spend, "customer_id", "left")
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select(
            "component",
            "customer_id",
            F.col("customer_id").alias("household_id"),
            F.lit(1).cast("bigint").alias("household_size"),
            F.coalesce("spent", F.lit(0)).alias("household_spent"),
            "household_last_order",
        )
    )
    linked_accounts = accounts.filter(F.col("component").isNotNull())
    household_totals = linked_accounts.groupBy("component").agg(
        F.min("household_id").alias("household_id"),
        *sum_columns("household_size", "household_spent"),
        F.max("household_last_order").alias("household_last_order"),
    )
    linked_with_totals = linked_accounts.select("component", "customer_id").join(
        materialize(household_totals), "component"
    )
    return (
        accounts.filter(F.col("component").isNull())
        .unionByName(linked_with_totals)
        .drop("component")
    )
