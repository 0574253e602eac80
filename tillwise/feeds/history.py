"""Customer attribute history (SCD Type 2) and point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.feeds.changes import ORDER_CHANGES, is_deletion
from tillwise.functions.labels import classify
from tillwise.operators.joins import as_of_join
from tillwise.operators.ordering import (
    following,
    over_slices,
    previous_non_null,
    running_sum,
    slice_by_key,
)
from tillwise.operators.reshape import first_per_key

TRACKED_ATTRIBUTES = ("tier", "region", "channel")


def _build_state_history(
    customers: DataFrame, feed: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return each customer's ``state`` per ``changed_at``, which is null for the stored row."""
    is_active = ~is_deletion()
    active_attributes = [
        F.when(is_active, F.col(name)).alias(name) for name in attributes
    ]
    feed_states = feed.groupBy("customer_id", "changed_at").agg(
        F.max_by(
            F.struct(is_active.alias("is_open"), *active_attributes), "change_id"
        ).alias("state")
    )
    stored_states = customers.select(
        "customer_id",
        F.struct(F.lit(True).alias("is_open"), *attributes).alias("state"),
    )
    return feed_states.unionByName(stored_states, allowMissingColumns=True)


def customer_history(
    customers: DataFrame,
    feed: DataFrame,
    attributes: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's tracked attributes.

    ``valid_from`` is null for the stored version and ``valid_to`` is null for the current one. A
    change that does not affect the tracked attributes creates no new version.
    """
    state = F.col("state")
    is_active = state["is_open"]
    return (
        slice_by_key(
            _build_state_history(customers, feed, attributes),
            "customer_id",
            ["changed_at"],
        )
        .transform(over_slices, "customer_id", earlier=previous_non_null(state))
        .filter(~state.eqNullSafe(F.col("earlier")))
        .transform(
            over_slices,
            "customer_id",
            version_no=running_sum(is_active.cast("int")),
            valid_to=following(F.col("changed_at")),
        )
        .filter(is_active)
        .select(
            "customer_id",
            F.col("version_no").cast("int"),
            *(state[name].alias(name) for name in attributes),
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def join_attributes_as_of_purchase(
    order_feed: DataFrame,
    customers: DataFrame,
    customer_feed: DataFrame,
    attributes: Sequence[str] = ("tier", "region"),
) -> DataFrame:
    """Join each order in the feed to its customer's attributes as of the time it was placed.

    ``origin`` gives the source of the attributes (``feed`` or ``stored``) or the reason they are
    missing (``deleted`` or ``unknown``).
    """
    events = order_feed.select("order_id", "customer_id", *ORDER_CHANGES.version)
    placed_orders = (
        first_per_key(events, ["order_id"], ORDER_CHANGES.version)
        .dropna(subset=["customer_id"])
        .select("order_id", "customer_id", F.col("changed_at").alias("placed_at"))
    )
    states = _build_state_history(customers, customer_feed, attributes)
    as_of_match = F.col("then")
    origin = classify(
        {
            "unknown": as_of_match.isNull(),
            "stored": as_of_match["changed_at"].isNull(),
            "feed": as_of_match["state"]["is_open"],
        },
        default="deleted",
    )
    return as_of_join(
        placed_orders, states, "customer_id", "placed_at", "changed_at", out="then"
    ).select(
        *placed_orders.columns,
        origin.alias("origin"),
        *(as_of_match["state"][a].alias(a) for a in attributes),
    )
