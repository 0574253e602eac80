"""Sessionize each customer's purchases into shopping visits using an inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros_between
from tillwise.operators.joins import splittable_join, anti_join
from tillwise.orders import completed, sum_columns
from tillwise.sources.batches import CompactedLog, RestatedTable
from tillwise.sources.workspace import materialize
from tillwise.streaming.job import StreamJob

INACTIVITY_GAP = 30 * MICROS_PER_MINUTE

# Longer visits are updated from their stored order and product IDs, without rereading events.
LONG_VISIT_THRESHOLD = 2 * MICROS_PER_HOUR

_EVENT_SCHEMA = """customer_id string, slot bigint, changed_at timestamp,
            event_id bigint, order_id string, product_id string"""
_VISIT_SCHEMA = """customer_id string, visit_start timestamp, visit_end timestamp,
            event_count bigint, order_count bigint, product_count bigint"""

_SLOT_KEY = ["customer_id", "slot"]
_VISIT_KEY = ["visit_end", "customer_id", "visit_start"]
_DISTINCT_COUNT_NAMES = {"order_id": "order_count", "product_id": "product_count"}
_COUNT_COLUMNS = ["event_count", *_DISTINCT_COUNT_NAMES.values()]


def _slot_start(timestamp_col: str) -> Column:
    return F.unix_micros(timestamp_col) - F.pmod(
        F.unix_micros(timestamp_col), F.lit(INACTIVITY_GAP)
    )


def _is_long_visit() -> Column:
    return micros_between("visit_start", "visit_end") > LONG_VISIT_THRESHOLD


def assign_event_slots(feed_df: DataFrame) -> DataFrame:
    """Bucket completed events that have a customer into time slots one inactivity gap wide."""
    events_df = (
        completed(feed_df)
        .dropna(subset=["customer_id"])
        .withColumn("slot", _slot_start("changed_at"))
    )
    return events_df.select(
        *_SLOT_KEY, "changed_at", "event_id", "order_id", "product_id"
    )


def _with_visit_bounds(intervals_df: DataFrame) -> DataFrame:
    """Add ``visit_start`` and ``visit_end`` to each interval spanning ``first`` to ``last``.

    A customer's intervals that start in the same slot always belong to the same visit, so visits
    can be derived from slots (at most 48 per customer per day). Unlike a session window, this
    avoids collecting all of a customer's events in one partition.
    """
    slot_window = Window.partitionBy("customer_id").orderBy("slot")
    preceding_window, running_window = (
        slot_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    gap = micros_between(F.max("last").over(preceding_window), "first")
    visit_window = Window.partitionBy("customer_id", "visit_start")
    slots_df = (
        intervals_df.groupBy(*_SLOT_KEY)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn(
            "opens", F.when(gap.isNull() | (gap > INACTIVITY_GAP), F.col("first"))
        )
        .withColumn("visit_start", F.max("opens").over(running_window))
        .select(
            *_SLOT_KEY,
            "visit_start",
            F.max("last").over(visit_window).alias("visit_end"),
        )
    )
    return splittable_join(intervals_df, slots_df, _SLOT_KEY)


class ShoppingVisits(StreamJob):
    """Sessionize completed order events into visits of unbounded length.

    Each batch recomputes its customers' visits, starting from the earliest one it can affect. If
    a customer's longest reopened visit exceeds ``LONG_VISIT_THRESHOLD``, it is treated as a single
    interval and its counts are incremented for new orders and products. A never-ending visit, such
    as that of a shared point-of-sale account, therefore only costs each batch its new data.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._events = CompactedLog(
            spark, f"{location}/events", _EVENT_SCHEMA, ordered_by="slot"
        )
        self._visits = RestatedTable(
            spark, f"{location}/visits", _VISIT_SCHEMA, _VISIT_KEY
        )
        self._members = {
            id_col: CompactedLog(
                spark,
                f"{location}/long_visits/{id_col}",
                f"customer_id string, {id_col} string, seen_at timestamp",
                ordered_by=id_col,
            )
            for id_col in _DISTINCT_COUNT_NAMES
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return assign_event_slots(stream_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._events.earlier_matches(batch_id, batch_df, "slot")
        self._events.write(
            batch_id, anti_join(batch_df.distinct(), existing_df, "event_id")
        )
        reopened_df = materialize(self._reopened(batch_id))
        intervals_df = materialize(
            _with_visit_bounds(self._parts(batch_id, reopened_df))
        )
        counts_df = intervals_df.select(*_VISIT_KEY, *_COUNT_COLUMNS)
        for id_col, count_col in _DISTINCT_COUNT_NAMES.items():
            new_ids_df = self._add_members(batch_id, intervals_df, id_col).withColumn(
                count_col, F.lit(1)
            )
            counts_df = counts_df.unionByName(new_ids_df, allowMissingColumns=True)
        visits_df = (
            counts_df.groupBy(*_VISIT_KEY)
            .agg(*sum_columns(*_COUNT_COLUMNS))
            .fillna(0, _COUNT_COLUMNS)
        )
        self._visits.restate(batch_id, visits_df, touched=reopened_df)

    def result(self) -> DataFrame:
        return self._visits.read()

    def _reopened(self, batch_id: int) -> DataFrame:
        """Return visits the batch can affect; ``stays_whole`` flags those updated incrementally."""
        new_events_df = self._events.at(batch_id)
        cutoff = F.timestamp_micros(F.unix_micros(F.min("changed_at")) - INACTIVITY_GAP)
        cutoffs_df = new_events_df.groupBy("customer_id").agg(cutoff.alias("reach"))
        (min_cutoff,) = new_events_df.agg(F.unix_micros(cutoff)).first()
        duration_window = Window.partitionBy("customer_id").orderBy(
            micros_between("visit_end", "visit_start"), "visit_start"
        )
        # The filter and semi join prune the stored visits before their versions are resolved.
        return (
            self._visits.after(batch_id - 1)
            .filter(
                F.col("visit_end")
                >= F.timestamp_micros(F.lit(min_cutoff).cast("bigint"))
            )
            .join(cutoffs_df, "customer_id", "semi")
            .join(cutoffs_df, "customer_id")
            .filter(F.col("visit_end") >= F.col("reach"))
            .withColumn(
                "stays_whole",
                _is_long_visit() & (F.row_number().over(duration_window) == 1),
            )
        )

    def _parts(self, batch_id: int, reopened_df: DataFrame) -> DataFrame:
        """Return intervals for incremental visits, new events and other reopened visits' events."""
        incremental_df = reopened_df.filter("stays_whole")
        recompute_df = reopened_df.filter("NOT stays_whole").select(
            "customer_id", _slot_start("visit_start")
        )
        start_slots_df = materialize(
            self._events.at(batch_id)
            .select(*_SLOT_KEY)
            .union(recompute_df)
            .groupBy("customer_id")
            .agg(F.min("slot").alias("since"))
            .join(incremental_df.select(*_VISIT_KEY), "customer_id", "left")
        )
        # Push down the global lower bound so the Parquet reader can skip older events.
        (min_slot,) = start_slots_df.agg(F.min("since")).first()
        recent_df = self._events.through(batch_id).filter(
            F.col("slot") >= F.lit(min_slot)
        )
        event_time = F.col("changed_at")
        is_in_visit = event_time.between(F.col("visit_start"), F.col("visit_end"))
        is_counted = is_in_visit & (F.col("batch") < batch_id)
        events_df = (
            splittable_join(recent_df, start_slots_df, ["customer_id"])
            .filter((F.col("slot") >= F.col("since")) & ~is_counted.eqNullSafe(True))
            .withColumns(
                {"first": event_time, "last": event_time, "event_count": F.lit(1)}
            )
            .select(*_SLOT_KEY, "first", "last", "event_count", *_DISTINCT_COUNT_NAMES)
        )
        visit_intervals_df = incremental_df.withColumnsRenamed(
            {"visit_start": "first", "visit_end": "last"}
        )
        slotted_df = visit_intervals_df.withColumn("slot", _slot_start("first"))
        return events_df.unionByName(slotted_df, allowMissingColumns=True)

    def _add_members(
        self, batch_id: int, intervals_df: DataFrame, id_col: str
    ) -> DataFrame:
        """Return the order or product IDs new to each visit, and store those of long visits."""
        log = self._members[id_col]
        keys = [*_VISIT_KEY, id_col]
        first_seen_df = (
            intervals_df.dropna(subset=id_col)
            .groupBy(*keys)
            .agg(F.min("first").alias("seen_at"))
        )
        stored_df = log.earlier_matches(
            batch_id, intervals_df.filter(_is_long_visit()), id_col, "customer_id"
        )
        incremental_df = intervals_df.filter("stays_whole").select(
            *_VISIT_KEY, "first", "last"
        )
        is_in_visit = F.col("seen_at").between(F.col("first"), F.col("last"))
        counted_df = splittable_join(stored_df, incremental_df, ["customer_id"]).filter(
            is_in_visit
        )
        new_ids_df = materialize(
            anti_join(first_seen_df.filter(_is_long_visit()), counted_df, *keys)
        )
        log.write(batch_id, new_ids_df)
        return new_ids_df.union(first_seen_df.filter(~_is_long_visit()))
