"""Schemas and constants for the shop's exports, stored tables and change feeds."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Default as-of date for the named reports.
REPORT_DATE = date(2024, 10, 1)

# Last date the feeds are assumed to cover, unless a job overrides it.
FEED_END_DATE = date(2024, 12, 31)

# Start date for time series reports. Earlier orders still count as history.
REPORT_START = date(2023, 1, 1)

COMPLETED = "Completed"
RETURNED = "Returned"
CANCELLED = "Cancelled"
STATUSES = (COMPLETED, RETURNED, CANCELLED)

# Loyalty tiers, lowest first.
TIERS = ("Bronze", "Silver", "Gold", "Platinum")

CUSTOMER_COLUMNS = (
    "customer_id",
    "full_name",
    "email",
    "phone",
    "gender",
    "region",
    "channel",
    "tier",
    "signup_date",
)
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "base_price")
ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount",
    "status",
)

PRICE_TYPE = DecimalType(12, 2)
DISCOUNT_TYPE = DecimalType(4, 2)
MONEY = DecimalType(18, 2)


def _schema(*columns: str, **type_overrides: DataType) -> StructType:
    return StructType(
        [StructField(c, type_overrides.get(c, StringType())) for c in columns]
    )


# Export columns are read as strings so that one malformed value cannot fail a load.
EXPORT_SCHEMAS = {
    "customers": _schema(*CUSTOMER_COLUMNS),
    "products": _schema(*PRODUCT_COLUMNS),
    "orders": _schema(*ORDER_COLUMNS),
}

CUSTOMERS_SCHEMA = _schema(*CUSTOMER_COLUMNS, signup_date=DateType())
ORDERS_SCHEMA = _schema(
    *ORDER_COLUMNS,
    "revenue",
    order_date=DateType(),
    quantity=IntegerType(),
    unit_price=PRICE_TYPE,
    discount=DISCOUNT_TYPE,
    revenue=MONEY,
)

CONTACTS_SCHEMA = _schema(
    "contact_id",
    "campaign",
    "customer_id",
    "sent_at",
    "held_out",
    contact_id=LongType(),
    sent_at=TimestampType(),
    held_out=BooleanType(),
)

_FEED_TIMESTAMP_FIELDS = [
    StructField(name, TimestampType()) for name in ("changed_at", "received_at")
]

ORDER_FEED_SCHEMA = StructType(
    [StructField("event_id", LongType()), *_FEED_TIMESTAMP_FIELDS, *ORDERS_SCHEMA]
)
CUSTOMER_FEED_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        *_FEED_TIMESTAMP_FIELDS,
        StructField("op", StringType()),
        *CUSTOMERS_SCHEMA,
    ]
)


def select_fields(schema: StructType, columns: Iterable[str]) -> StructType:
    """Return a schema containing only the given columns."""
    return StructType([schema[name] for name in columns])


def merge_schemas(*parts: StructType | str) -> StructType:
    """Concatenate schemas. DDL strings, such as ``"batch bigint"``, require an active session."""
    schemas = (
        StructType.fromDDL(part) if isinstance(part, str) else part for part in parts
    )
    return StructType([field for schema in schemas for field in schema])
