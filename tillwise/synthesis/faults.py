"""Inject faults into clean tables. A row's faults depend only on its key, not on other rows."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.draws import RowRandom


class Fault(NamedTuple):
    """An invalid value and the fraction of rows to inject it into."""

    rate: float
    value: Any = None


# Column-level faults and row-level fault rates found in the real exports.
CUSTOMER_FAULTS = {
    "region": Fault(0.04),
    "tier": Fault(0.03, "UNKNOWN"),
    "phone": Fault(0.05),
}
ORDER_FAULTS = {
    "unit_price": Fault(0.05, -999),
    "quantity": Fault(0.04),
    "customer_id": Fault(0.03),
}
BLANK_CUSTOMER_RATE = 0.0075
BLANK_ORDER_RATE = 1 / 240
DUPLICATE_RATE = 0.0025

# Date formats used in the order export.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MM-yyyy")


def inject_bad_values(
    df: DataFrame, draws: RowRandom, faults: Mapping[str, Fault]
) -> DataFrame:
    """Replace values with invalid ones, sampling rows independently for each column."""

    def apply_fault(column: str, fault: Fault) -> Column:
        return F.when(draws.chance(f"bad-{column}", fault.rate), fault.value).otherwise(
            df[column]
        )

    return df.withColumns(
        {column: apply_fault(column, fault) for column, fault in faults.items()}
    )


def format_date_randomly(
    date_col: Column, draws: RowRandom, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Format a date as a string using one of ``formats``, chosen uniformly at random."""
    format_index = draws.below("date-format", len(formats))
    return F.coalesce(
        *(
            F.when(format_index == i, F.date_format(date_col, fmt))
            for i, fmt in enumerate(formats)
        )
    )


def inject_row_faults(
    df: DataFrame, draws: RowRandom, blank_rate: float = 0.0, repeat_rate: float = 0.0
) -> DataFrame:
    """Null out all columns of some rows and duplicate others. No row gets both faults."""
    is_blank = draws.chance("row-fault", blank_rate)
    is_duplicated = ~is_blank & draws.chance("row-fault", blank_rate + repeat_rate)
    copies = F.explode(F.array_repeat(is_blank, 1 + is_duplicated.cast("int")))
    return df.withColumn("_blank", copies).select(
        *(F.when(~F.col("_blank"), F.col(name)).alias(name) for name in df.columns)
    )
