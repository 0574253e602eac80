"""Date parsing and arithmetic, independent of the session time zone."""

import calendar
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit returned by ``micros_between``.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

ISO_FORMAT = "yyyy-M-d"

# Order date formats. When the year is last, slashes mean month-first and dashes mean day-first.
MIXED_FORMATS = (ISO_FORMAT, "M/d/yyyy", "d-M-yyyy", "yyyy/M/d")

_FIELD_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "M": "[0-9]{1,2}", "d": "[0-9]{1,2}"}


def _format_to_regex(date_format: str) -> str:
    tokens = re.split(r"([A-Za-z]+)", date_format)
    if sorted(tokens[1::2]) != sorted(_FIELD_PATTERNS):
        raise ValueError(
            f"a date format needs yyyy, M and d once each: {date_format!r}"
        )
    return r"\A" + "".join(_FIELD_PATTERNS.get(t, re.escape(t)) for t in tokens) + r"\z"


def parse_date(text: Column, formats: Sequence[str] = (ISO_FORMAT,)) -> Column:
    """Parse a date using the first matching format, or return null if none matches.

    A regex pre-check guards each format's parser, because every failed parse incurs the cost of a
    JVM exception.
    """
    return F.coalesce(
        *(
            F.when(text.rlike(_format_to_regex(f)), F.try_to_date(text, f))
            for f in formats
        )
    )


def days_since(date_col: Column | str, as_of: date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``; negative for later dates."""
    return F.datediff(F.lit(as_of), date_col)


def month_index(date_col: Column | str) -> Column:
    """Return months since the start of year 0, so that differences count calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return F.make_date(F.floor(index / 12), index % 12 + 1, F.lit(1))


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds between two timestamps, unaffected by DST transitions."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_months(start_date: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(start_date.day, calendar.monthrange(year, month + 1)[1])
    )
