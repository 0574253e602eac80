"""Plain-text reports."""

from collections.abc import Mapping
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import run_concurrently
from tillwise.sources import files


def _format_cell(value: Any) -> str:
    if value is None:
        return "N/A"
    if isinstance(value, float | Decimal):
        return f"{value:,.2f}"
    return f"{value:,}" if type(value) is int else " ".join(str(value).splitlines())


def as_text(table: DataFrame) -> str:
    """Collect a small summary table to the driver and format it as aligned text columns."""
    cells = [
        table.columns,
        *([_format_cell(value) for value in row] for row in table.collect()),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "\n".join("  ".join(map(str.rjust, row, widths)) for row in cells)


def write_report(
    spark: SparkSession, path: str, title: str, sections: Mapping[str, DataFrame]
) -> None:
    """Write summary tables under their headings to a text file."""
    header = f"{title}\nWritten {datetime.now(UTC):%Y-%m-%d %H:%M:%S} UTC"
    rendered = run_concurrently(
        spark, {heading: partial(as_text, df) for heading, df in sections.items()}
    )
    body = [
        f"{heading}\n{'-' * len(heading)}\n{text}" for heading, text in rendered.items()
    ]
    files.write_text(spark, path, "\n\n".join([header, *body]) + "\n")
