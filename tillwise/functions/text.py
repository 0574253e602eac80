"""Normalize missing-value markers, whitespace and letter case."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholders written by spreadsheets and data tools. Matched exactly.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+\z"


def null_if_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*markers), text)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only the space character."""
    # The lookbehind keeps matching linear on strings with long runs of internal whitespace.
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def title_case(text: Column) -> Column:
    """Capitalize each run of letters: ``in-STORE`` becomes ``In-Store``, unlike with ``initcap``."""
    # initcap only splits words on spaces, so insert a temporary one before each run of letters.
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    capitalized = F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")
    # Fast path: most labels are already in title case, and one match is far cheaper than a rewrite.
    return F.when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(capitalized)
