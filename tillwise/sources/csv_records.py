"""Splittable CSV reader for exports of any size, including values that contain line breaks.

Spark's built-in reader processes a multiline file in one task and assumes one line ending per file.
This reader splits files at every line feed and rejoins only the lines inside a quoted field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.ordering import (
    following,
    over_slices,
    previous_non_null,
    running_sum,
    slice_by_key,
)
from tillwise.sources.csv_lines import (
    VALID_RECORD_PATTERN,
    has_fields,
    read_lines,
    split_fields,
    unquote_field,
)
from tillwise.sources.workspace import materialize

_LINE_KEY = ["file_name", "line_no"]


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _raise_parse_error(reason: str) -> Column:
    return F.raise_error(F.format_string("%s, line %d: %s", *_LINE_KEY, F.lit(reason)))


def _find_quote_boundary_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that may open or close a quoted field, depending on the preceding lines.

    ``opens`` applies if the line starts outside a quoted field, and ``closes`` if it starts inside.
    """
    text = _strip_trailing_cr(F.col("line"))
    opens = ~text.rlike(VALID_RECORD_PATTERN)
    closes = F.concat(F.lit('"'), text).rlike(VALID_RECORD_PATTERN)
    lines_with_quotes = lines.filter(F.col("line").contains('"'))
    quote_flags = lines_with_quotes.select(
        *_LINE_KEY, opens.alias("opens"), closes.alias("closes")
    )
    return materialize(quote_flags.filter("opens OR closes"))


def _find_multiline_record_lines(boundary_lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to the record's ``first_line``.

    A line that only opens or only closes sets the quote state, and one that does both toggles it.
    The state is therefore derived from the last line that set it and the number of toggles since.
    """
    opens, line_no = F.col("opens"), F.col("line_no")
    toggle = (opens & F.col("closes")).cast("int")
    sliced = slice_by_key(boundary_lines, "file_name", [line_no])
    toggle_counts = over_slices(sliced, "file_name", flips=running_sum(toggle))
    base_state = F.when(toggle == 0, opens.cast("int") + F.col("flips"))
    states = materialize(
        over_slices(toggle_counts, "file_name", settled=previous_non_null(base_state))
    )
    was_open = (F.coalesce("settled", F.lit(0)) + F.col("flips") + toggle) % 2 == 1
    transitions = states.filter(F.when(was_open, F.col("closes")).otherwise(opens))
    records = over_slices(
        transitions, "file_name", last_line=following(line_no)
    ).filter(~was_open)
    last_line = F.coalesce(
        "last_line", _raise_parse_error("malformed record, a quote is never closed")
    )
    line_numbers = F.explode(F.sequence(line_no, last_line)).alias("line_no")
    return materialize(
        records.select("file_name", line_no.alias("first_line"), line_numbers)
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return one row per record, concatenating multiline records under their first line number."""
    boundary_lines = _find_quote_boundary_lines(lines)
    if boundary_lines.isEmpty():
        return lines
    record_lines = _find_multiline_record_lines(boundary_lines)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    grouped = lines.join(record_lines, _LINE_KEY).groupBy("file_name", "first_line")
    return lines.join(record_lines, _LINE_KEY, "anti").union(
        grouped.agg(F.array_join(sorted_lines, "\n"))
    )


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a UTF-8 CSV file, or a folder of them, as string columns. Empty fields become null.

    Records end at an unquoted LF or CRLF, which may be mixed. Whitespace-only lines are skipped.
    Reading fails with the file name and line number if the first line is not the expected header,
    if quoting is malformed, or if a record has the wrong number of fields.
    """
    record = F.col("line")
    num_fields = len(columns)
    is_header = F.col("line_no") == 1
    header = ",".join(columns)
    header_mismatch = F.lower(F.replace(record, F.lit('"'))) != header.lower()
    fields = (
        F.when(
            is_header & header_mismatch,
            _raise_parse_error(f"the CSV header must be {header}"),
        )
        .when(has_fields(record, num_fields, num_fields), split_fields(record))
        .otherwise(
            _raise_parse_error(
                f"malformed record, expected {num_fields} well-quoted fields"
            )
        )
    )
    return (
        _assemble_records(read_lines(spark, path, line_end="\n"))
        .withColumn("line", _strip_trailing_cr(record))
        .filter(is_header | (F.btrim(record, F.lit(" \t")) != ""))
        # Inside a generator, each record is validated once, regardless of later column pruning.
        .select(
            F.explode(F.slice(F.array(fields), 1, (~is_header).cast("int"))).alias(
                "fields"
            )
        )
        .select(
            *(
                unquote_field(F.col("fields")[i]).alias(name)
                for i, name in enumerate(columns)
            )
        )
    )
