"""Line-by-line parsing of external CSV files, so that a malformed line cannot corrupt the next."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.labels import classify
from tillwise.sources.workspace import materialize

READABLE_PARSE_STATUSES = ("ok", "short")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches a quoted, unquoted or empty field without backtracking, so any line length is safe.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'

# Matches a line in which every quoted field is closed.
VALID_RECORD_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read text files of any size into ``file_name``, 1-based ``line_no`` and ``line`` columns.

    Large files are read in blocks, and line numbering continues from one block to the next.
    If ``line_end`` is omitted, LF, CR and CRLF are all treated as line separators.
    """
    lines = materialize(
        spark.read.text(path, lineSep=line_end).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last"))
        .select("file_name", "block", (cumulative_lines - F.col("last")).alias("shift"))
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    lines_with_offsets = lines.join(materialize(offsets), ["file_name", "block"])
    return lines_with_offsets.select("file_name", line_no, "line")


def has_fields(record: Column, min_fields: int, max_fields: int) -> Column:
    """Check that a record is correctly quoted and has ``min_fields`` to ``max_fields`` fields."""
    return record.rlike(
        rf"\A{_FIELD}(?:,{_FIELD}){{{min_fields - 1},{max_fields - 1}}}+\z"
    )


def _classify_record(record: Column, num_fields: int) -> Column:
    status_conditions = {
        "ok": has_fields(record, num_fields, num_fields),
        "short": has_fields(record, 1, num_fields),
        "wide": record.rlike(VALID_RECORD_PATTERN),
    }
    return classify(status_conditions, default="bad_quote")


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into fields, preserving their quotes."""
    matches = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), matches).otherwise(F.split(record, ","))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each ``line``, adding a parse status (``verdict``) and one string column per field.

    Empty lines and headers are skipped. The status is ``bad_quote``, ``wide``, ``short`` or
    ``ok``. Fields are populated only for the last two; empty and missing fields are null.
    """
    line, record = F.col("line"), F.col("_record")
    without_bom = F.when(
        line.startswith(_BYTE_ORDER_MARK), F.substr(line, F.lit(2))
    ).otherwise(line)
    is_readable = F.col("verdict").isin(*READABLE_PARSE_STATUSES)
    return (
        lines.withColumn("_record", without_bom)
        .filter(~record.isin("", ",".join(columns)))
        .withColumn("verdict", _classify_record(record, len(columns)))
        .withColumn("_fields", F.when(is_readable, split_fields(record)))
        .withColumns(
            {name: F.get("_fields", index) for index, name in enumerate(columns)}
        )
        .withColumns({name: unquote_field(F.col(name)) for name in columns})
        .drop("_record", "_fields")
    )
