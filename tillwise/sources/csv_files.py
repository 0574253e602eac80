"""CSV I/O in an interoperable dialect: a header row, doubled quotes and no backslash escapes."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Multiline CSV files are not splittable (each is read by a single task), so keep them small.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory of CSV files. File name order follows row order."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path, mode="overwrite", nullValue="", emptyValue="")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output with an explicit schema; empty fields become null.

    Reading fails if the header does not match the schema, or if a row has the wrong number of
    fields, which would otherwise silently shift values into the wrong columns.
    """
    # With the default charToEscapeQuoteEscaping, the parser drops NUL characters inside quotes.
    reader = spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", charToEscapeQuoteEscaping='"'
    )
    return reader.csv(path, schema, multiLine=True, enforceSchema=False)


def read_inferred_csv(
    spark: SparkSession, path: str, text: Collection[str] = ()
) -> DataFrame:
    """Read a file or directory with schema inference, keeping the ``text`` columns as strings.

    List label columns in ``text``, or ``2023-01`` is inferred as a date and ``007`` as a number.
    """
    inferred_schema = (
        spark.read.options(**_CSV_OPTIONS)
        .csv(path, multiLine=True, inferSchema=True)
        .schema
    )
    fields = [
        StructField(f.name, StringType()) if f.name in text else f
        for f in inferred_schema
    ]
    return read_csv(spark, path, StructType(fields))
