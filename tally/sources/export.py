"""Delimited text exports and CSV round trips.

Exports are written by Spark's parallel writers (one file per partition);
reads use an explicit schema so no pass is spent inferring types unless a
caller asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# CSV options that keep every text value intact.  Writing: quotes are
# doubled, white space is never trimmed, NULL is an empty unquoted field and
# an empty string is written as "".  Reading: quoted values may span lines
# and only an empty *unquoted* field reads as NULL (the reader's NULL marker
# is a text no export ever contains, so a quoted "" stays an empty string).
# Such files are read by one task each, so a long partition is written as
# several files.
CSV_WRITE = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "maxRecordsPerFile": "250000",
}
CSV_READ = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000null\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def text_schema(columns: list[str], long_columns: tuple[str, ...] = ()) -> StructType:
    """All-text schema, except the named columns as long integers."""
    return StructType(
        [StructField(c, LongType() if c in long_columns else StringType(), True) for c in columns]
    )


def write_header_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as comma-separated files with one header line each.

    An existing ``path`` is refused unless the caller passes another ``mode``.
    """
    df.write.mode(mode).options(**CSV_WRITE).option("header", "true").csv(path)


def read_header_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read header CSV files with an explicit schema; header lines are dropped."""
    return (
        spark.read.options(**CSV_READ)
        .option("header", "true")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV files and let the reader infer each column's type."""
    return spark.read.options(**CSV_READ).option("header", "true").option("inferSchema", "true").csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Headerless delimited text, one line per row; NULL is written as empty text.

    Values are written as they are, without quoting, like a report printed
    to a file.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_delimited_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless comma-separated files; values holding commas, quotes or
    line breaks are quoted so every row reads back whole."""
    df.write.mode(mode).options(**CSV_WRITE).option("header", "false").csv(path)


def read_delimited_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headerless files written by :func:`write_delimited_csv`."""
    return spark.read.options(**CSV_READ).option("header", "false").schema(schema).csv(path)


def read_csv_raw(spark: SparkSession, path: str, long_columns: tuple[str, ...] = ()) -> DataFrame:
    """Header CSV files with every column as text (the named ones as long).

    Column names come from the header of the first file; nothing is inferred.
    """
    header = spark.read.options(**CSV_READ).option("header", "true").csv(path).columns
    return read_header_csv(spark, path, text_schema(header, long_columns))
