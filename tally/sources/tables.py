"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PURCHASE_FIELDS = (
    "member_id",
    "date",
    "country",
    "gender",
    "ip_address",
    "amount",
    "vip",
    "product_id",
    "card_type",
    "serial",
    "zone",
)
"""The eleven purchase fields in export order."""

PURCHASE_COLUMNS = ("line_id",) + PURCHASE_FIELDS
"""A raw purchase row: its line id, then the eleven fields as text."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


SCAN_PARTITIONS_CONF = "spark.tally.scan.partitions"
"""Number of partitions that tables of whole texts, logs and requests are spread over."""


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over as many partitions as the session setting names, if it is set.

    A table stored as a few large row groups is read by a few tasks, which
    leaves most cores idle during CPU-heavy per-row work (regular
    expressions, text splitting).  Set ``spark.tally.scan.partitions`` for
    such tables; tables of many files need no setting and no extra shuffle.
    Column pruning and pushed filters still reach the scan below.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table.  Column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase export rows: ``line_id`` and the eleven fields as text."""
    return read_table(spark, data_dir, "purchase_rows").select(*PURCHASE_COLUMNS)


def request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request lines, spread if the session says so: gating and decoding are CPU-heavy."""
    return spread(read_table(spark, data_dir, "request_lines"))


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole log files, spread if the session says so: each file is parsed by one task."""
    return spread(read_table(spark, data_dir, "log_files"))


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document texts, spread if the session says so: tokenising is CPU-heavy."""
    return spread(read_table(spark, data_dir, "documents"))
