"""The stored purchase table: typed, append-only, read in full.

Stored as parquet files in one folder; appends add files and never rewrite
or de-duplicate existing rows.  The same functions accept a JDBC target
when a database holds the table instead (``jdbc_url`` plus ``table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tally.functions.conform import STORED_TYPES

PURCHASE_SCHEMA = StructType([StructField(c, t, True) for c, t in STORED_TYPES.items()])
"""Schema of the stored purchase table."""


def create_purchase_table(spark: SparkSession, path: str) -> None:
    """Create an empty stored table at ``path`` (fails if one already exists)."""
    spark.createDataFrame([], PURCHASE_SCHEMA).write.mode("errorifexists").parquet(path)


def append_purchases(typed: DataFrame, path: str) -> None:
    """Append typed purchase rows; duplicates are kept, there is no key."""
    typed.select(*[typed[c].cast(t) for c, t in STORED_TYPES.items()]).write.mode("append").parquet(path)


def scan_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row, with the stored types."""
    return spark.read.schema(PURCHASE_SCHEMA).parquet(path)


def append_purchases_jdbc(typed: DataFrame, jdbc_url: str, table: str, **options: str) -> None:
    """Append typed purchase rows to a database table over JDBC."""
    typed.select(*STORED_TYPES).write.mode("append").jdbc(jdbc_url, table, properties=options)


def scan_purchases_jdbc(
    spark: SparkSession,
    jdbc_url: str,
    table: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
    **options: str,
) -> DataFrame:
    """Read every stored row over JDBC, in ``partitions`` parallel ranges of
    ``partition_column`` when given."""
    reader = spark.read.options(**options)
    if partition_column and bounds:
        return reader.jdbc(
            jdbc_url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
            numPartitions=partitions,
        )
    return reader.jdbc(jdbc_url, table)
