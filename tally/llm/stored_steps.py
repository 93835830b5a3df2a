"""Intermediate tables written to the shared folder, and removed once nothing reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.session import fresh_folder


class StoredSteps:
    """Tables of one run of a job, below a fresh folder of ``spark.checkpoint.dir``.

    A stored table cuts the lineage: a lost executor costs a re-read, not a
    recomputation.  ``drop`` deletes only tables that this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._root = fresh_folder(spark, job)
        self._written = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        self._written += 1
        path = f"{self._root}/{self._written}"
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        stored._stored_at = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Delete stored tables whose readers have all finished."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(table._stored_at)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


#: Rows of a key table that may be sent to every executor (at most about 50 MB).
BROADCAST_ROWS = 1_000_000


def _small(keys: DataFrame) -> DataFrame:
    return keys.hint("broadcast") if keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else keys


def keep_matching(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Inner join with a key table, sent to the executors only after counting its rows.

    A larger key table is joined by shuffling both sides.
    """
    return df.join(_small(keys), on)


def drop_matching(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys``; joined like :func:`keep_matching`."""
    return df.join(_small(keys), on, "left_anti").select(*df.columns)
