"""Stored output that grows or is replaced part by part, without deleting anything.

Every write fills a new folder below the output folder and is listed only when it is
complete.  Readers look at listed parts alone, so a job that fails half-way leaves the
earlier output in force.  Old parts stay until the storage's own expiry rules remove them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import fresh_folder


def add_part(spark: SparkSession, folder: str, number: int, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new part of ``folder``, list it under ``number`` and return its path.

    The list is a table whose entries are single files: a crash leaves an entry or none.
    """
    part = uuid.uuid4().hex
    write(f"{folder}/parts/{part}")
    entry = spark.range(1).select(F.lit(number).cast("bigint").alias("number"), F.lit(part).alias("part"))
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/finished")
    return f"{folder}/parts/{part}"


def finished_parts(spark: SparkSession, folder: str) -> DataFrame:
    """``number`` and ``part`` of every complete part; no rows if nothing was written yet."""
    try:
        return spark.read.parquet(f"{folder}/finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "number bigint, part string")


def newest_part(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Number and path of the part with the highest number."""
    newest = finished_parts(spark, folder).orderBy(F.desc("number"), "part").first()
    return newest and (newest.number, f"{folder}/parts/{newest.part}")


def read_parts(spark: SparkSession, folder: str, table: str = "") -> DataFrame:
    """Rows of all complete parts, with each part's ``number``.

    ``table`` names a folder within the parts, if they hold several tables.
    """
    part = F.regexp_extract(F.col("_metadata.file_path"), "/parts/([0-9a-f]+)/", 1)
    rows = spark.read.parquet(f"{folder}/parts/*/{table}".rstrip("/")).withColumn("part", part)
    return rows.join(finished_parts(spark, folder), "part").drop("part")


def store_output(spark: SparkSession, name: str, output: str | None, write: Callable[[str], None]) -> str:
    """Let ``write`` store a job's output and return the path it was given.

    With ``output``, the result replaces what earlier runs stored in that folder: it becomes
    its newest part (see :func:`newest_part`).  Otherwise it goes to a fresh folder.
    """
    if output:
        newest = newest_part(spark, output)
        return add_part(spark, output, newest[0] + 1 if newest else 0, write)
    target = fresh_folder(spark, name)
    write(target)
    return target
