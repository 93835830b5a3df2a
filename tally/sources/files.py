"""Plain files: text lines and whole log files read straight from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOST_IN_PATH = r"/data/(?:bench|probe)/([^/]+)/"
"""Where a saved log's path names its host: the folder after ``bench`` or ``probe``."""


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``path, line``.

    Splittable: large files are read by several tasks, so lines carry no
    number.  Use :func:`read_log_folder` when line order matters.
    """
    lines = spark.read.text(path)
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def read_log_folder(spark: SparkSession, path: str, host_pattern: str = HOST_IN_PATH) -> DataFrame:
    """Whole log files under ``path`` (a folder or glob) as the log-file table.

    Columns: ``path``, ``host`` (captured from the path by ``host_pattern``,
    NULL when it does not match), ``collected_at`` (the file's modification
    time) and ``body``.  Each file is one row, read by one task, so the log
    parsers can number its lines; files are parsed in parallel.
    """
    # wholetext must be passed to text() itself: its keyword default would
    # override an earlier option().
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    file_path = F.col("_metadata.file_path")
    return files.select(
        F.regexp_replace(file_path, r"\Afile:", "").alias("path"),
        F.when(file_path.rlike(host_pattern), F.regexp_extract(file_path, host_pattern, 1)).alias("host"),
        F.col("_metadata.file_modification_time").alias("collected_at"),
        F.col("value").alias("body"),
    )
