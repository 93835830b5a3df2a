"""Structured Streaming ingestion of purchase requests.

The request feed is a folder of files (or a glob naming them) read as a
file stream with an explicit schema.  Every micro-batch is gated and
decoded by :mod:`tally.operators.requests`; accepted writes are appended to
the stored purchase table and rejected lines to a quarantine table.  Each
output is its own file-sink query with its own checkpoint, so a restart
after a stop neither loses nor repeats lines (file sinks commit each batch
once through their metadata log).  Running counts keep their totals in
the checkpointed state store and publish the complete table after every
batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tally.operators import requests as ops
from tally.sources import parts

REQUEST_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("source_file", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("value", StringType(), True),
    ]
)
"""Schema of request records: one row per line of an incoming request file."""

FILE_AND_LINE = ("source_file", "line_no")
"""Columns that identify a line of a raw request file."""


def request_stream(spark: SparkSession, files: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Request records from parquet files under ``files`` (a folder or a glob), as a stream."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(files)


def request_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Request records from raw request text files, as a stream.

    Each file is read whole, so its lines keep their numbers.  ``source_file`` and
    ``line_no`` identify a line (see :data:`FILE_AND_LINE`); ``line_id`` is a hash of both,
    stable across restarts, which serves to order lines and may in rare cases repeat.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # wholetext must be passed to text() itself: its keyword default would
    # override an earlier option().
    files = reader.text(folder, wholetext=True).select(F.col("_metadata.file_path").alias("source_file"), "value")
    text = F.regexp_replace(F.col("value"), "\n\\z", "")
    lines = files.select("source_file", F.posexplode(F.split(text, "\n", -1)).alias("pos", "value"))
    return lines.select(
        F.xxhash64("source_file", "pos").alias("line_id"),
        "source_file",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.current_timestamp().alias("received_at"),
        "value",
    )


@dataclass
class IngestPaths:
    """Where an ingest job keeps its tables and progress."""

    stored: str
    quarantine: str
    checkpoints: str

    @classmethod
    def under(cls, folder: str) -> IngestPaths:
        return cls(f"{folder}/purchases", f"{folder}/quarantine", f"{folder}/checkpoints")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_ingest(
    stream: DataFrame,
    paths: IngestPaths,
    available_now: bool = True,
    interval: str = "30 seconds",
    spread_to: int | None = None,
    keys: tuple[str, ...] = ("line_id",),
) -> list[StreamingQuery]:
    """Start the two sink queries: stored purchases and quarantined lines.

    ``keys`` are the columns that identify a line in both tables.
    ``spread_to`` repartitions each micro-batch round-robin before decoding,
    for feeds whose batches arrive as a few large files.
    """
    if spread_to:
        stream = stream.repartition(spread_to)
    decoded = ops.decode_requests(stream)
    stored = _trigger(
        ops.stored_rows(decoded, keys).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{paths.checkpoints}/stored"),
        available_now,
        interval,
    ).start(paths.stored)
    quarantined = _trigger(
        ops.quarantined_rows(decoded, keys).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{paths.checkpoints}/quarantine"),
        available_now,
        interval,
    ).start(paths.quarantine)
    return [stored, quarantined]


def _publish(table: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after a restart writes a part of its own and deletes nothing.
        parts.add_part(batch.sparkSession, table, batch_id, batch.write.parquet)

    return publish


def read_running_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts published last; batches that were not written to the end are ignored."""
    return spark.read.parquet(parts.newest_part(spark, table)[1])


def start_running_counts(
    counts: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str = "30 seconds"
) -> StreamingQuery:
    """Keep an aggregated stream's totals in state and publish them as a table.

    Read the current counts with :func:`read_running_counts`.
    """
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish(table))
    )
    return _trigger(writer, available_now, interval).start()


def start_changed_rows(
    totals: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str = "30 seconds"
) -> StreamingQuery:
    """Keep an aggregated stream's totals in state and store only the rows each batch changed.

    For totals with many groups.  Read the current rows with :func:`read_changed_rows`.
    """
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_publish(table))
    return _trigger(writer, available_now, interval).start()


def read_changed_rows(spark: SparkSession, table: str, key: str) -> DataFrame:
    """Each group's row from the last batch that changed it."""
    rows = parts.read_parts(spark, table)
    others = [c for c in rows.columns if c not in (key, "number")]
    return rows.groupBy(key).agg(*[F.max_by(c, "number").alias(c) for c in others])


def verdict_counts(stream: DataFrame) -> DataFrame:
    """Running number of request lines per gate verdict."""
    return ops.gate_requests(stream).groupBy("verdict").agg(F.count(F.lit(1)).alias("requests"))


def stored_country_counts(stream: DataFrame) -> DataFrame:
    """Running number of stored purchases per country."""
    stored = ops.stored_rows(ops.decode_requests(stream))
    return stored.groupBy("country").agg(F.count(F.lit(1)).alias("purchases"))


def member_status(stream: DataFrame) -> DataFrame:
    """Per member: stored purchases, last purchase date and VIP status at that purchase.

    The latest purchase has the greatest date and, among equal dates, the lowest line;
    purchases without a date are older than all others.  Files may arrive in any order.
    """
    stored = ops.stored_rows(ops.decode_requests(stream))
    latest = F.max(F.struct("date", (-F.col("line_id")).alias("order"), "vip")).alias("latest")
    per_member = stored.groupBy("member_id").agg(F.count(F.lit(1)).alias("purchases"), latest)
    return per_member.select(
        "member_id", "purchases", F.col("latest.date").alias("last_date"), F.col("latest.vip").alias("vip")
    )


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``available_now`` to consume all input."""
    for query in queries:
        query.awaitTermination()
