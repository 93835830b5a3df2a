"""Questions about the request feed that are answered while it arrives.

Each operator takes the stream of request lines (see :mod:`tally.streaming.ingest`) and
gives a stream of finished rows that are only ever appended.  Arrival times move a
watermark forward, and with it Spark forgets what can no longer change: state grows with
the requests of the time span named in a call, not with the length of the feed.  Files are
taken in the order in which they arrived; a line that is later than the span allows is
left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators import requests as ops


def start_appending(
    rows: DataFrame, folder: str, checkpoint: str, available_now: bool = True, interval: str = "30 seconds"
) -> StreamingQuery:
    """Append finished rows to a Parquet table, each exactly once."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.trigger(**trigger).start(folder)


def request_bursts(stream: DataFrame, pause: str = "1 hour", lateness: str = "1 hour") -> DataFrame:
    """Bursts of requests with the same gate verdict, to notice clients that misbehave.

    A burst ends where no such request arrives for ``pause``.  One row per finished burst:
    ``verdict``, ``first_received``, ``last_received`` and the number of ``requests``.  A
    burst is finished once the feed has moved on by ``pause`` and ``lateness``.
    """
    gated = ops.decode_requests(stream).select("verdict", "received_at")
    return (
        gated.withWatermark("received_at", lateness)
        .groupBy(F.session_window("received_at", pause), "verdict")
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.count(F.lit(1)).alias("requests"),
        )
        .select("verdict", "first_received", "last_received", "requests")
    )


def first_requests(stream: DataFrame, memory: str = "7 days") -> DataFrame:
    """The feed without retransmissions: of equal request texts only the first passes.

    A text is remembered for at least ``memory`` after it passed, by arrival time, until
    the next micro-batch is done; one that comes again later is a new request.  Of equal
    texts in one micro-batch any one passes.
    """
    return stream.withWatermark("received_at", memory).dropDuplicatesWithinWatermark(["value"])


#: Fields that tell a purchase apart from others of the same member, also when another field is wrong.
SAME_PURCHASE = ("member_id", "ip_address", "product_id")


def corrected_requests(stream: DataFrame, again: DataFrame, within: str = "1 day") -> DataFrame:
    """Rejected purchases with the accepted request that corrects them.

    A correction is about the same member, address and product and arrives up to ``within``
    after the rejected line.  One row per pair: ``rejected_line``, ``corrected_line``,
    ``violations`` of the rejected line and the ``member_id``.  ``again`` is the same feed,
    read a second time.
    """
    rejected = ops.decode_requests(stream.withWatermark("received_at", within)).where("outcome = 'bad_record'")
    accepted = ops.decode_requests(again.withWatermark("received_at", within)).where("outcome = 'stored'")
    same = F.expr(" AND ".join(f"r.{c} = a.{c}" for c in SAME_PURCHASE))
    in_time = F.expr(f"a.received_at BETWEEN r.received_at AND r.received_at + INTERVAL {within}")
    later = F.expr("a.received_at > r.received_at OR a.line_id > r.line_id")
    columns = ["line_id", "received_at", *SAME_PURCHASE]
    return (
        rejected.select(*columns, "violations").alias("r")
        .join(accepted.select(*columns).alias("a"), same & in_time & later)
        .select(
            F.col("r.line_id").alias("rejected_line"),
            F.col("a.line_id").alias("corrected_line"),
            "r.violations",
            "r.member_id",
        )
    )
