"""Purchase requests: the client's INSERT feed, the gatekeeper's verdicts,
routing to writes and reads, and decoding writes into typed purchases.

Requests are comma-separated text: ``INSERT`` and the eleven purchase
fields, or ``SELECT``.  Splitting has no quote handling and no trimming.
All operators are per-row projections and filters, so they run unchanged
on batch tables and on streams.  Request text is never executed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import conform
from tally.operators.ordering import min_after
from tally.sources.tables import PURCHASE_FIELDS

INSERT = "INSERT"
SELECT = "SELECT"
INSERT_FIELDS = 12
SELECT_FIELDS = 1
# Characters stripped from the end of a client request line.
TRAILING_SPACE = "[ \t\n\r\u000b\f]+\\z"


def to_requests(purchases: DataFrame) -> DataFrame:
    """The INSERT feed the client sends: ``line_id, value``.

    ``INSERT,`` and the eleven fields joined by commas, NULL as empty text;
    every ``$`` is removed and trailing white space stripped.  Commas inside
    values are not escaped.
    """
    fields = [F.coalesce(F.col(c), F.lit("")) for c in PURCHASE_FIELDS]
    line = F.concat(F.lit(INSERT + ","), F.concat_ws(",", *fields))
    cleaned = F.regexp_replace(F.regexp_replace(line, r"\$", ""), TRAILING_SPACE, "")
    return purchases.select("line_id", cleaned.alias("value"))


def _fields(value: Column) -> Column:
    return F.split(value, ",", -1)


def _split_once(requests: DataFrame) -> DataFrame:
    """Requests with their ``_fields``.

    The array passes through a generator, which keeps the optimizer from copying the split
    into every expression that reads a field.
    """
    return requests.select("*", F.explode(F.array(_fields(F.col("value")))).alias("_fields"))


def verdict(fields: Column) -> Column:
    """``ok``, ``bad_type`` or ``bad_arity`` for the fields of one request line."""
    verb = F.get(fields, 0)
    arity = F.size(fields)
    return (
        F.when(verb == INSERT, F.when(arity == INSERT_FIELDS, F.lit("ok")).otherwise(F.lit("bad_arity")))
        .when(verb == SELECT, F.when(arity == SELECT_FIELDS, F.lit("ok")).otherwise(F.lit("bad_arity")))
        .otherwise(F.lit("bad_type"))
    )


def gate_requests(requests: DataFrame) -> DataFrame:
    """Every request with its verb and verdict: ``line_id, verb, verdict``."""
    fields = F.col("_fields")
    return _split_once(requests).select("line_id", F.get(fields, 0).alias("verb"), verdict(fields).alias("verdict"))


def _field_values(fields: Column) -> dict[str, Column]:
    """The eleven purchase fields of an INSERT as text; empty fields are NULL."""
    return {name: F.nullif(F.get(fields, i + 1), F.lit("")) for i, name in enumerate(PURCHASE_FIELDS)}


def route_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests as writes and reads, with write fields mapped to purchase columns."""
    split = F.col("_fields")
    accepted = _split_once(requests).where(verdict(split) == "ok")
    is_write = F.get(split, 0) == INSERT
    fields = _field_values(split)
    return accepted.select(
        "line_id",
        F.when(is_write, F.lit("write")).otherwise(F.lit("read")).alias("kind"),
        *[F.when(is_write, fields[c]).alias(c) for c in PURCHASE_FIELDS],
    )


def decode_requests(requests: DataFrame) -> DataFrame:
    """Gate and decode every request.

    Adds ``verdict``, ``kind`` (``write``/``read`` for accepted lines), the
    eleven typed purchase columns and ``violations`` of accepted writes,
    and ``outcome``: ``stored``, ``read``, or the quarantine reason
    (``bad_type``, ``bad_arity``, ``bad_record``).
    """
    split = F.col("_fields")
    gate = verdict(split)
    is_write = (gate == "ok") & (F.get(split, 0) == INSERT)
    fields = _field_values(split)
    typed = conform.typed_columns(fields)
    problems = F.when(is_write, conform.violations(fields)).otherwise(F.array().cast("array<string>"))
    outcome = (
        F.when(gate != "ok", gate)
        .when(~is_write, F.lit("read"))
        .when(F.size(problems) > 0, F.lit("bad_record"))
        .otherwise(F.lit("stored"))
    )
    return _split_once(requests).select(
        *requests.columns, gate.alias("verdict"), *typed, problems.alias("violations"), outcome.alias("outcome")
    )


def stored_rows(decoded: DataFrame, keys: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keys`` and the eleven typed columns of the requests to store."""
    return decoded.where(F.col("outcome") == "stored").select(*keys, *PURCHASE_FIELDS)


def quarantined_rows(decoded: DataFrame, keys: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Rejected lines with their reason: ``keys``, ``value, reason, violations``."""
    return decoded.where(~F.col("outcome").isin("stored", "read")).select(
        *keys, "value", F.col("outcome").alias("reason"), "violations"
    )


def clean_records(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Raw export lines made ready to send: the header line dropped, every
    ``$`` removed and trailing white space stripped.

    Lines equal to the header are dropped wherever they occur, so split and
    concatenated exports work too.
    """
    cleaned = F.regexp_replace(F.regexp_replace(F.col(column), r"\$", ""), TRAILING_SPACE, "")
    return lines.where(F.col(column) != header).withColumn(column, cleaned)


def file_to_requests(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """The INSERT feed built from the raw lines of a purchase export file."""
    cleaned = clean_records(lines, header, column)
    return cleaned.withColumn(column, F.concat(F.lit(INSERT + ","), F.col(column)))


def late_files(lines: DataFrame) -> DataFrame:
    """Request files that arrived after a file sent later.

    Files are sent in name order.  One row per late file: ``source_file``,
    ``received_at``, ``later_file_received_at`` (the earliest arrival of any
    file whose name sorts after it) and ``late_seconds`` between the two.
    """
    files = lines.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    with_later = min_after(files, [F.col("source_file")], "received_at", "later_file_received_at")
    late = with_later.where(F.col("received_at") > F.col("later_file_received_at"))
    return late.select(
        "source_file",
        "received_at",
        "later_file_received_at",
        (F.col("received_at").cast("double") - F.col("later_file_received_at").cast("double")).alias("late_seconds"),
    )


def changed_on_the_way(purchases: DataFrame, stored: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Purchases that were sent as requests but did not arrive as they are in the export.

    ``purchases`` are the export's typed rows, ``stored`` and ``quarantined`` what became of
    their requests.  ``outcome`` is the reason of a rejected request, with its violations as
    ``details``, or ``altered``, with the columns that differ.
    """
    lost = quarantined.select("line_id", F.col("reason").alias("outcome"), F.col("violations").alias("details"))
    arrived = stored.select("line_id", *[F.col(c).alias(f"stored_{c}") for c in PURCHASE_FIELDS])
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"stored_{c}")), F.lit(c)) for c in PURCHASE_FIELDS])
    )
    altered = purchases.join(arrived, "line_id").select("line_id", F.lit("altered").alias("outcome"), differing.alias("details"))
    return lost.unionByName(altered.where(F.size("details") > 0))
