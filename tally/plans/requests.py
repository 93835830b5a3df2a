"""Request-feed queries: client feed, gatekeeper verdicts, routing and stream ingestion.

Streaming queries consume the ``request_lines`` table as a file stream
(trigger ``availableNow``), then return the tables they maintain.  Their
sinks, state and checkpoints live in a fresh folder below the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import members
from tally.operators import requests as ops
from tally.operators.audit import conform_purchases
from tally.operators.delimited import first_fields
from tally.operators.purchases import count_distinct_values, repeated_rows
from tally.plans.audit import CONFORMED_SQL, TYPED_SQL, VIOLATIONS_SQL
from tally.session import fresh_folder
from tally.sources.tables import PURCHASE_FIELDS, purchase_rows, request_lines, table_path
from tally.streaming import feeds, ingest


def request_files(data_dir: str) -> str:
    """The request table's files as a file-stream source path.

    File streams take a folder or a glob; a glob that matches only the
    table's file names just that file.
    """
    path = table_path(data_dir, "request_lines")
    return path[:-1] + "[" + path[-1] + "]"


def to_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The INSERT feed built from purchase export rows."""
    return ops.to_requests(purchase_rows(spark, data_dir))


def gate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gatekeeper verdict of every request line."""
    return ops.gate_requests(request_lines(spark, data_dir))


GATE_REQUESTS_SQL = """
SELECT line_id, string_split(value, ',')[1] AS verb,
       CASE WHEN string_split(value, ',')[1] = 'INSERT' THEN
                 CASE WHEN len(string_split(value, ',')) = 12 THEN 'ok' ELSE 'bad_arity' END
            WHEN string_split(value, ',')[1] = 'SELECT' THEN
                 CASE WHEN len(string_split(value, ',')) = 1 THEN 'ok' ELSE 'bad_arity' END
            ELSE 'bad_type' END AS verdict
FROM request_lines
"""


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests split into writes and reads."""
    return ops.route_requests(request_lines(spark, data_dir))


def count_distinct_first_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct first comma-separated fields of the request lines."""
    return count_distinct_values(first_fields(request_lines(spark, data_dir)), "first_field", "distinct_fields")


COUNT_DISTINCT_FIRST_FIELD_SQL = """
SELECT CAST(count(DISTINCT string_split(value, ',')[1]) AS BIGINT) AS distinct_fields FROM request_lines
"""


#: Request files taken into one micro-batch, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 256


def _ingest(spark: SparkSession, data_dir: str) -> ingest.IngestPaths:
    paths = ingest.IngestPaths.under(fresh_folder(spark, "ingest"))
    stream = ingest.request_stream(spark, request_files(data_dir), FILES_PER_BATCH)
    ingest.run_to_end(ingest.start_ingest(stream, paths))
    return paths


def ingest_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request feed into the stored purchase table and return the table."""
    paths = _ingest(spark, data_dir)
    return spark.read.parquet(paths.stored)


def quarantined_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request feed and return the quarantined lines with their reasons."""
    paths = _ingest(spark, data_dir)
    return spark.read.parquet(paths.quarantine)


def request_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of request lines per verdict, after the whole feed."""
    folder = fresh_folder(spark, "verdict_counts")
    stream = ingest.request_stream(spark, request_files(data_dir), FILES_PER_BATCH)
    query = ingest.start_running_counts(ingest.verdict_counts(stream), f"{folder}/table", f"{folder}/checkpoint")
    ingest.run_to_end([query])
    return ingest.read_running_counts(spark, f"{folder}/table")


REQUEST_VERDICT_COUNTS_SQL = f"SELECT verdict, CAST(count(*) AS BIGINT) AS requests FROM ({GATE_REQUESTS_SQL}) GROUP BY verdict"


def stream_purchases_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of stored purchases per country, after the whole feed."""
    folder = fresh_folder(spark, "country_counts")
    stream = ingest.request_stream(spark, request_files(data_dir), FILES_PER_BATCH)
    query = ingest.start_running_counts(
        ingest.stored_country_counts(stream), f"{folder}/table", f"{folder}/checkpoint"
    )
    ingest.run_to_end([query])
    return ingest.read_running_counts(spark, f"{folder}/table").select("country", F.col("purchases").cast("bigint"))


# --- equivalent SQL for the decoded feed ----------------------------------------

_SPLIT_FIELDS_SQL = ", ".join(f"nullif(f[{i + 2}], '') AS {c}" for i, c in enumerate(PURCHASE_FIELDS))

REQUEST_FIELDS_SQL = f"""
SELECT line_id, value, f[1] AS verb,
       CASE WHEN f[1] = 'INSERT' THEN CASE WHEN len(f) = 12 THEN 'ok' ELSE 'bad_arity' END
            WHEN f[1] = 'SELECT' THEN CASE WHEN len(f) = 1 THEN 'ok' ELSE 'bad_arity' END
            ELSE 'bad_type' END AS verdict,
       {_SPLIT_FIELDS_SQL}
FROM (SELECT line_id, value, string_split(value, ',') AS f FROM request_lines)
"""

DECODED_REQUESTS_SQL = (
    "SELECT line_id, value, verb, verdict, "
    + ", ".join(f"{TYPED_SQL[c]} AS typed_{c}" for c in PURCHASE_FIELDS)
    + f", CASE WHEN verdict = 'ok' AND verb = 'INSERT' THEN {VIOLATIONS_SQL} ELSE []::VARCHAR[] END AS violations"
    + f" FROM ({REQUEST_FIELDS_SQL})"
)

INGEST_REQUESTS_STREAM_SQL = (
    "SELECT line_id, "
    + ", ".join(f"typed_{c} AS {c}" for c in PURCHASE_FIELDS)
    + f" FROM ({DECODED_REQUESTS_SQL}) WHERE verdict = 'ok' AND verb = 'INSERT' AND len(violations) = 0"
)

QUARANTINED_REQUESTS_SQL = f"""
SELECT line_id, value, CASE WHEN verdict <> 'ok' THEN verdict ELSE 'bad_record' END AS reason, violations
FROM ({DECODED_REQUESTS_SQL})
WHERE verdict <> 'ok' OR (verb = 'INSERT' AND len(violations) > 0)
"""

STREAM_PURCHASES_PER_COUNTRY_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS purchases FROM ({INGEST_REQUESTS_STREAM_SQL}) GROUP BY country
"""

ROUTE_REQUESTS_SQL = (
    "SELECT line_id, CASE WHEN verb = 'INSERT' THEN 'write' ELSE 'read' END AS kind, "
    + ", ".join(f"CASE WHEN verb = 'INSERT' THEN {c} END AS {c}" for c in PURCHASE_FIELDS)
    + f" FROM ({REQUEST_FIELDS_SQL}) WHERE verdict = 'ok'"
)

TO_REQUESTS_SQL = (
    "SELECT line_id, regexp_replace(replace('INSERT,' || concat_ws(',', "
    + ", ".join(f"coalesce({c}, '')" for c in PURCHASE_FIELDS)
    + "), '$', ''), '[ \\t\\n\\r\\x0b\\f]+$', '') AS value FROM purchase_rows"
)


def late_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request files received after a file that was sent later, and by how much."""
    return ops.late_files(request_lines(spark, data_dir))


LATE_REQUEST_FILES_SQL = """
SELECT source_file, received_at, later_file_received_at,
       epoch(received_at) - epoch(later_file_received_at) AS late_seconds
FROM (
  SELECT source_file, received_at,
         min(received_at) OVER (ORDER BY source_file ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
             AS later_file_received_at
  FROM (SELECT source_file, min(received_at) AS received_at FROM request_lines GROUP BY source_file)
) WHERE received_at > later_file_received_at
"""


def retransmitted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request texts received more than once, one row per text: first line and copies."""
    return repeated_rows(request_lines(spark, data_dir), ["value"])


RETRANSMITTED_REQUESTS_SQL = """
SELECT min(line_id) AS first_line_id, count(*) AS copies FROM request_lines GROUP BY value HAVING count(*) > 1
"""


def stream_member_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's purchases, last date and VIP status, kept while the feed is ingested."""
    folder = fresh_folder(spark, "member_status")
    stream = ingest.request_stream(spark, request_files(data_dir), FILES_PER_BATCH)
    query = ingest.start_changed_rows(ingest.member_status(stream), f"{folder}/table", f"{folder}/checkpoint")
    ingest.run_to_end([query])
    return ingest.read_changed_rows(spark, f"{folder}/table", "member_id")


STREAM_MEMBER_STATUS_SQL = f"""
SELECT member_id, count(*) AS purchases, max(date) AS last_date,
       first(vip ORDER BY date DESC NULLS LAST, line_id) AS vip
FROM ({INGEST_REQUESTS_STREAM_SQL}) GROUP BY member_id
"""


def member_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted purchase request beside the member's last earlier purchase."""
    stored = ops.stored_rows(ops.decode_requests(request_lines(spark, data_dir)))
    return members.status_as_of(stored, purchase_rows(spark, data_dir))


MEMBER_STATUS_AS_OF_SQL = f"""
WITH bought AS (
  SELECT member_id, date, first(vip ORDER BY line_id) AS vip
  FROM ({CONFORMED_SQL}) WHERE len(violations) = 0 AND date IS NOT NULL GROUP BY ALL
)
SELECT r.line_id, r.member_id, r.date, r.vip, b.date AS last_date, b.vip AS last_vip
FROM ({INGEST_REQUESTS_STREAM_SQL}) r ASOF LEFT JOIN bought b ON r.member_id = b.member_id AND r.date > b.date
"""


def transfer_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that are lost or altered when the export is sent as requests and stored."""
    purchases = purchase_rows(spark, data_dir)
    folder = fresh_folder(spark, "transfer")
    decoded = ops.decode_requests(ops.to_requests(purchases))
    ops.stored_rows(decoded).write.parquet(f"{folder}/stored")
    stored = spark.read.parquet(f"{folder}/stored")
    return ops.changed_on_the_way(conform_purchases(purchases), stored, ops.quarantined_rows(decoded))


_SENT_SQL = f"WITH request_lines AS ({TO_REQUESTS_SQL}) "

TRANSFER_LOSSES_SQL = f"""
WITH stored AS ({_SENT_SQL} {INGEST_REQUESTS_STREAM_SQL}),
lost AS ({_SENT_SQL} {QUARANTINED_REQUESTS_SQL}),
compared AS (
  SELECT line_id, list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in PURCHASE_FIELDS)}],
                              lambda x: x IS NOT NULL) AS details
  FROM stored s JOIN ({CONFORMED_SQL}) p USING (line_id)
)
SELECT line_id, reason AS outcome, violations AS details FROM lost
UNION ALL SELECT line_id, 'altered', details FROM compared WHERE len(details) > 0
"""


def _appended(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Run a stream of finished rows to the end of the feed and return its table."""
    folder = fresh_folder(spark, name)
    ingest.run_to_end([feeds.start_appending(rows, f"{folder}/rows", f"{folder}/checkpoint")])
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.request_stream(spark, request_files(data_dir), FILES_PER_BATCH)


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished bursts of requests with the same gate verdict, found while the feed arrives."""
    return _appended(spark, feeds.request_bursts(_feed(spark, data_dir)), "request_bursts")


REQUEST_BURSTS_SQL = f"""
WITH lines AS (SELECT verdict, received_at FROM ({GATE_REQUESTS_SQL}) JOIN request_lines USING (line_id)),
marked AS (
  SELECT *, coalesce(received_at > lag(received_at) OVER w + INTERVAL 1 HOUR, true) AS starts
  FROM lines WINDOW w AS (PARTITION BY verdict ORDER BY received_at)
), numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY verdict ORDER BY received_at) AS burst FROM marked)
SELECT verdict, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS requests
FROM numbered GROUP BY verdict, burst
HAVING max(received_at) + INTERVAL 2 HOUR <= (SELECT max(received_at) FROM lines)
"""


def stream_first_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request feed without retransmissions."""
    return _appended(spark, feeds.first_requests(_feed(spark, data_dir)), "first_requests")


def corrected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected purchase requests with the accepted ones that correct them."""
    pairs = feeds.corrected_requests(_feed(spark, data_dir), _feed(spark, data_dir))
    return _appended(spark, pairs, "corrected_requests")


CORRECTED_REQUESTS_SQL = f"""
WITH decoded AS (SELECT d.*, received_at FROM ({DECODED_REQUESTS_SQL}) d JOIN request_lines USING (line_id)),
writes AS (SELECT * FROM decoded WHERE verdict = 'ok' AND verb = 'INSERT')
SELECT r.line_id AS rejected_line, a.line_id AS corrected_line, r.violations, r.typed_member_id AS member_id
FROM writes r JOIN writes a
  ON r.typed_member_id = a.typed_member_id AND r.typed_ip_address = a.typed_ip_address
 AND r.typed_product_id = a.typed_product_id AND a.received_at BETWEEN r.received_at AND r.received_at + INTERVAL 1 DAY
 AND (a.received_at > r.received_at OR a.line_id > r.line_id)
WHERE len(r.violations) > 0 AND len(a.violations) = 0
"""
