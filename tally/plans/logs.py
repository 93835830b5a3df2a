"""Benchmark-log queries over a data folder: parsers, summaries and rankings.

Each query takes ``(spark, data_dir)`` and reads the ``log_files`` or
``measurements`` table.  Queries that write output write below a fresh
folder of the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import logs as ops
from tally.operators import sketches, summaries
from tally.operators.quantiles import aggregate_with_medians
from tally.session import fresh_folder
from tally.sources.parts import store_output
from tally.sources.tables import log_files, measurements

RUN_TIME_PATTERN = "total time:"
"""Lines holding a run's total time (a literal, read as a regular expression)."""

MB_PER_S_PATTERN = r"[0-9]+(\.[0-9]+)? MB/s"
"""A rate in MB/s as ``grep -o`` would print it."""

COMPARED_HOSTS = ["c4xl-east-01", "m4dx-east-01", "d5v2-north-01"]
"""Hosts put side by side by :func:`compare_series`."""


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line, numbered per file and labelled by host and file name."""
    return ops.log_scan(log_files(spark, data_dir))


def filter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-time summary lines of all logs."""
    return ops.filter_lines(log_files(spark, data_dir), RUN_TIME_PATTERN)


def extract_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every MB/s figure of all logs, one row per match."""
    return ops.extract_matches(log_files(spark, data_dir), MB_PER_S_PATTERN)


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU log lines with the maximum-prime setting in force."""
    return ops.carry_forward(log_files(spark, data_dir))


def cpu_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished CPU runs; ``max_prime,seconds`` pairs are also written per source file."""
    runs = ops.cpu_runs(log_files(spark, data_dir))
    ops.write_cpu_pairs(runs, fresh_folder(spark, "cpu_pairs"), mode="overwrite")
    return runs


def elapsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported total run time."""
    return ops.elapsed_times(log_files(spark, data_dir))


def write_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disk write rates in MB/s."""
    return ops.write_throughput(log_files(spark, data_dir))


def stress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real-time operation rates per stressor."""
    return ops.stress_metrics(log_files(spark, data_dir))


def disk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disk benchmark result rows in long form."""
    return ops.disk_metrics(log_files(spark, data_dir))


def read_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached and buffered disk read rates per device."""
    return ops.read_throughput(log_files(spark, data_dir))


def network_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download, upload and ping per speed-test run."""
    return ops.network_speeds(log_files(spark, data_dir))


def oltp_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throughput and latency per database load-test run."""
    return ops.oltp_runs(log_files(spark, data_dir))


def ping_rtts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average round-trip time per node and probe round."""
    return ops.ping_rtts(log_files(spark, data_dir))


def ping_loss_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database node, probes where every ping was lost and their share."""
    return ops.ping_loss_by_node(log_files(spark, data_dir))


def fastest_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest database node of each probe round."""
    return ops.fastest_node(ops.ping_rtts(log_files(spark, data_dir)))


def sort_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log's run times in numeric order with their position."""
    return ops.sort_measurements(log_files(spark, data_dir))


def number_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU results numbered in file order."""
    return ops.number_runs(log_files(spark, data_dir))


def first_per_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first CPU result of each prime setting per file."""
    return ops.first_per_setting(ops.cpu_runs(log_files(spark, data_dir)))


def stress_results_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress results of all hosts merged into one numbered list, also written as text."""
    merged = summaries.stress_results_merged(ops.stress_metrics(log_files(spark, data_dir)))
    folder = fresh_folder(spark, "stress_results")
    summaries.write_stress_results(merged, f"{folder}/per_host", f"{folder}/merged", mode="overwrite")
    return merged.select("merged_line", "host", "stressor", "ops_per_s")


def cpu_host_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts ranked by median CPU time per thread count and prime setting."""
    return summaries.cpu_host_ranking(ops.cpu_runs(log_files(spark, data_dir)))


def disk_read_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts ranked by median disk read rate."""
    return summaries.disk_read_ranking(ops.read_throughput(log_files(spark, data_dir)))


def network_speed_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median speed-test figures per host."""
    return summaries.network_speed_medians(ops.network_speeds(log_files(spark, data_dir)))


def stress_rate_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and median stress rate per host and stressor."""
    return summaries.stress_rate_envelope(ops.stress_metrics(log_files(spark, data_dir)))


def speed_test_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, speed-test runs started, runs without a result and their share."""
    return ops.speed_test_failures(log_files(spark, data_dir))


def write_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts ranked by median dd write rate."""
    return summaries.write_rate_ranking(ops.write_throughput(log_files(spark, data_dir)))


def oltp_summary_by_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-test throughput summary per host and thread count."""
    return summaries.oltp_summary_by_threads(ops.oltp_runs(log_files(spark, data_dir)))


def log_measurements(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """All parsed logs as one metric table, written as a stored table and read back.

    A table that an earlier run stored in ``output`` is replaced.
    """
    table = summaries.log_measurements(log_files(spark, data_dir))
    return spark.read.parquet(store_output(spark, "log_measurements", output, table.write.parquet))


def host_ranking_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw logs to a host ranking per metric and setting, in one plan."""
    table = summaries.log_measurements(log_files(spark, data_dir))
    medians = aggregate_with_medians(
        table, ["metric", "setting", "source"], [F.count(F.lit(1)).alias("runs")], {"median_value": F.col("value")},
        materialize=True,
    )
    return summaries.rank_within(
        medians, ["metric", "setting"], summaries.better_first(F.col("metric"), F.col("median_value"))
    ).select("metric", "setting", "source", "runs", "median_value", "rank")


# --- measurement tables -------------------------------------------------------

_GROUP = ["source", "metric", "setting"]


def median_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of repeated runs per host, metric and setting."""
    return summaries.median_by_group(summaries.distinct_results(measurements(spark, data_dir)), _GROUP)


def run_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean and midrange of runs per host, metric and setting."""
    return summaries.run_envelope(summaries.distinct_results(measurements(spark, data_dir)), _GROUP)


def compare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen hosts side by side, one median column each."""
    return summaries.compare_series(
        summaries.distinct_results(measurements(spark, data_dir)), ["metric", "setting"], "source", COMPARED_HOSTS
    )


def rank_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts ranked per metric and setting by median result."""
    ranked = summaries.rank_hosts(summaries.distinct_results(measurements(spark, data_dir)))
    return ranked.select("metric", "setting", "source", "median_value", "rank")


def approx_run_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians per host, metric and setting, for very large groups."""
    return summaries.approx_medians(summaries.distinct_results(measurements(spark, data_dir)), _GROUP)


def stored_run_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of all benchmark results, brought up to date from new logs only.

    The logs are loaded in two steps, those collected before the middle of the whole period
    first, as a job would that runs whenever logs have been collected.
    """
    files = log_files(spark, data_dir)
    folder = fresh_folder(spark, "run_sketches")
    middle = files.agg(F.timestamp_seconds(F.avg(F.col("collected_at").cast("double")))).first()[0]
    for arrived in (files.where(F.col("collected_at") < F.lit(middle)), files):
        sketches.add_new_logs(spark, folder, arrived)
    return sketches.run_quantiles(spark, folder)


# --- equivalent SQL ----------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect) over the tables as views.  Lines
# are unnested and context is carried with window functions, an independent
# formulation of the array-based parsers above.

_NUM = "[0-9]+(?:\\.[0-9]+)?"

LOG_LINES_SQL = """
SELECT path, host, CAST(generate_subscripts(parts, 1) AS BIGINT) AS line_no, unnest(parts) AS line FROM (
  SELECT path, host,
         CASE WHEN b = '' OR suffix(b, chr(10)) THEN string_split(b, chr(10))[1:len(string_split(b, chr(10))) - 1]
              ELSE string_split(b, chr(10)) END AS parts
  FROM (SELECT path, host, replace(body, chr(13) || chr(10), chr(10)) AS b FROM log_files)
)
"""


def _tool_lines(folders: str) -> str:
    return f"SELECT * FROM ({LOG_LINES_SQL}) WHERE regexp_matches(path, '/({folders})/')"


LOG_SCAN_SQL = f"""
SELECT path, host, regexp_replace(regexp_extract(path, '[^/]*$'), '\\.[^.]*$', '') AS source, line_no, line
FROM ({LOG_LINES_SQL})
"""

FILTER_LINES_SQL = f"SELECT path, line_no, line FROM ({LOG_LINES_SQL}) WHERE contains(line, 'total time:')"

EXTRACT_MATCHES_SQL = f"""
SELECT path, line_no, CAST(generate_subscripts(m, 1) AS INTEGER) AS match_no, unnest(m) AS match FROM (
  SELECT path, line_no, regexp_extract_all(line, '[0-9]+(\\.[0-9]+)? MB/s') AS m FROM ({LOG_LINES_SQL})
) WHERE len(m) > 0
"""

_TIME_RE = f"^ *total time: +({_NUM})s$"

ELAPSED_TIMES_SQL = f"""
SELECT path, host, line_no, CAST(regexp_extract(line, '{_TIME_RE}', 1) AS DECIMAL(12,4)) AS seconds
FROM ({LOG_LINES_SQL}) WHERE regexp_matches(line, '{_TIME_RE}')
"""

_CPU_MARKED_SQL = f"""
SELECT path, host, line_no, line,
       CASE WHEN regexp_matches(line, '^Number of threads: ([0-9]+)$')
            THEN try_cast(regexp_extract(line, '^Number of threads: ([0-9]+)$', 1) AS INTEGER) END AS t,
       CASE WHEN regexp_matches(line, '^Maximum prime number checked in CPU test: ([0-9]+)$')
            THEN try_cast(regexp_extract(line, '^Maximum prime number checked in CPU test: ([0-9]+)$', 1) AS BIGINT)
            END AS p
FROM ({_tool_lines('cpu')})
"""

CARRY_FORWARD_SQL = f"""
SELECT path, line_no,
       last_value(p IGNORE NULLS) OVER (PARTITION BY path ORDER BY line_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_prime
FROM ({_CPU_MARKED_SQL})
"""

CPU_RUNS_SQL = f"""
SELECT path, host, line_no, threads, max_prime,
       CAST(regexp_extract(line, '{_TIME_RE}', 1) AS DECIMAL(12,4)) AS seconds
FROM (
  SELECT *,
         last_value(t IGNORE NULLS) OVER w AS threads,
         last_value(p IGNORE NULLS) OVER w AS max_prime
  FROM ({_CPU_MARKED_SQL})
  WINDOW w AS (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE regexp_matches(line, '{_TIME_RE}')
"""

WRITE_THROUGHPUT_SQL = f"""
SELECT path, host, line_no, CAST(generate_subscripts(rates, 1) AS INTEGER) AS occurrence,
       CAST(unnest(rates) AS DOUBLE) AS mb_per_s
FROM (SELECT *, regexp_extract_all(line, '({_NUM}) MB/s(?:[^A-Za-z]|$)', 1) AS rates FROM ({_tool_lines('dd')}))
"""

STRESS_METRICS_SQL = f"""
SELECT path, host, line_no, f[4] AS stressor, CAST(f[9] AS DOUBLE) AS ops_per_s FROM (
  SELECT path, host, line_no, regexp_split_to_array(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS f
  FROM ({_tool_lines('stress')}) WHERE starts_with(line, 'stress-ng: info:')
) WHERE f[4] IN ('brk', 'bigheap', 'stack') AND regexp_full_match(f[9], '{_NUM}')
"""

_DISK_FIELDS = [(8, "putc"), (10, "put_block"), (12, "rewrite"), (14, "getc"), (16, "get_block"), (18, "seeks")]
_DISK_LATENCIES = [
    (37, "putc_latency"), (38, "put_block_latency"), (39, "rewrite_latency"), (40, "getc_latency"),
    (41, "get_block_latency"), (42, "seeks_latency"), (43, "seq_create_latency"), (44, "seq_stat_latency"),
    (45, "seq_del_latency"), (46, "ran_create_latency"), (47, "ran_stat_latency"), (48, "ran_del_latency"),
]


def _disk_value(i: int) -> str:
    return f"CASE WHEN regexp_full_match(f[{i}], '{_NUM}') THEN CAST(f[{i}] AS DOUBLE) END"


def _disk_latency(i: int) -> str:
    return (
        f"CASE WHEN regexp_full_match(f[{i}], '({_NUM})us') THEN CAST(regexp_extract(f[{i}], '({_NUM})us', 1) AS DOUBLE) "
        f"WHEN regexp_full_match(f[{i}], '({_NUM})ms') THEN CAST(regexp_extract(f[{i}], '({_NUM})ms', 1) AS DOUBLE) * 1000 "
        "END"
    )


DISK_METRICS_SQL = (
    "SELECT path, host, line_no, m.metric AS metric, m.value AS value FROM (SELECT path, host, line_no, unnest(["
    + ", ".join(f"{{'metric': '{n}', 'value': {_disk_value(i)}}}" for i, n in _DISK_FIELDS)
    + ", "
    + ", ".join(f"{{'metric': '{n}', 'value': {_disk_latency(i)}}}" for i, n in _DISK_LATENCIES)
    + f"]) AS m FROM (SELECT path, host, line_no, string_split(line, ',') AS f FROM ({_tool_lines('bonnie')})) "
    "WHERE len(f) = 48 AND regexp_full_match(f[1], '[0-9]+\\.[0-9]+'))"
)

_READ_RE = f"^ *Timing (cached|buffered disk) reads:.*= *({_NUM}) MB/sec$"

READ_THROUGHPUT_SQL = f"""
SELECT path, host, line_no, device,
       CASE WHEN regexp_extract(line, '{_READ_RE}', 1) = 'cached' THEN 'cached' ELSE 'buffered' END AS kind,
       CAST(regexp_extract(line, '{_READ_RE}', 2) AS DOUBLE) AS mb_per_s
FROM (
  SELECT *, last_value(d IGNORE NULLS) OVER (PARTITION BY path ORDER BY line_no
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS device
  FROM (SELECT *, CASE WHEN regexp_matches(line, '^/dev/.*:$') THEN regexp_extract(line, '^(/dev/.*):$', 1) END AS d
        FROM ({_tool_lines('disk')}))
) WHERE regexp_matches(line, '{_READ_RE}')
"""


def _first_value(pattern: str, group: int = 1, kind: str = "DOUBLE") -> str:
    return (
        f"arg_min(try_cast(regexp_extract(line, '{pattern}', {group}) AS {kind}), line_no) "
        f"FILTER (WHERE regexp_matches(line, '{pattern}'))"
    )


NETWORK_SPEEDS_SQL = f"""
SELECT path, host, CAST(run AS INTEGER) AS run,
       {_first_value(f'^Hosted by .*: ({_NUM}) ms$')} AS ping_ms,
       {_first_value(f'^Download: ({_NUM}) Mbit/s$')} AS download_mbit,
       {_first_value(f'^Upload: ({_NUM}) Mbit/s$')} AS upload_mbit
FROM (
  SELECT *, sum(CASE WHEN line = 'Retrieving speedtest.net configuration...' THEN 1 ELSE 0 END)
            OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM ({_tool_lines('speed|speed2')})
) WHERE run > 0
GROUP BY path, host, run
HAVING download_mbit IS NOT NULL OR upload_mbit IS NOT NULL
"""

_TX_RE = f"^ *transactions: +([0-9]+) +\\(({_NUM}) per sec\\.\\)$"

OLTP_RUNS_SQL = f"""
SELECT path, host, CAST(run AS INTEGER) AS run,
       arg_min(try_cast(regexp_extract(line, '^Number of threads: ([0-9]+)$', 1) AS INTEGER), line_no)
           FILTER (WHERE regexp_matches(line, '^Number of threads: ([0-9]+)$')) AS threads,
       {_first_value(_TX_RE, 1, 'BIGINT')} AS transactions,
       {_first_value(_TX_RE, 2)} AS tps,
       {_first_value(f'^ *avg: +({_NUM})ms$')} AS avg_ms,
       {_first_value(f'^ *approx\\. +95 percentile: +({_NUM})ms$')} AS p95_ms
FROM (
  SELECT *, sum(CASE WHEN regexp_matches(line, '^Number of threads: ([0-9]+)$') THEN 1 ELSE 0 END)
            OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM ({_tool_lines('oltp')})
) WHERE run > 0
GROUP BY path, host, run
HAVING transactions IS NOT NULL
"""

_RTT_RE = f"^rtt min/avg/max/mdev = ({_NUM})/({_NUM})/({_NUM})/({_NUM}) ms$"

PING_RTTS_SQL = f"""
SELECT path, regexp_replace(path, '/[^/]*$', '') AS round,
       regexp_replace(regexp_extract(path, '[^/]*$'), '\\.txt$', '') AS node,
       arg_max(CAST(regexp_extract(line, '{_RTT_RE}', 2) AS DOUBLE), line_no) AS avg_ms
FROM ({LOG_LINES_SQL})
WHERE starts_with(path, '/data/probe/') AND regexp_matches(line, '{_RTT_RE}')
GROUP BY path
"""

FASTEST_NODE_SQL = f"""
SELECT round, node, avg_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY round ORDER BY avg_ms, node) AS rn FROM ({PING_RTTS_SQL})
) WHERE rn = 1
"""

SORT_MEASUREMENTS_SQL = f"""
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY seconds, line_no) AS INTEGER) AS position,
       line_no, seconds
FROM ({ELAPSED_TIMES_SQL})
"""

NUMBER_RUNS_SQL = f"""
SELECT path, host, CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) AS INTEGER) AS run,
       line_no, threads, max_prime, seconds
FROM ({CPU_RUNS_SQL})
"""

FIRST_PER_SETTING_SQL = f"""
SELECT path, max_prime, line_no, threads, seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY path, max_prime ORDER BY line_no) AS rn FROM ({CPU_RUNS_SQL})
) WHERE rn = 1
"""

STRESS_RESULTS_MERGED_SQL = f"""
SELECT row_number() OVER (ORDER BY host, path, line_no) AS merged_line, host, stressor, ops_per_s
FROM ({STRESS_METRICS_SQL})
"""

CPU_HOST_RANKING_SQL = f"""
SELECT threads, max_prime, host, runs, median_seconds,
       CAST(rank() OVER (PARTITION BY threads, max_prime ORDER BY median_seconds) AS INTEGER) AS rank
FROM (
  SELECT threads, max_prime, host, count(*) AS runs, median(CAST(seconds AS DOUBLE)) AS median_seconds
  FROM ({CPU_RUNS_SQL}) WHERE threads IS NOT NULL AND max_prime IS NOT NULL
  GROUP BY threads, max_prime, host
)
"""

DISK_READ_RANKING_SQL = f"""
SELECT kind, host, runs, median_mb_per_s,
       CAST(rank() OVER (PARTITION BY kind ORDER BY median_mb_per_s DESC) AS INTEGER) AS rank
FROM (SELECT kind, host, count(*) AS runs, median(mb_per_s) AS median_mb_per_s
      FROM ({READ_THROUGHPUT_SQL}) GROUP BY kind, host)
"""

NETWORK_SPEED_MEDIANS_SQL = f"""
SELECT host, count(*) AS runs, median(download_mbit) AS median_download_mbit,
       median(upload_mbit) AS median_upload_mbit, median(ping_ms) AS median_ping_ms
FROM ({NETWORK_SPEEDS_SQL}) GROUP BY host
"""

OLTP_SUMMARY_BY_THREADS_SQL = f"""
SELECT host, threads, count(*) AS runs, min(tps) AS min_tps, max(tps) AS max_tps, avg(tps) AS mean_tps,
       median(tps) AS median_tps, avg(p95_ms) AS mean_p95_ms
FROM ({OLTP_RUNS_SQL}) GROUP BY host, threads
"""

LOG_MEASUREMENTS_SQL = f"""
SELECT host AS source, path, line_no AS item, 1 AS occurrence, 'cpu_seconds' AS metric,
       CASE WHEN threads IS NOT NULL AND max_prime IS NOT NULL
            THEN 'threads=' || threads || ',max_prime=' || max_prime END AS setting,
       CAST(seconds AS DOUBLE) AS value FROM ({CPU_RUNS_SQL})
UNION ALL SELECT host, path, line_no, 1, stressor, NULL, ops_per_s FROM ({STRESS_METRICS_SQL})
UNION ALL SELECT host, path, line_no, 1, 'read_' || kind || '_mb_s', device, mb_per_s FROM ({READ_THROUGHPUT_SQL})
UNION ALL SELECT host, path, line_no, occurrence, 'write_mb_s', NULL, mb_per_s FROM ({WRITE_THROUGHPUT_SQL})
UNION ALL SELECT host, path, run, 1, 'download_mbit', NULL, download_mbit FROM ({NETWORK_SPEEDS_SQL})
          WHERE download_mbit IS NOT NULL
UNION ALL SELECT host, path, run, 1, 'upload_mbit', NULL, upload_mbit FROM ({NETWORK_SPEEDS_SQL})
          WHERE upload_mbit IS NOT NULL
UNION ALL SELECT host, path, run, 1, 'oltp_tps', 'threads=' || threads, tps FROM ({OLTP_RUNS_SQL})
"""

HOST_RANKING_FROM_LOGS_SQL = f"""
SELECT metric, setting, source, runs, median_value,
       CAST(rank() OVER (PARTITION BY metric, setting
                         ORDER BY CASE WHEN metric = 'cpu_seconds' THEN median_value ELSE -median_value END)
            AS INTEGER) AS rank
FROM (SELECT metric, setting, source, count(*) AS runs, median(value) AS median_value
      FROM ({LOG_MEASUREMENTS_SQL}) GROUP BY metric, setting, source)
"""

DISTINCT_MEASUREMENTS_SQL = """
SELECT * FROM measurements QUALIFY row_number() OVER (PARTITION BY results_file, line_no) = 1
"""

MEDIAN_BY_GROUP_SQL = f"""
SELECT source, metric, setting, count(value) AS runs, median(value) AS median_value
FROM ({DISTINCT_MEASUREMENTS_SQL}) GROUP BY source, metric, setting
"""

RUN_ENVELOPE_SQL = f"""
SELECT source, metric, setting, count(value) AS runs, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, (min(value) + max(value)) / 2 AS midrange
FROM ({DISTINCT_MEASUREMENTS_SQL}) GROUP BY source, metric, setting
"""

COMPARE_SERIES_SQL = f"""
SELECT metric, setting,
       median(value) FILTER (WHERE source = 'c4xl-east-01') AS c4xl_east_01,
       median(value) FILTER (WHERE source = 'm4dx-east-01') AS m4dx_east_01,
       median(value) FILTER (WHERE source = 'd5v2-north-01') AS d5v2_north_01
FROM ({DISTINCT_MEASUREMENTS_SQL}) GROUP BY metric, setting
"""

RANK_HOSTS_SQL = f"""
SELECT metric, setting, source, median_value,
       CAST(rank() OVER (PARTITION BY metric, setting
                         ORDER BY CASE WHEN metric = 'cpu_seconds' THEN median_value ELSE -median_value END)
            AS INTEGER) AS rank
FROM (SELECT metric, setting, source, median(value) AS median_value
      FROM ({DISTINCT_MEASUREMENTS_SQL}) WHERE value IS NOT NULL GROUP BY metric, setting, source)
"""

WRITE_RATE_RANKING_SQL = f"""
SELECT host, runs, median_mb_per_s, CAST(rank() OVER (ORDER BY median_mb_per_s DESC) AS INTEGER) AS rank
FROM (SELECT host, count(*) AS runs, median(mb_per_s) AS median_mb_per_s FROM ({WRITE_THROUGHPUT_SQL}) GROUP BY host)
"""

STRESS_RATE_ENVELOPE_SQL = f"""
SELECT host, stressor, count(*) AS runs, min(ops_per_s) AS min_ops_per_s, max(ops_per_s) AS max_ops_per_s,
       median(ops_per_s) AS median_ops_per_s
FROM ({STRESS_METRICS_SQL}) GROUP BY host, stressor
"""

SPEED_TEST_FAILURE_RATE_SQL = f"""
WITH started AS (
  SELECT host, count(*) AS runs FROM ({_tool_lines('speed|speed2')})
  WHERE line = 'Retrieving speedtest.net configuration...' GROUP BY host
),
finished AS (SELECT host, count(*) AS n FROM ({NETWORK_SPEEDS_SQL}) GROUP BY host),
hosts AS (SELECT DISTINCT host FROM log_files WHERE regexp_matches(path, '/(speed|speed2)/'))
SELECT h.host, CAST(coalesce(s.runs, 0) AS BIGINT) AS runs,
       CAST(coalesce(s.runs, 0) - coalesce(f.n, 0) AS BIGINT) AS failed_runs,
       CASE WHEN coalesce(s.runs, 0) > 0 THEN (coalesce(s.runs, 0) - coalesce(f.n, 0)) / s.runs END AS failure_share
FROM hosts h LEFT JOIN started s USING (host) LEFT JOIN finished f USING (host)
"""

PING_LOSS_BY_NODE_SQL = f"""
SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\\.txt$', '') AS node, count(*) AS probes,
       CAST(count(*) FILTER (WHERE summaries = 0) AS BIGINT) AS lost_probes,
       count(*) FILTER (WHERE summaries = 0) / count(*) AS loss_share
FROM (
  SELECT f.path, count(l.line_no) AS summaries
  FROM (SELECT path FROM log_files WHERE starts_with(path, '/data/probe/')) f
  LEFT JOIN (SELECT path, line_no FROM ({LOG_LINES_SQL}) WHERE regexp_matches(line, '{_RTT_RE}')) l USING (path)
  GROUP BY f.path
) GROUP BY 1
"""


def cpu_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU results relative to the first of their series, to show hosts that slow down."""
    return summaries.cpu_slowdown(ops.cpu_runs(log_files(spark, data_dir)))


CPU_SLOWDOWN_SQL = f"""
SELECT *, CAST(row_number() OVER w AS INTEGER) AS run,
       CASE WHEN first(seconds) OVER w <> 0 THEN CAST(seconds AS DOUBLE) / CAST(first(seconds) OVER w AS DOUBLE) END AS slowdown
FROM ({CPU_RUNS_SQL}) WINDOW w AS (PARTITION BY path, threads, max_prime ORDER BY line_no)
"""


def cpu_credit_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each series of CPU results changes level, as when a machine's CPU credits run out."""
    return summaries.level_breaks(ops.cpu_runs(log_files(spark, data_dir)))


CPU_CREDIT_BREAKS_SQL = f"""
WITH series AS (
  SELECT path, host, threads, max_prime, list(CAST(seconds * 10000 AS HUGEINT) ORDER BY line_no) AS s, count(*) AS runs
  FROM ({CPU_RUNS_SQL}) GROUP BY ALL HAVING count(*) > 1
), cuts AS (
  SELECT *, unnest(range(1, runs)) AS k FROM series
), sums AS (
  SELECT *, CAST(list_sum(s[1:k]) AS HUGEINT) AS a, CAST(list_sum(s[k + 1:]) AS HUGEINT) AS b FROM cuts
), parts AS (
  SELECT *, (a * (runs - k) - b * k) * (a * (runs - k) - b * k) AS top, k * (runs - k) AS bottom FROM sums
)
SELECT path, host, threads, max_prime, runs, CAST(k + 1 AS INTEGER) AS break_run,
       a / k / 10000 AS mean_before, b / (runs - k) / 10000 AS mean_after
FROM parts
QUALIFY row_number() OVER (PARTITION BY path, threads, max_prime
                           ORDER BY top // bottom DESC, (top % bottom) * 1000000000000 // bottom DESC, k) = 1
"""


def cpu_thread_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much faster each host computes with more threads."""
    return summaries.cpu_thread_scaling(ops.cpu_runs(log_files(spark, data_dir)))


CPU_THREAD_SCALING_SQL = f"""
WITH medians AS (
  SELECT host, max_prime, threads, count(*) AS runs, median(CAST(seconds AS DOUBLE)) AS median_seconds
  FROM ({CPU_RUNS_SQL}) WHERE threads IS NOT NULL AND max_prime IS NOT NULL GROUP BY ALL
)
SELECT m.*, CASE WHEN m.median_seconds <> 0 THEN one.median_seconds / m.median_seconds END AS speedup
FROM medians m LEFT JOIN medians one ON one.threads = 1 AND one.host = m.host AND one.max_prime = m.max_prime
"""


def disk_operation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and CPU share of every operation in each disk benchmark run."""
    return ops.disk_operation_load(log_files(spark, data_dir))


_DISK_FILE_FIELDS = [
    (25, "seq_create"), (27, "seq_stat"), (29, "seq_del"), (31, "ran_create"), (33, "ran_stat"), (35, "ran_del"),
]

DISK_OPERATION_LOAD_SQL = " UNION ALL ".join(
    f"SELECT path, host, line_no, '{name}' AS operation, {_disk_value(i)} AS rate, {_disk_value(i + 1)} AS cpu_percent "
    f"FROM (SELECT path, host, line_no, string_split(line, ',') AS f FROM ({_tool_lines('bonnie')})) "
    "WHERE len(f) = 48 AND regexp_full_match(f[1], '[0-9]+\\.[0-9]+')"
    for i, name in _DISK_FIELDS + _DISK_FILE_FIELDS
)


def disk_benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts ranked on every disk benchmark measure."""
    ranked = summaries.disk_benchmark_ranking(ops.disk_benchmark_values(log_files(spark, data_dir)))
    return ranked.select("metric", "host", "runs", "median_value", "rank")


DISK_BENCHMARK_RANKING_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY metric ORDER BY CASE WHEN suffix(metric, '_latency') THEN median_value
                                                              ELSE -median_value END) AS INTEGER) AS rank
FROM (
  SELECT metric, host, count(*) AS runs, median(value) AS median_value FROM (
    SELECT metric, host, value FROM ({DISK_METRICS_SQL})
    UNION ALL SELECT operation, host, rate FROM ({DISK_OPERATION_LOAD_SQL}) WHERE regexp_matches(operation, '^(seq|ran)_')
  ) WHERE value IS NOT NULL GROUP BY metric, host
)
"""


def oltp_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report of each database load-test run."""
    return ops.oltp_full_report(log_files(spark, data_dir))


def _labelled_value(label: str, form: str, kind: str = "DOUBLE", group: int = 1) -> str:
    return (
        f"first(try_cast(nullif(regexp_extract(line, '^ *{label} *{form} *$', {group}), '') AS {kind}) ORDER BY line_no) "
        f"FILTER (WHERE starts_with(ltrim(line, ' '), '{label}'))"
    )


_RATE_RE = f"([0-9]+) *\\(({_NUM}) per sec\\.\\)"

OLTP_FULL_REPORT_SQL = f"""
SELECT r.path, r.host, r.run, r.threads, r.transactions, r.tps, m.* EXCLUDE (path, run, min_ms, max_ms),
       m.min_ms, r.avg_ms, m.max_ms, r.p95_ms
FROM ({OLTP_RUNS_SQL}) r JOIN (
  SELECT path, run,
         {_labelled_value('read:', '([0-9]+)', 'BIGINT')} AS read_queries,
         {_labelled_value('write:', '([0-9]+)', 'BIGINT')} AS write_queries,
         {_labelled_value('other:', '([0-9]+)', 'BIGINT')} AS other_queries,
         {_labelled_value('total:', '([0-9]+)', 'BIGINT')} AS total_queries,
         {_labelled_value('deadlocks:', _RATE_RE, 'BIGINT')} AS deadlocks,
         {_labelled_value('deadlocks:', _RATE_RE, group=2)} AS deadlocks_per_s,
         {_labelled_value('read/write requests:', _RATE_RE, 'BIGINT')} AS requests,
         {_labelled_value('read/write requests:', _RATE_RE, group=2)} AS requests_per_s,
         {_labelled_value('total time:', f'({_NUM})s')} AS total_seconds,
         {_labelled_value('min:', f'({_NUM})ms')} AS min_ms,
         {_labelled_value('max:', f'({_NUM})ms')} AS max_ms
  FROM (
    SELECT *, sum(CASE WHEN regexp_matches(line, '^Number of threads: ([0-9]+)$') THEN 1 ELSE 0 END)
              OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM ({_tool_lines('oltp')})
  ) GROUP BY path, run
) m ON m.path = r.path AND m.run = r.run
"""


def host_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host's median result in each benchmark, side by side."""
    return summaries.host_scorecard(log_files(spark, data_dir))


HOST_SCORECARD_SQL = f"""
SELECT host,
       median(value) FILTER (WHERE metric = 'cpu_seconds' AND setting = 'threads=8,max_prime=100000') AS cpu_seconds,
       median(value) FILTER (WHERE metric = 'brk') AS brk_ops,
       median(value) FILTER (WHERE metric = 'bigheap') AS bigheap_ops,
       median(value) FILTER (WHERE metric = 'stack') AS stack_ops,
       median(value) FILTER (WHERE metric = 'write_mb_s') AS write_mb_s,
       median(value) FILTER (WHERE metric = 'read_buffered_mb_s') AS read_mb_s,
       median(value) FILTER (WHERE metric = 'put_block') AS put_block,
       median(value) FILTER (WHERE metric = 'get_block') AS get_block,
       median(value) FILTER (WHERE metric = 'seeks') AS seeks,
       median(value) FILTER (WHERE metric = 'download_mbit') AS download_mbit,
       median(value) FILTER (WHERE metric = 'upload_mbit') AS upload_mbit
FROM (
  SELECT source AS host, metric, setting, value FROM ({LOG_MEASUREMENTS_SQL})
  UNION ALL SELECT host, metric, NULL, value FROM ({DISK_METRICS_SQL})
  UNION ALL SELECT host, NULL, NULL, NULL FROM log_files
) GROUP BY host
"""
