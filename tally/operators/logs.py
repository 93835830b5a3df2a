"""Benchmark logs to tables.

Input is the log-file table: one row per saved file with ``path``, ``host``
and the whole ``body``.  Every parser works inside the file's own row: the
body is split into an array of numbered lines, the lines that matter are
picked with regular expressions, context (the last header above a result,
the run a line belongs to) is looked up with array functions, and only the
result rows are exploded.  Parsing is therefore map-only: no log line is
ever shuffled, and files are parsed in parallel wherever they were read.

Each context-dependent parser has two steps.  ``*_context`` returns the
per-file arrays a parser looks things up in (headers, run starts); these
are projected as columns first, so they are computed once per file.
``*_items`` then builds the file's result array from those columns and is
only ever evaluated inside the generator that explodes it, where it reads
the context arrays as plain attributes.  Several parsers can share one
scan this way, as :func:`tally.operators.summaries.log_measurements` does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.lines import NUMBER, body_lines, capture, capture_number, file_stem, has_folder, numbered, parent_folder

# Line patterns of the benchmark tools (Java regular expressions).
THREADS_LINE = r"\ANumber of threads: ([0-9]+)\z"
PRIME_LINE = r"\AMaximum prime number checked in CPU test: ([0-9]+)\z"
TOTAL_TIME_LINE = rf"\A *total time: +({NUMBER})s\z"
MB_PER_S = rf"({NUMBER}) MB/s(?![A-Za-z])"
STRESS_PREFIX = "stress-ng: info:"
STRESSORS = ("brk", "bigheap", "stack")
DEVICE_LINE = r"\A(/dev/.*):\z"
READ_LINE = rf"\A *Timing (cached|buffered disk) reads:.*= *({NUMBER}) MB/sec\z"
SPEED_RUN_START = "Retrieving speedtest.net configuration..."
PING_LINE = rf"\AHosted by .*: ({NUMBER}) ms\z"
DOWNLOAD_LINE = rf"\ADownload: ({NUMBER}) Mbit/s\z"
UPLOAD_LINE = rf"\AUpload: ({NUMBER}) Mbit/s\z"
OLTP_TRANSACTIONS_LINE = rf"\A *transactions: +([0-9]+) +\(({NUMBER}) per sec\.\)\z"
OLTP_AVG_LINE = rf"\A *avg: +({NUMBER})ms\z"
OLTP_P95_LINE = rf"\A *approx\. +95 percentile: +({NUMBER})ms\z"
RTT_LINE = rf"\Artt min/avg/max/mdev = ({NUMBER})/({NUMBER})/({NUMBER})/({NUMBER}) ms\z"
DISK_CSV_FIELDS = 48
DISK_VERSION = r"\A[0-9]+\.[0-9]+\z"
# Throughput fields of a disk result row (1-based position, metric name).
DISK_RATE_FIELDS = ((8, "putc"), (10, "put_block"), (12, "rewrite"), (14, "getc"), (16, "get_block"), (18, "seeks"))
# Latency fields of a disk result row (1-based position, metric name).
DISK_LATENCY_FIELDS = (
    (37, "putc_latency"),
    (38, "put_block_latency"),
    (39, "rewrite_latency"),
    (40, "getc_latency"),
    (41, "get_block_latency"),
    (42, "seeks_latency"),
    (43, "seq_create_latency"),
    (44, "seq_stat_latency"),
    (45, "seq_del_latency"),
    (46, "ran_create_latency"),
    (47, "ran_stat_latency"),
    (48, "ran_del_latency"),
)
# File operation rates of a disk result row; the CPU share follows every rate.
DISK_FILE_FIELDS = (
    (25, "seq_create"),
    (27, "seq_stat"),
    (29, "seq_del"),
    (31, "ran_create"),
    (33, "ran_stat"),
    (35, "ran_del"),
)
# Further lines of a load-test report: column, label, form of what follows it, type, captured group.
_PER_SECOND = rf"([0-9]+) *\(({NUMBER}) per sec\.\)"
OLTP_REPORT_LINES = (
    ("read_queries", "read:", "([0-9]+)", "bigint", 1),
    ("write_queries", "write:", "([0-9]+)", "bigint", 1),
    ("other_queries", "other:", "([0-9]+)", "bigint", 1),
    ("total_queries", "total:", "([0-9]+)", "bigint", 1),
    ("deadlocks", "deadlocks:", _PER_SECOND, "bigint", 1),
    ("deadlocks_per_s", "deadlocks:", _PER_SECOND, "double", 2),
    ("requests", "read/write requests:", _PER_SECOND, "bigint", 1),
    ("requests_per_s", "read/write requests:", _PER_SECOND, "double", 2),
    ("total_seconds", "total time:", f"({NUMBER})s", "double", 1),
    ("min_ms", "min:", f"({NUMBER})ms", "double", 1),
    ("max_ms", "max:", f"({NUMBER})ms", "double", 1),
)

SECONDS = "decimal(12,4)"


# --- files and lines ---------------------------------------------------------


def with_lines(files: DataFrame) -> DataFrame:
    """``path``, ``host`` and ``lines``: the numbered lines of each file."""
    return files.select("path", "host", numbered(body_lines(F.col("body"))).alias("lines"))


def in_folder(files: DataFrame, *folders: str) -> DataFrame:
    """Files with one of the named tool folders in their path."""
    return files.where(has_folder(F.col("path"), *folders))


def log_scan(files: DataFrame) -> DataFrame:
    """One row per line: ``path, host, source, line_no, line``.

    ``source`` is the file name without its extension.  Lines are numbered
    from 1 per file, so files with the same name in different folders stay
    apart.
    """
    exploded = files.select(
        "path", "host", F.posexplode(body_lines(F.col("body"))).alias("pos", "line")
    )
    return exploded.select(
        "path",
        "host",
        file_stem(F.col("path")).alias("source"),
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def filter_lines(files: DataFrame, pattern: str) -> DataFrame:
    """Lines matching a regular expression anywhere: ``path, line_no, line``."""
    return log_scan(files).where(F.col("line").rlike(pattern)).select("path", "line_no", "line")


def extract_matches(files: DataFrame, pattern: str) -> DataFrame:
    """One row per non-overlapping match, left to right: ``path, line_no, match_no, match``."""
    lines = log_scan(files).where(F.col("line").rlike(pattern))
    return lines.select(
        "path", "line_no", F.posexplode(F.regexp_extract_all("line", F.lit(pattern), 0)).alias("pos", "match")
    ).select("path", "line_no", (F.col("pos") + 1).cast("int").alias("match_no"), "match")


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), 0)


def _carried(headers: Column, lines: Column) -> Column:
    """For every line, the value of the last header at or above it.

    Each header's value is repeated up to the next header, so the work grows with the
    number of lines, not with lines times headers.
    """

    def fill(found: Column) -> Column:
        until_next = F.zip_with(
            found,
            F.slice(found, 2, F.size(found)),
            lambda here, after: F.array_repeat(
                here["v"], (F.coalesce(after["line_no"], F.size(lines) + 1) - here["line_no"]).cast("int")
            ),
        )
        above_first = F.array_repeat(F.get(found, -1)["v"], (F.get(found, 0)["line_no"] - 1).cast("int"))
        return F.concat(above_first, F.flatten(until_next))

    return _bind(headers, fill)


def _upcoming(headers: Column) -> Column:
    """For every line up to the last header, the first header at or below it."""

    def fill(found: Column) -> Column:
        above = F.concat(F.array(F.lit(0).cast("int")), F.transform(found, lambda h: h["line_no"].cast("int")))
        return F.flatten(
            F.zip_with(
                found, F.slice(above, 1, F.size(found)), lambda h, last: F.array_repeat(h, h["line_no"].cast("int") - last)
            )
        )

    return _bind(headers, fill)


def _last_before(carried: Column, line_no: Column, inclusive: bool = False) -> Column:
    """Value of the last header at (or strictly) above ``line_no``; NULL if none."""
    return F.get(carried, (line_no - (1 if inclusive else 2)).cast("int"))


def _headers(lines: Column, pattern: str, kind: str, group: int = 1) -> Column:
    """``array<struct<line_no, v>>`` of the values captured by ``pattern``."""
    values = F.transform(
        lines,
        lambda x: F.struct(x["line_no"].alias("line_no"), capture_number(x["line"], pattern, group, kind).alias("v")),
    )
    return F.filter(values, lambda h: h["v"].isNotNull())


def with_context(files: DataFrame, context: dict[str, Column], *keep: str) -> DataFrame:
    """``keep`` columns, ``lines`` and one column per context array of each file."""
    parsed = with_lines(files)
    return parsed.select(*keep, "lines", *[c.alias(n) for n, c in context.items()])


def columns(context: dict[str, Column]) -> dict[str, Column]:
    """References to context arrays projected by :func:`with_context`."""
    return {name: F.col(name) for name in context}


# --- CPU logs ----------------------------------------------------------------


def prime_context(lines: Column) -> dict[str, Column]:
    return {"primes": _carried(_headers(lines, PRIME_LINE, "bigint"), lines)}


def carry_forward_items(lines: Column, ctx: dict[str, Column]) -> Column:
    """Every line with the maximum-prime setting of the last header at or above it."""
    return F.transform(
        lines,
        lambda x: F.struct(
            x["line_no"].alias("line_no"), _last_before(ctx["primes"], x["line_no"], inclusive=True).alias("max_prime")
        ),
    )


def carry_forward(files: DataFrame) -> DataFrame:
    """CPU log lines with their carried maximum-prime setting: ``path, line_no, max_prime``.

    Values never carry from one file to another; lines before the first
    header get NULL.
    """
    ctx = prime_context(F.col("lines"))
    cpu = with_context(in_folder(files, "cpu"), ctx, "path")
    return cpu.select("path", F.inline(carry_forward_items(F.col("lines"), columns(ctx))))


def cpu_context(lines: Column) -> dict[str, Column]:
    return {
        "threads": _carried(_headers(lines, THREADS_LINE, "int"), lines),
        "primes": _carried(_headers(lines, PRIME_LINE, "bigint"), lines),
        "times": _headers(lines, TOTAL_TIME_LINE, SECONDS),
    }


def cpu_items(ctx: dict[str, Column]) -> Column:
    """Each finished run: ``line_no, threads, max_prime, seconds``.

    A result is a ``total time:`` line; its settings come from the last
    ``Number of threads`` and ``Maximum prime`` lines above it.  A run cut
    off before its result gives nothing; two results under one header give
    two items.
    """
    return F.transform(
        ctx["times"],
        lambda r: F.struct(
            r["line_no"].alias("line_no"),
            _last_before(ctx["threads"], r["line_no"]).alias("threads"),
            _last_before(ctx["primes"], r["line_no"]).alias("max_prime"),
            r["v"].alias("seconds"),
        ),
    )


def _cpu_files(files: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    ctx = cpu_context(F.col("lines"))
    return with_context(in_folder(files, "cpu"), ctx, "path", "host"), columns(ctx)


def cpu_runs(files: DataFrame) -> DataFrame:
    """One row per finished CPU run: ``path, host, line_no, threads, max_prime, seconds``."""
    cpu, ctx = _cpu_files(files)
    return cpu.select("path", "host", F.inline(cpu_items(ctx)))


def cpu_pairs(runs: DataFrame) -> DataFrame:
    """``log`` (the source path) and ``value``: ``<max_prime>,<seconds>`` per run.

    NULL is written as empty text, so the two fields never shift.
    """
    pair = F.concat_ws(
        ",",
        F.coalesce(F.col("max_prime").cast("string"), F.lit("")),
        F.coalesce(F.col("seconds").cast("string"), F.lit("")),
    )
    return runs.select(F.col("path").alias("log"), pair.alias("value"))


def write_cpu_pairs(runs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the pairs as headerless text, one folder per source log.

    Each log's runs come from one input row, so every log folder is written
    by a single task without a shuffle.
    """
    cpu_pairs(runs).write.mode(mode).partitionBy("log").text(path)


def number_runs(files: DataFrame) -> DataFrame:
    """CPU results numbered 1..n per file in line order (the slowdown series)."""
    cpu, ctx = _cpu_files(files)
    return cpu.select("path", "host", F.posexplode(cpu_items(ctx)).alias("pos", "r")).select(
        "path",
        "host",
        (F.col("pos") + 1).cast("int").alias("run"),
        F.col("r.line_no").alias("line_no"),
        F.col("r.threads").alias("threads"),
        F.col("r.max_prime").alias("max_prime"),
        F.col("r.seconds").alias("seconds"),
    )


def first_per_setting(runs: DataFrame) -> DataFrame:
    """The first result of each maximum-prime setting in each file.

    One small aggregation over the results only (``min_by`` on line number);
    a NULL setting is a group of its own.
    """
    first = runs.groupBy("path", "max_prime").agg(
        F.min_by(F.struct("line_no", "threads", "seconds"), F.col("line_no")).alias("first")
    )
    return first.select(
        "path",
        "max_prime",
        F.col("first.line_no").alias("line_no"),
        F.col("first.threads").alias("threads"),
        F.col("first.seconds").alias("seconds"),
    )


# --- run times and rates -----------------------------------------------------


def elapsed_times(files: DataFrame) -> DataFrame:
    """Every ``total time:`` value of every log: ``path, host, line_no, seconds``."""
    lines = log_scan(files).where(F.col("line").rlike(TOTAL_TIME_LINE))
    return lines.select(
        "path", "host", "line_no", capture_number(F.col("line"), TOTAL_TIME_LINE, 1, SECONDS).alias("seconds")
    )


def sort_measurements(files: DataFrame, lexical: bool = False) -> DataFrame:
    """Each file's run times in numeric order with their position.

    The sort happens inside each file's row (``sort_array`` of
    ``(seconds, line_no)``), so nothing is shuffled.  ``lexical=True`` sorts
    by the time as written instead (``114.9589`` before ``28.7925``), as a
    plain text sort does.
    """

    def keyed(x: Column) -> Column:
        text = capture(x["line"], TOTAL_TIME_LINE)
        return F.struct(
            (text if lexical else text.try_cast(SECONDS)).alias("key"),
            x["line_no"].alias("line_no"),
            text.try_cast(SECONDS).alias("seconds"),
        )

    with_times = with_lines(files).select(
        "path",
        F.sort_array(F.transform(F.filter(F.col("lines"), lambda x: x["line"].rlike(TOTAL_TIME_LINE)), keyed)).alias(
            "times"
        ),
    )
    return with_times.select("path", F.posexplode("times").alias("pos", "t")).select(
        "path",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("t.line_no").alias("line_no"),
        F.col("t.seconds").alias("seconds"),
    )


def write_items(lines: Column) -> Column:
    """Every ``<number> MB/s`` figure: ``line_no, occurrence, mb_per_s``."""
    matched = F.filter(lines, lambda x: x["line"].rlike(MB_PER_S))
    per_line = F.transform(
        matched,
        lambda x: F.transform(
            F.regexp_extract_all(x["line"], F.lit(MB_PER_S), 1),
            lambda m, i: F.struct(
                x["line_no"].alias("line_no"), (i + 1).alias("occurrence"), m.try_cast("double").alias("mb_per_s")
            ),
        ),
    )
    return F.flatten(per_line)


def write_throughput(files: DataFrame) -> DataFrame:
    """Write rates in MB/s from ``dd`` logs: ``path, host, line_no, occurrence, mb_per_s``.

    ``occurrence`` numbers the rates of a line from the left, starting with 1.  Figures in kB/s or GB/s are skipped, not converted.
    """
    dd = with_lines(in_folder(files, "dd"))
    return dd.select("path", "host", F.inline(write_items(F.col("lines"))))


def stress_items(lines: Column) -> Column:
    """Real-time operation rates: ``line_no, stressor, ops_per_s``."""
    info = F.filter(lines, lambda x: x["line"].startswith(STRESS_PREFIX))
    fields = F.transform(
        info,
        lambda x: F.struct(
            x["line_no"].alias("line_no"),
            F.split(F.regexp_replace(x["line"], r"\A\s+|\s+\z", ""), r"\s+").alias("f"),
        ),
    )
    rows = F.transform(
        fields,
        lambda x: F.struct(
            x["line_no"].alias("line_no"),
            F.get(x["f"], 3).alias("stressor"),
            capture_number(F.get(x["f"], 8), rf"\A({NUMBER})\z").alias("ops_per_s"),
        ),
    )
    return F.filter(rows, lambda r: r["stressor"].isin(*STRESSORS) & r["ops_per_s"].isNotNull())


def stress_metrics(files: DataFrame) -> DataFrame:
    """Stressor rates from memory stress logs: ``path, host, line_no, stressor, ops_per_s``.

    Error and header lines give nothing; a stressor without a result line
    gives no row rather than zero.
    """
    stress = with_lines(in_folder(files, "stress"))
    return stress.select("path", "host", F.inline(stress_items(F.col("lines"))))


def _latency_us(text: Column) -> Column:
    pattern = rf"\A({NUMBER})(us|ms)\z"
    value = capture_number(text, pattern)
    return F.when(F.regexp_extract(text, pattern, 2) == "ms", value * 1000).otherwise(value)


def _disk_results(lines: Column) -> Column:
    """The CSV result rows among ``lines``: ``line_no`` and the fields ``f``."""
    split = F.transform(lines, lambda x: F.struct(x["line_no"].alias("line_no"), F.split(x["line"], ",", -1).alias("f")))
    return F.filter(split, lambda x: (F.size(x["f"]) == DISK_CSV_FIELDS) & F.get(x["f"], 0).rlike(DISK_VERSION))


def _disk_number(fields: Column, position: int) -> Column:
    return capture_number(F.get(fields, position - 1), rf"\A({NUMBER})\z")


def disk_items(lines: Column) -> Column:
    """Disk benchmark CSV result rows in long form: ``line_no, metric, value``.

    Latencies are converted to microseconds; ``+++++`` and other
    non-numbers give a NULL value.
    """

    def metrics(x: Column) -> Column:
        rates = [
            F.struct(F.lit(name).alias("metric"), _disk_number(x["f"], pos).alias("value"))
            for pos, name in DISK_RATE_FIELDS
        ]
        latencies = [
            F.struct(F.lit(name).alias("metric"), _latency_us(F.get(x["f"], pos - 1)).alias("value"))
            for pos, name in DISK_LATENCY_FIELDS
        ]
        return F.transform(
            F.array(*rates, *latencies),
            lambda m: F.struct(x["line_no"].alias("line_no"), m["metric"].alias("metric"), m["value"].alias("value")),
        )

    return F.flatten(F.transform(_disk_results(lines), metrics))


def disk_metrics(files: DataFrame) -> DataFrame:
    """Disk benchmark result rows as ``path, host, line_no, metric, value``."""
    bonnie = with_lines(in_folder(files, "bonnie"))
    return bonnie.select("path", "host", F.inline(disk_items(F.col("lines"))))


def disk_operation_items(lines: Column) -> Column:
    """Every operation of disk result rows: ``line_no, operation, rate, cpu_percent``."""

    def operations(x: Column) -> Column:
        return F.array(
            *[
                F.struct(
                    x["line_no"].alias("line_no"),
                    F.lit(name).alias("operation"),
                    _disk_number(x["f"], pos).alias("rate"),
                    _disk_number(x["f"], pos + 1).alias("cpu_percent"),
                )
                for pos, name in (*DISK_RATE_FIELDS, *DISK_FILE_FIELDS)
            ]
        )

    return F.flatten(F.transform(_disk_results(lines), operations))


def disk_operation_load(files: DataFrame) -> DataFrame:
    """Disk operations as ``path, host, line_no, operation, rate, cpu_percent``.

    A figure that the tool could not measure (``+++++``) is NULL.
    """
    bonnie = with_lines(in_folder(files, "bonnie"))
    return bonnie.select("path", "host", F.inline(disk_operation_items(F.col("lines"))))


def disk_benchmark_values(files: DataFrame) -> DataFrame:
    """``host, metric, value`` of every measure of the disk benchmark, file operations included."""
    names = [name for _, name in DISK_FILE_FIELDS]
    file_rates = F.filter(disk_operation_items(F.col("lines")), lambda x: x["operation"].isin(names))
    values = F.concat(
        F.transform(disk_items(F.col("lines")), lambda x: F.struct(x["metric"].alias("metric"), x["value"].alias("value"))),
        F.transform(file_rates, lambda x: F.struct(x["operation"].alias("metric"), x["rate"].alias("value"))),
    )
    return with_lines(in_folder(files, "bonnie")).select("host", F.inline(values)).where(F.col("value").isNotNull())


def read_context(lines: Column) -> dict[str, Column]:
    return {
        "devices": _carried(
            F.filter(
                F.transform(
                    lines, lambda x: F.struct(x["line_no"].alias("line_no"), capture(x["line"], DEVICE_LINE).alias("v"))
                ),
                lambda h: h["v"].isNotNull(),
            ),
            lines,
        ),
        "reads": F.filter(lines, lambda x: x["line"].rlike(READ_LINE)),
    }


def read_items(ctx: dict[str, Column]) -> Column:
    """Cached and buffered read rates: ``line_no, device, kind, mb_per_s``."""
    return F.transform(
        ctx["reads"],
        lambda r: F.struct(
            r["line_no"].alias("line_no"),
            _last_before(ctx["devices"], r["line_no"]).alias("device"),
            F.when(F.regexp_extract(r["line"], READ_LINE, 1) == "cached", F.lit("cached"))
            .otherwise(F.lit("buffered"))
            .alias("kind"),
            capture_number(r["line"], READ_LINE, 2).alias("mb_per_s"),
        ),
    )


def read_throughput(files: DataFrame) -> DataFrame:
    """Disk read rates: ``path, host, line_no, device, kind, mb_per_s``."""
    ctx = read_context(F.col("lines"))
    disk = with_context(in_folder(files, "disk"), ctx, "path", "host")
    return disk.select("path", "host", F.inline(read_items(columns(ctx))))


# --- runs: speed tests and database load tests --------------------------------


def _first_in_run(values: Column, run: Column) -> Column:
    """First of the upcoming ``values`` whose line lies inside ``run``."""
    first = F.get(values, run["start"].cast("int"))
    return F.when(first["line_no"] < run["next"], first["v"])


def run_bounds(starts: Column) -> Column:
    """``array<struct<run, start, next, v>>``: each run's first line, the next
    run's first line (or a far bound) and the start header's value."""
    following = F.slice(starts, 2, F.size(starts))
    spans = F.zip_with(
        starts,
        following,
        lambda s, n: F.struct(
            s["line_no"].alias("start"),
            F.coalesce(n["line_no"], F.lit(2**62).cast("bigint")).alias("next"),
            s["v"].alias("v"),
        ),
    )
    return F.transform(
        spans,
        lambda p, i: F.struct((i + 1).cast("int").alias("run"), p["start"].alias("start"), p["next"].alias("next"), p["v"].alias("v")),
    )


def speed_context(lines: Column) -> dict[str, Column]:
    starts = F.transform(
        F.filter(lines, lambda x: x["line"] == SPEED_RUN_START),
        lambda x: F.struct(x["line_no"].alias("line_no"), F.lit(None).cast("int").alias("v")),
    )
    return {
        "runs": run_bounds(starts),
        "pings": _upcoming(_headers(lines, PING_LINE, "double")),
        "downloads": _upcoming(_headers(lines, DOWNLOAD_LINE, "double")),
        "uploads": _upcoming(_headers(lines, UPLOAD_LINE, "double")),
    }


def speed_items(ctx: dict[str, Column]) -> Column:
    """Speed-test runs: ``run, ping_ms, download_mbit, upload_mbit``.

    A ``Retrieving speedtest.net configuration...`` line starts a run; a
    run without download or upload figure gives no item but keeps its
    number.  Lines before the first run belong to none.
    """
    runs = F.transform(
        ctx["runs"],
        lambda r: F.struct(
            r["run"].alias("run"),
            _first_in_run(ctx["pings"], r).alias("ping_ms"),
            _first_in_run(ctx["downloads"], r).alias("download_mbit"),
            _first_in_run(ctx["uploads"], r).alias("upload_mbit"),
        ),
    )
    return F.filter(runs, lambda r: r["download_mbit"].isNotNull() | r["upload_mbit"].isNotNull())


def speed_test_failures(files: DataFrame) -> DataFrame:
    """Per host: speed-test runs started, runs without any result, and their share.

    Each file's runs are counted inside its row; the per-file counts are
    then summed per host with a partial aggregation.
    """
    ctx = speed_context(F.col("lines"))
    speed = with_context(in_folder(files, "speed", "speed2"), ctx, "path", "host")
    per_file = speed.select(
        "host",
        F.size("runs").cast("bigint").alias("started"),
        F.size(speed_items(columns(ctx))).cast("bigint").alias("finished"),
    )
    per_host = per_file.groupBy("host").agg(
        F.sum("started").alias("runs"), F.sum(F.col("started") - F.col("finished")).alias("failed_runs")
    )
    return per_host.withColumn(
        "failure_share", F.when(F.col("runs") > 0, F.col("failed_runs") / F.col("runs"))
    )


def network_speeds(files: DataFrame) -> DataFrame:
    """Speed-test runs: ``path, host, run, ping_ms, download_mbit, upload_mbit``."""
    ctx = speed_context(F.col("lines"))
    speed = with_context(in_folder(files, "speed", "speed2"), ctx, "path", "host")
    return speed.select("path", "host", F.inline(speed_items(columns(ctx))))


def oltp_context(lines: Column) -> dict[str, Column]:
    return {
        "runs": run_bounds(_headers(lines, THREADS_LINE, "int")),
        "transactions": _upcoming(_headers(lines, OLTP_TRANSACTIONS_LINE, "bigint")),
        "tps": _upcoming(_headers(lines, OLTP_TRANSACTIONS_LINE, "double", group=2)),
        "avg": _upcoming(_headers(lines, OLTP_AVG_LINE, "double")),
        "p95": _upcoming(_headers(lines, OLTP_P95_LINE, "double")),
    }


def oltp_items(ctx: dict[str, Column]) -> Column:
    """Database load-test runs: ``run, threads, transactions, tps, avg_ms, p95_ms``.

    A ``Number of threads`` line starts a run; runs without a
    ``transactions`` line give nothing.
    """
    runs = F.transform(
        ctx["runs"],
        lambda r: F.struct(
            r["run"].alias("run"),
            r["v"].alias("threads"),
            _first_in_run(ctx["transactions"], r).alias("transactions"),
            _first_in_run(ctx["tps"], r).alias("tps"),
            _first_in_run(ctx["avg"], r).alias("avg_ms"),
            _first_in_run(ctx["p95"], r).alias("p95_ms"),
        ),
    )
    return F.filter(runs, lambda r: r["transactions"].isNotNull())


def oltp_runs(files: DataFrame) -> DataFrame:
    """Load-test runs: ``path, host, run, threads, transactions, tps, avg_ms, p95_ms``."""
    ctx = oltp_context(F.col("lines"))
    oltp = with_context(in_folder(files, "oltp"), ctx, "path", "host")
    return oltp.select("path", "host", F.inline(oltp_items(columns(ctx))))


def _labelled(lines: Column, label: str, form: str, kind: str, group: int) -> Column:
    """Lines with a label, and their value; NULL where something else follows the label."""
    return F.transform(
        F.filter(lines, lambda x: F.ltrim(x["line"]).startswith(label)),
        lambda x: F.struct(
            x["line_no"].alias("line_no"), capture_number(x["line"], rf"\A *{label} *{form} *\z", group, kind).alias("v")
        ),
    )


def oltp_full_report(files: DataFrame) -> DataFrame:
    """The runs of :func:`oltp_runs` with queries, deadlocks, request rates and all latencies.

    The first line with a label counts; its value is NULL if it has another form.
    """
    lines = F.col("lines")
    further = {name: _upcoming(_labelled(lines, *line)) for name, *line in OLTP_REPORT_LINES}
    ctx = oltp_context(lines) | further
    oltp = with_context(in_folder(files, "oltp"), ctx, "path", "host")
    bounds = F.transform(
        F.col("runs"),
        lambda r: F.struct(
            r["run"].alias("run"), *[_first_in_run(F.col(name), r).alias(name) for name in further]
        ),
    )
    both = F.transform(
        oltp_items(columns(ctx)), lambda run: F.struct(run.alias("main"), F.get(F.col("reports"), run["run"] - 1).alias("more"))
    )
    reports = oltp.withColumn("reports", bounds).select("path", "host", F.explode(both).alias("r"))
    return reports.select("path", "host", "r.main.*", *[F.col(f"r.more.{name}") for name in further]).select(
        *["path", "host", "run", "threads", "transactions", "tps"],
        *[name for name in further if name != "max_ms"],
        *["avg_ms", "max_ms", "p95_ms"],
    )


# --- probes ------------------------------------------------------------------


def ping_rtts(files: DataFrame) -> DataFrame:
    """Average round-trip time per probe file: ``path, round, node, avg_ms``.

    The last ``rtt min/avg/max/mdev`` summary of a file counts; files
    without one (all packets lost) give no row.
    """
    probes = with_lines(files.where(F.col("path").startswith("/data/probe/")))
    averages = _headers(F.col("lines"), RTT_LINE, "double", group=2)
    last = F.try_element_at(averages, F.lit(-1))["v"]
    with_last = probes.select("path", last.alias("avg_ms")).where(F.col("avg_ms").isNotNull())
    return with_last.select(
        "path",
        parent_folder(F.col("path")).alias("round"),
        F.regexp_replace(F.regexp_extract(F.col("path"), r"([^/]*)\z", 1), r"\.txt\z", "").alias("node"),
        "avg_ms",
    )


def ping_loss_by_node(files: DataFrame) -> DataFrame:
    """Per database node: probe files, files without a round-trip summary
    (every ping lost) and their share."""
    probes = with_lines(files.where(F.col("path").startswith("/data/probe/")))
    node = F.regexp_replace(F.regexp_extract(F.col("path"), r"([^/]*)\z", 1), r"\.txt\z", "")
    lost = F.size(_headers(F.col("lines"), RTT_LINE, "double", group=2)) == 0
    per_file = probes.select(node.alias("node"), lost.alias("lost"))
    per_node = per_file.groupBy("node").agg(
        F.count(F.lit(1)).alias("probes"), F.count_if("lost").cast("bigint").alias("lost_probes")
    )
    return per_node.withColumn("loss_share", F.col("lost_probes") / F.col("probes"))


def fastest_node(rtts: DataFrame) -> DataFrame:
    """The node with the lowest average round-trip time per probe round.

    Ties go to the node name first in binary order; the order in which
    nodes were probed plays no part.
    """
    best = rtts.groupBy("round").agg(
        F.min_by(F.struct("node", "avg_ms"), F.struct("avg_ms", "node")).alias("best")
    )
    return best.select("round", F.col("best.node").alias("node"), F.col("best.avg_ms").alias("avg_ms"))
