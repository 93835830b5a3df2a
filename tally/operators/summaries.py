"""Summaries of repeated benchmark runs: medians, envelopes, rankings, merges.

Groups are small compared with their input (one per host, metric and
setting), and every aggregation here has a map-side partial step: counts,
sums, extremes and ``percentile_approx`` sketches merge across partitions.
Exact medians come from :mod:`tally.operators.quantiles`, which never
gathers a wide group in one task.  Rankings run over the aggregated rows,
partitioned by metric and setting, so a window holds one row per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.lines import has_folder, plain_number
from tally.operators import logs
from tally.operators.ordering import number_rows
from tally.operators.quantiles import aggregate_with_medians, group_medians

LOWER_IS_BETTER = ("cpu_seconds",)
"""Metrics where a smaller value is better; higher is better for all others."""


def distinct_results(measurements: DataFrame) -> DataFrame:
    """Measurements with files merged twice counted once.

    Rows sharing ``results_file`` and ``line_no`` are exact copies, so a
    plain ``distinct`` keeps one of each; it is a hash aggregation that
    de-duplicates on every executor before it shuffles.
    """
    return measurements.distinct()


def median_by_group(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """``keys``, ``runs`` (non-NULL values) and their exact ``median_value``."""
    return group_medians(df, keys, {"median_value": F.col(value)}, runs="runs")


def run_envelope(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Minimum, maximum, mean and midrange of the non-NULL values per group."""
    v = F.col(value).cast("double")
    return (
        df.groupBy(*keys)
        .agg(F.count(value).alias("runs"), F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("mean_value"))
        .withColumn("midrange", (F.col("min_value") + F.col("max_value")) / 2)
    )


def approx_medians(df: DataFrame, keys: list[str], value: str = "value", accuracy: int = 10000) -> DataFrame:
    """Approximate medians for groups too large to hold in memory.

    ``percentile_approx`` keeps a mergeable quantile sketch of bounded size
    per group (rank error about ``runs / accuracy``); ``runs`` stays exact.
    Groups without a non-NULL value are left out.
    """
    v = F.col(value).cast("double")
    return (
        df.where(v.isNotNull())
        .groupBy(*keys)
        .agg(F.count(v).alias("runs"), F.percentile_approx(v, 0.5, accuracy).alias("median_estimate"))
    )


def compare_series(df: DataFrame, index: list[str], series: str, names: list[str], value: str = "value") -> DataFrame:
    """One row per ``index`` value, one median column per chosen series.

    Columns are named after the series with non-alphanumerics replaced by
    ``_``.  Series not chosen only make their index rows appear.
    """
    medians = {_column_name(name): F.when(F.col(series) == name, F.col(value)) for name in names}
    return group_medians(df, index, medians)


def _column_name(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name)


def union_tagged(frames: dict[str, DataFrame], column: str = "source") -> DataFrame:
    """Concatenate tables with the same columns, each tagged with its name in front.

    Duplicates are kept.  Columns are matched by name.
    """
    tagged = [df.select(F.lit(name).alias(column), *df.columns) for name, df in frames.items()]
    result = tagged[0]
    for df in tagged[1:]:
        result = result.unionByName(df)
    return result


def better_first(metric: Column, value: Column) -> Column:
    """Sort key putting the better value first for the given metric."""
    return F.when(metric.isin(*LOWER_IS_BETTER), value).otherwise(-value)


def rank_within(df: DataFrame, partition: list[str], key: Column, name: str = "rank") -> DataFrame:
    """Adds ``name``: 1 plus the rows of the same partition with a strictly smaller key.

    Used on aggregated rows (one per host and group), so a window partition
    holds at most one row per host.
    """
    return df.withColumn(name, F.rank().over(Window.partitionBy(*partition).orderBy(key)).cast("int"))


def rank_hosts(df: DataFrame, value: str = "value", source: str = "source") -> DataFrame:
    """Median per metric, setting and source, ranked within metric and setting."""
    medians = median_by_group(df.where(F.col(value).isNotNull()), ["metric", "setting", source], value)
    return rank_within(medians, ["metric", "setting"], better_first(F.col("metric"), F.col("median_value")))


def cpu_host_ranking(runs: DataFrame) -> DataFrame:
    """Hosts ranked by median CPU time per thread count and prime setting."""
    medians = aggregate_with_medians(
        runs.where(F.col("threads").isNotNull() & F.col("max_prime").isNotNull()),
        ["threads", "max_prime", "host"],
        [F.count(F.lit(1)).alias("runs")],
        {"median_seconds": F.col("seconds")},
        materialize=True,
    )
    return rank_within(medians, ["threads", "max_prime"], F.col("median_seconds"))


def disk_read_ranking(reads: DataFrame) -> DataFrame:
    """Hosts ranked by median read rate (higher is better) per kind."""
    medians = aggregate_with_medians(
        reads, ["kind", "host"], [F.count(F.lit(1)).alias("runs")], {"median_mb_per_s": F.col("mb_per_s")},
        materialize=True,
    )
    return rank_within(medians, ["kind"], -F.col("median_mb_per_s"))


def network_speed_medians(speeds: DataFrame) -> DataFrame:
    """Median download, upload and ping per host over all runs."""
    medians = {
        "median_download_mbit": F.col("download_mbit"),
        "median_upload_mbit": F.col("upload_mbit"),
        "median_ping_ms": F.col("ping_ms"),
    }
    return aggregate_with_medians(speeds, ["host"], [F.count(F.lit(1)).alias("runs")], medians, materialize=True)


def oltp_summary_by_threads(runs: DataFrame) -> DataFrame:
    """Throughput envelope and median per host and thread count."""
    aggregates = [
        F.count(F.lit(1)).alias("runs"),
        F.min("tps").alias("min_tps"),
        F.max("tps").alias("max_tps"),
        F.avg("tps").alias("mean_tps"),
        F.avg("p95_ms").alias("mean_p95_ms"),
    ]
    summary = aggregate_with_medians(runs, ["host", "threads"], aggregates, {"median_tps": F.col("tps")}, materialize=True)
    return summary.select("host", "threads", "runs", "min_tps", "max_tps", "mean_tps", "median_tps", "mean_p95_ms")


def stress_results_merged(stress: DataFrame) -> DataFrame:
    """Stress results of all hosts in one list, numbered by host, file and line.

    The numbering is a global order computed with range partitioning (see
    :func:`tally.operators.ordering.number_rows`), never in one task.
    """
    numbered_rows = number_rows(
        stress.select("host", "path", "line_no", "stressor", "ops_per_s"),
        [F.col("host"), F.col("path"), F.col("line_no")],
        "merged_line",
    )
    return numbered_rows.select("merged_line", "host", "stressor", "ops_per_s", "path", "line_no")


def write_stress_results(merged: DataFrame, per_host_path: str, merged_path: str, mode: str = "errorifexists") -> None:
    """Write ``<stressor> <ops_per_s>`` text per host and one ``<host> <stressor>
    <ops_per_s>`` list in ``merged_line`` order.

    Both writes keep the global order: rows are range-partitioned on
    ``merged_line`` and written in order, so part files read in name order
    give the list in order.  The per-host text goes to one folder per host.
    """
    # merged_line orders by host first, so (host, merged_line) is the same
    # order and already satisfies the writer's grouping by host.
    ordered = merged.repartitionByRange("merged_line").sortWithinPartitions("host", "merged_line")
    ops = plain_number(F.col("ops_per_s"))
    ordered.select("host", F.concat_ws(" ", "stressor", ops).alias("value")).write.mode(mode).partitionBy(
        "host"
    ).text(per_host_path)
    ordered.select(F.concat_ws(" ", "host", "stressor", ops).alias("value")).write.mode(mode).text(merged_path)


MEASUREMENT_ROWS = "array<struct<item:bigint,occurrence:int,metric:string,setting:string,value:double>>"


def _measurement(item: Column, metric: Column, setting: Column, value: Column, occurrence: Column | None = None) -> Column:
    return F.struct(
        item.cast("bigint").alias("item"),
        (F.lit(1) if occurrence is None else occurrence).alias("occurrence"),
        metric.alias("metric"),
        setting.cast("string").alias("setting"),
        value.cast("double").alias("value"),
    )


def log_measurements(files: DataFrame) -> DataFrame:
    """All parsed logs as one long-form table: ``source, path, item, occurrence, metric, setting, value``.

    One scan of the log table feeds every parser: each file gets the
    context arrays of its tool's parser only, and the per-file results of
    all parsers are combined inside one generator.  ``item`` is the line
    number for line-based parsers and the run number for run-based ones;
    ``occurrence`` tells write rates of one line apart and is 1 elsewhere.
    Disk CSV rows are not included.
    """
    lines = F.col("lines")
    path = F.col("path")
    none = F.lit(None).cast("string")
    tools = {
        "cpu": (("cpu",), logs.cpu_context(lines)),
        "read": (("disk",), logs.read_context(lines)),
        "speed": (("speed", "speed2"), logs.speed_context(lines)),
        "oltp": (("oltp",), logs.oltp_context(lines)),
    }
    context = {
        f"{tool}_{name}": F.when(has_folder(path, *folders), column)
        for tool, (folders, ctx) in tools.items()
        for name, column in ctx.items()
    }
    parsed = logs.with_context(files, context, "host", "path")

    def ctx(tool: str) -> dict[str, Column]:
        return {name: F.col(f"{tool}_{name}") for name in tools[tool][1]}

    def per_tool(folders: tuple[str, ...], items: Column, rows) -> Column:
        """The measurement rows of files in ``folders``; empty for other files."""
        made = F.flatten(F.transform(items, rows))
        return F.when(has_folder(path, *folders), made).otherwise(F.array().cast(MEASUREMENT_ROWS))

    def cpu_setting(r: Column) -> Column:
        return F.when(
            r["threads"].isNotNull() & r["max_prime"].isNotNull(),
            F.concat(F.lit("threads="), r["threads"].cast("string"), F.lit(",max_prime="), r["max_prime"].cast("string")),
        )

    def speed_rows(r: Column) -> Column:
        rows = F.array(
            _measurement(r["run"], F.lit("download_mbit"), none, r["download_mbit"]),
            _measurement(r["run"], F.lit("upload_mbit"), none, r["upload_mbit"]),
        )
        return F.filter(rows, lambda m: m["value"].isNotNull())

    parts = [
        per_tool(("cpu",), logs.cpu_items(ctx("cpu")),
                 lambda r: F.array(_measurement(r["line_no"], F.lit("cpu_seconds"), cpu_setting(r), r["seconds"]))),
        per_tool(("stress",), logs.stress_items(lines),
                 lambda r: F.array(_measurement(r["line_no"], r["stressor"], none, r["ops_per_s"]))),
        per_tool(("disk",), logs.read_items(ctx("read")),
                 lambda r: F.array(_measurement(
                     r["line_no"], F.concat(F.lit("read_"), r["kind"], F.lit("_mb_s")), r["device"], r["mb_per_s"]))),
        per_tool(("dd",), logs.write_items(lines),
                 lambda r: F.array(_measurement(r["line_no"], F.lit("write_mb_s"), none, r["mb_per_s"], r["occurrence"]))),
        per_tool(("speed", "speed2"), logs.speed_items(ctx("speed")), speed_rows),
        per_tool(("oltp",), logs.oltp_items(ctx("oltp")),
                 lambda r: F.array(_measurement(
                     r["run"], F.lit("oltp_tps"), F.concat(F.lit("threads="), r["threads"].cast("string")), r["tps"]))),
    ]
    return parsed.select(F.col("host").alias("source"), "path", F.inline(F.concat(*parts)))


def write_rate_ranking(writes: DataFrame) -> DataFrame:
    """Hosts ranked by median dd write rate (higher is better)."""
    medians = aggregate_with_medians(
        writes, ["host"], [F.count(F.lit(1)).alias("runs")], {"median_mb_per_s": F.col("mb_per_s")}, materialize=True
    )
    return rank_within(medians, [], -F.col("median_mb_per_s"))


def stress_rate_envelope(stress: DataFrame) -> DataFrame:
    """Per host and stressor: runs and the minimum, maximum and median rate."""
    aggregates = [
        F.count(F.lit(1)).alias("runs"),
        F.min("ops_per_s").alias("min_ops_per_s"),
        F.max("ops_per_s").alias("max_ops_per_s"),
    ]
    envelope = aggregate_with_medians(
        stress, ["host", "stressor"], aggregates, {"median_ops_per_s": F.col("ops_per_s")}, materialize=True
    )
    return envelope.select("host", "stressor", "runs", "min_ops_per_s", "max_ops_per_s", "median_ops_per_s")


def cpu_slowdown(runs: DataFrame) -> DataFrame:
    """CPU results with their place in their series and their time relative to its first.

    A series is one file's results with the same settings, so a window holds no more than
    the results of one log.
    """
    series = Window.partitionBy("path", "threads", "max_prime").orderBy("line_no")
    seconds = F.col("seconds").cast("double")
    first = F.first(seconds).over(series)
    return runs.select(
        "*",
        F.row_number().over(series).alias("run"),
        F.when(first != 0, seconds / first).alias("slowdown"),
    )


def level_breaks(runs: DataFrame) -> DataFrame:
    """The run at which each CPU series changes level, with the mean time before and after.

    A series is one file's results with the same settings.  It is cut where the squared
    distances of all times from the mean of their part add up to the least, at the earliest
    such run.  That is where ``(n * before - k * total)^2 / (k * (n - k))`` is greatest for
    the sum ``before`` of the first ``k`` of ``n`` times.  Times are whole numbers of 0.1
    milliseconds here; the quotient is split into a whole part and a remainder, fine enough
    to tell any two cuts apart in series of up to 60,000 runs.
    """
    keys = ["path", "host", "threads", "max_prime"]
    series = Window.partitionBy(*keys)
    so_far = series.orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = runs.select(
        *keys,
        F.count(F.lit(1)).over(series).alias("runs"),
        F.row_number().over(series.orderBy("line_no")).alias("k"),
        F.sum((F.col("seconds") * 10000).cast("bigint")).over(so_far).alias("before"),
        F.sum((F.col("seconds") * 10000).cast("bigint")).over(series).alias("total"),
    ).where("k < runs")
    parts = F.col("k") * (F.col("runs") - F.col("k"))
    square = F.expr("cast(runs * before - k * total as decimal(19,0)) * cast(runs * before - k * total as decimal(19,0))")
    gain = sums.withColumn("parts", parts.cast("decimal(10,0)")).withColumn("square", square)
    rest = F.col("square") % F.col("parts")
    best = F.struct(
        ((F.col("square") - rest) / F.col("parts")).alias("whole"),
        (rest * F.lit(10**18).cast("decimal(19,0)") / F.col("parts")).cast("decimal(38,0)").alias("remainder"),
        (-F.col("k")).alias("earliest"),
        "before",
        "total",
    )
    cut = gain.groupBy(*keys, "runs").agg(F.max(best).alias("cut")).withColumn("k", -F.col("cut.earliest"))
    return cut.select(
        *keys,
        "runs",
        (F.col("k") + 1).alias("break_run"),
        (F.col("cut.before") / F.col("k") / 10000).alias("mean_before"),
        ((F.col("cut.total") - F.col("cut.before")) / (F.col("runs") - F.col("k")) / 10000).alias("mean_after"),
    )


def cpu_thread_scaling(runs: DataFrame) -> DataFrame:
    """Median CPU time per host, prime setting and thread count, and the gain over one thread."""
    medians = aggregate_with_medians(
        runs.where(F.col("threads").isNotNull() & F.col("max_prime").isNotNull()),
        ["host", "max_prime", "threads"],
        [F.count(F.lit(1)).alias("runs")],
        {"median_seconds": F.col("seconds")},
        materialize=True,
    )
    median = F.col("median_seconds")
    single = F.max(F.when(F.col("threads") == 1, median)).over(Window.partitionBy("host", "max_prime"))
    return medians.withColumn("speedup", F.when(median != 0, single / median))


def disk_benchmark_ranking(values: DataFrame) -> DataFrame:
    """Hosts ranked by median per disk measure; latencies are better when lower."""
    medians = aggregate_with_medians(
        values, ["metric", "host"], [F.count(F.lit(1)).alias("runs")], {"median_value": F.col("value")}, materialize=True
    )
    median = F.col("median_value")
    return rank_within(medians, ["metric"], F.when(F.col("metric").endswith("_latency"), median).otherwise(-median))


#: Columns of the host scorecard: the metric of the merged log table behind each, and its setting if one is chosen.
SCORECARD = {
    "cpu_seconds": ("cpu_seconds", "threads=8,max_prime=100000"),
    "brk_ops": ("brk", None),
    "bigheap_ops": ("bigheap", None),
    "stack_ops": ("stack", None),
    "write_mb_s": ("write_mb_s", None),
    "read_mb_s": ("read_buffered_mb_s", None),
    "put_block": ("put_block", None),
    "get_block": ("get_block", None),
    "seeks": ("seeks", None),
    "download_mbit": ("download_mbit", None),
    "upload_mbit": ("upload_mbit", None),
}


def host_scorecard(files: DataFrame) -> DataFrame:
    """One row per host with its median in every benchmark; NULL where it has no result."""
    merged = log_measurements(files).select(F.col("source").alias("host"), "metric", "setting", "value")
    disk = logs.disk_benchmark_values(files).select("host", "metric", F.lit(None).cast("string").alias("setting"), "value")
    measure = F.coalesce(
        *[
            F.when((F.col("metric") == metric) & (F.lit(setting is None) | (F.col("setting") == setting)), name)
            for name, (metric, setting) in SCORECARD.items()
        ]
    )
    results = merged.union(disk).select("host", measure.alias("measure"), "value").where(F.col("measure").isNotNull())
    hosts = files.select("host", F.lit(None).cast("string"), F.lit(None).cast("double")).distinct()
    medians = aggregate_with_medians(
        results.union(hosts), ["host", "measure"], [], {"median": F.col("value")}, materialize=True
    )
    return medians.groupBy("host").agg(
        *[F.max(F.when(F.col("measure") == name, F.col("median"))).alias(name) for name in SCORECARD]
    )
