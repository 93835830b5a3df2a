"""Medians, envelopes, rankings and tagged unions on small hand-built tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.operators import summaries


def measurements(spark, rows):
    return spark.createDataFrame(
        rows, "source string, results_file string, line_no bigint, metric string, setting string, value double"
    )


ROWS = [
    # cpu_seconds: lower is better; h1 and h2 tie
    ("h1", "f1", 1, "cpu_seconds", "threads=8", 10.0),
    ("h1", "f1", 2, "cpu_seconds", "threads=8", 30.0),
    ("h2", "f2", 1, "cpu_seconds", "threads=8", 20.0),
    ("h3", "f3", 1, "cpu_seconds", "threads=8", 5.0),
    # a results file merged twice: its lines repeat exactly
    ("h3", "f3", 1, "cpu_seconds", "threads=8", 5.0),
    # brk: higher is better; NULL setting is its own setting
    ("h1", "f1", 3, "brk", None, 100.0),
    ("h2", "f2", 2, "brk", None, 300.0),
    ("h2", "f2", 3, "brk", None, None),
    ("h4", "f4", 1, "brk", None, None),
]


def test_rank_hosts_with_ties_and_direction(spark):
    df = summaries.distinct_results(measurements(spark, ROWS))
    got = {(r["metric"], r["source"]): (r["median_value"], r["rank"]) for r in summaries.rank_hosts(df).collect()}
    assert got == {
        ("cpu_seconds", "h3"): (5.0, 1),
        ("cpu_seconds", "h1"): (20.0, 2),
        ("cpu_seconds", "h2"): (20.0, 2),
        ("brk", "h2"): (300.0, 1),
        ("brk", "h1"): (100.0, 2),
    }


def test_envelope_counts_copies_once_and_keeps_empty_groups(spark):
    df = summaries.distinct_results(measurements(spark, ROWS))
    got = {(r["source"], r["metric"]): r for r in summaries.run_envelope(df, ["source", "metric", "setting"]).collect()}
    assert got[("h3", "cpu_seconds")]["runs"] == 1
    h1 = got[("h1", "cpu_seconds")]
    assert (h1["min_value"], h1["max_value"], h1["mean_value"], h1["midrange"]) == (10.0, 30.0, 20.0, 20.0)
    assert got[("h4", "brk")]["runs"] == 0 and got[("h4", "brk")]["mean_value"] is None


def test_compare_series_keeps_rows_of_unlisted_hosts(spark):
    df = summaries.distinct_results(measurements(spark, ROWS))
    got = {r["metric"]: tuple(r)[2:] for r in summaries.compare_series(df, ["metric", "setting"], "source", ["h1", "h9-x"]).collect()}
    assert got == {"cpu_seconds": (20.0, None), "brk": (100.0, None)}


def test_union_tagged_keeps_duplicates(spark):
    a = spark.createDataFrame([("brk", 1.0), ("brk", 1.0)], "stressor string, ops double")
    b = spark.createDataFrame([("stack", 2.0)], "stressor string, ops double")
    merged = summaries.union_tagged({"h1": a, "h2": b}, "host")
    assert merged.columns == ["host", "stressor", "ops"]
    assert sorted(map(tuple, merged.collect())) == [("h1", "brk", 1.0), ("h1", "brk", 1.0), ("h2", "stack", 2.0)]


def test_approx_medians_are_close(spark):
    df = spark.range(0, 20001).select(F.lit("h").alias("source"), F.col("id").cast("double").alias("value"))
    row = summaries.approx_medians(df, ["source"]).first()
    assert row["runs"] == 20001 and abs(row["median_estimate"] - 10000) <= 200


def test_slowdown_is_relative_to_the_first_result_of_a_series(spark):
    runs = spark.createDataFrame(
        [("p", 3, 1, None, 10.0), ("p", 9, 1, None, 15.0), ("p", 5, 2, None, 0.0), ("p", 7, 2, None, 4.0)],
        "path string, line_no bigint, threads int, max_prime bigint, seconds double",
    )
    found = {r.line_no: (r.run, r.slowdown) for r in summaries.cpu_slowdown(runs).collect()}
    assert found == {3: (1, 1.0), 9: (2, 1.5), 5: (1, None), 7: (2, None)}


def test_thread_scaling_compares_with_one_thread(spark):
    runs = spark.createDataFrame(
        [("a", 1, 7, 10.0), ("a", 1, 7, 30.0), ("a", 4, 7, 5.0), ("b", 4, 7, 5.0), ("a", None, 7, 1.0)],
        "host string, threads int, max_prime bigint, seconds double",
    )
    found = {(r.host, r.threads): (r.runs, r.median_seconds, r.speedup) for r in summaries.cpu_thread_scaling(runs).collect()}
    assert found == {("a", 1): (2, 20.0, 1.0), ("a", 4): (1, 5.0, 4.0), ("b", 4): (1, 5.0, None)}
