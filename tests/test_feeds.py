"""Streaming questions about the request feed, over request files that arrive one by one."""

from __future__ import annotations

import datetime

from tally.streaming import feeds, ingest

GOOD = "INSERT,104217,2012-03-04,CA,Female,1.2.3.4,1234.50,true,330007,visa,123-45-6789,zone7"
BAD = GOOD.replace("true", "maybe")


def at(hour: float) -> datetime.datetime:
    return datetime.datetime(2017, 4, 1) + datetime.timedelta(hours=hour)


def deliver(spark, tmp_path, files):
    """Write made-up request files, each of which becomes a micro-batch of its own."""
    for number, (hour, values) in enumerate(files):
        rows = [(number * 100 + i, f"feed-{number}.req", i, at(hour), v) for i, v in enumerate(values)]
        spark.createDataFrame(rows, ingest.REQUEST_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/feed/part-{number}")


def result(spark, tmp_path, make_rows, runs=1):
    folder = tmp_path / "out"
    for _ in range(runs):
        rows = make_rows(lambda: ingest.request_stream(spark, f"{tmp_path}/feed/part-*/*.parquet", 1))
        ingest.run_to_end([feeds.start_appending(rows, f"{folder}/rows", f"{folder}/checkpoint")])
    return sorted(map(tuple, spark.read.schema(rows.schema).parquet(f"{folder}/rows").collect()))


def test_bursts_end_with_a_pause_and_restarts_repeat_nothing(spark, tmp_path):
    deliver(spark, tmp_path, [(0, [GOOD, GOOD, "DELETE,x"]), (0.5, [GOOD]), (1.25, ["SELECT"]), (4, ["DELETE,y"]), (9, [GOOD])])
    found = result(spark, tmp_path, lambda feed: feeds.request_bursts(feed()), runs=2)
    assert found == [
        ("bad_type", at(0), at(0), 1), ("bad_type", at(4), at(4), 1), ("ok", at(0), at(1.25), 4),
    ]


def test_first_requests_forget_texts_after_a_while(spark, tmp_path):
    deliver(spark, tmp_path, [(0, ["a", "a", "b"]), (1, ["a", "c"]), (30, ["d"]), (30, ["b", "d"]), (31, ["a", "d"])])
    found = result(spark, tmp_path, lambda feed: feeds.first_requests(feed(), "3 hours"))
    # A file evicts what had expired before it came, so "b" is still known at hour 30.
    assert [(r[3], r[4]) for r in found] == [(at(0), "a"), (at(0), "b"), (at(1), "c"), (at(30), "d"), (at(31), "a")]


def test_rejected_requests_meet_their_correction(spark, tmp_path):
    other = GOOD.replace("1.2.3.4", "1.2.3.5")
    deliver(spark, tmp_path, [(0, [GOOD, BAD, other, GOOD]), (5, [GOOD, "SELECT"]), (30, [GOOD]), (31, [BAD])])
    found = result(spark, tmp_path, lambda feed: feeds.corrected_requests(feed(), feed()))
    assert found == [(1, 3, ["vip:type"], 104217), (1, 100, ["vip:type"], 104217)]
