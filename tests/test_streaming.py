"""Stream ingestion equals the batch decode, and restarts neither lose nor repeat lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.operators import requests
from tally.sources.tables import table_path
from tally.streaming import ingest


def _feed_parts(spark, data_dir: str, folder: str, parts: int) -> None:
    lines = spark.read.parquet(table_path(data_dir, "request_lines"))
    for i in range(parts):
        part = lines.where(F.col("line_id") % parts == i)
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i}")


def test_ingest_equals_batch_and_survives_restarts(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    feed = str(tmp_path / "feed")
    _feed_parts(spark, data_dir, feed, 3)
    paths = ingest.IngestPaths.under(str(tmp_path / "out"))

    def run(pattern: str) -> None:
        ingest.run_to_end(ingest.start_ingest(ingest.request_stream(spark, pattern, max_files_per_trigger=1), paths))

    run(f"{feed}/part-[01]/*.parquet")
    first = spark.read.parquet(paths.stored).count()
    run(f"{feed}/part-[01]/*.parquet")
    assert spark.read.parquet(paths.stored).count() == first  # restart with nothing new adds nothing
    run(f"{feed}/part-*/*.parquet")

    batch = requests.decode_requests(spark.read.parquet(table_path(data_dir, "request_lines")))
    stored = spark.read.parquet(paths.stored)
    quarantined = spark.read.parquet(paths.quarantine)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, requests.stored_rows(batch).collect()))
    assert sorted(map(tuple, quarantined.collect())) == sorted(map(tuple, requests.quarantined_rows(batch).collect()))
    assert stored.select("line_id").distinct().count() == stored.count()
    reads = batch.where("outcome = 'read'").count()
    assert stored.count() + quarantined.count() + reads == batch.count()


def test_a_crash_part_way_neither_loses_nor_repeats_lines(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    feed = str(tmp_path / "feed")
    _feed_parts(spark, data_dir, feed, 3)
    paths = ingest.IngestPaths.under(str(tmp_path / "out"))

    def run() -> None:
        stream = ingest.request_stream(spark, f"{feed}/part-*/*.parquet", max_files_per_trigger=1)
        ingest.run_to_end(ingest.start_ingest(stream, paths))

    run()
    # Put both queries back to where a crash in their last batch leaves them: the stored
    # lines were published but the batch not ticked off, the quarantine files only written.
    for name in ("stored", "quarantine"):
        for log in (tmp_path / "out/checkpoints" / name / "commits").glob("*2*"):
            log.unlink()
    for log in (tmp_path / "out/quarantine/_spark_metadata").glob("*2*"):
        log.unlink()
    run()
    batch = requests.decode_requests(spark.read.parquet(table_path(data_dir, "request_lines")))
    for table, expected in ((paths.stored, requests.stored_rows(batch)), (paths.quarantine, requests.quarantined_rows(batch))):
        assert sorted(map(repr, spark.read.parquet(table).collect())) == sorted(map(repr, expected.collect()))


def test_running_counts_survive_restart(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    feed = str(tmp_path / "feed")
    _feed_parts(spark, data_dir, feed, 2)
    table, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    for pattern in (f"{feed}/part-0/*.parquet", f"{feed}/part-0/*.parquet", f"{feed}/part-*/*.parquet"):
        stream = ingest.request_stream(spark, pattern)
        ingest.run_to_end([ingest.start_running_counts(ingest.verdict_counts(stream), table, checkpoint)])
    got = {r["verdict"]: r["requests"] for r in ingest.read_running_counts(spark, table).collect()}
    batch = requests.gate_requests(spark.read.parquet(table_path(data_dir, "request_lines")))
    expected = {r["verdict"]: r["count"] for r in batch.groupBy("verdict").count().collect()}
    assert got == expected


def test_raw_request_files_stream_with_stable_line_ids(spark, tmp_path):
    feed = tmp_path / "incoming"
    feed.mkdir()
    # Made-up request files; values are invented for the test.
    (feed / "feed-0001.req").write_text(
        "INSERT,104217,2012-03-04,CA,Female,1.2.3.4,1234.50,true,330007,visa,123-45-6789,zone7\r\nSELECT\r\n"
    )
    (feed / "feed-0002.req").write_text("DELETE,x\nINSERT,104217,2012-03-04,CA,Female,1.2.3.4,1234.50,true,330007,visa,123-45-6789,zone7")
    paths = ingest.IngestPaths.under(str(tmp_path / "out"))
    for _ in range(2):
        ingest.run_to_end(ingest.start_ingest(ingest.request_file_stream(spark, str(feed)), paths, keys=ingest.FILE_AND_LINE))
    stored = spark.read.parquet(paths.stored)
    quarantined = spark.read.parquet(paths.quarantine).collect()
    assert sorted((r["source_file"][-13:], r["line_no"]) for r in stored.collect()) == [("feed-0001.req", 1), ("feed-0002.req", 2)]
    # A carriage return belongs to the line: the gate takes "SELECT" only without one.
    assert sorted((r["value"], r["reason"]) for r in quarantined) == [("DELETE,x", "bad_type"), ("SELECT\r", "bad_type")]

    sink, checkpoint = str(tmp_path / "lines"), str(tmp_path / "lines-checkpoint")
    query = (
        ingest.request_file_stream(spark, str(feed)).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)
    )
    query.awaitTermination()
    numbered = sorted(
        (r["source_file"].rsplit("/", 1)[-1], r["line_no"], r["value"][:6]) for r in spark.read.parquet(sink).collect()
    )
    assert numbered == [
        ("feed-0001.req", 1, "INSERT"), ("feed-0001.req", 2, "SELECT"),
        ("feed-0002.req", 1, "DELETE"), ("feed-0002.req", 2, "INSERT"),
    ]


def test_unfinished_counts_are_never_read(spark, tmp_path):
    table = str(tmp_path / "counts")
    publish = ingest._publish(table)
    publish(spark.createDataFrame([("ok", 3), ("bad_type", 1)], "verdict string, requests bigint"), 0)
    # A crash left half of the next version behind, without listing it.
    spark.createDataFrame([("ok", 9)], "verdict string, requests bigint").write.parquet(f"{table}/parts/half")
    assert sorted(map(tuple, ingest.read_running_counts(spark, table).collect())) == [("bad_type", 1), ("ok", 3)]
    publish(spark.createDataFrame([("ok", 9), ("bad_type", 2)], "verdict string, requests bigint"), 1)
    assert sorted(map(tuple, ingest.read_running_counts(spark, table).collect())) == [("bad_type", 2), ("ok", 9)]


def test_member_status_takes_the_greatest_date_and_then_the_lowest_line(spark):
    def insert(date: str, vip: str) -> str:  # made up for the test
        return f"INSERT,104217,{date},CA,Female,10.0.0.1,100.00,{vip},330001,visa,123-45-6789,zone7"

    lines = [(1, insert("2012-05-01", "false")), (2, insert("2012-05-01", "true")), (3, insert("2011-01-01", "true"))]
    feed = spark.createDataFrame(
        [(i, "feed-1.req", i, None, v) for i, v in [*lines, (0, insert("", "true"))]], ingest.REQUEST_SCHEMA
    )
    (row,) = ingest.member_status(feed).collect()
    assert (row.member_id, row.purchases, str(row.last_date), row.vip) == (104217, 4, "2012-05-01", False)


def test_member_status_stores_changed_members_only(spark, tmp_path):
    def insert(member: int, date: str) -> str:  # made up for the test
        return f"INSERT,{member},{date},CA,Female,10.0.0.1,100.00,true,330001,visa,123-45-6789,zone7"

    batches = [[insert(104217, "2012-05-01"), insert(100001, "")], [insert(104217, "2012-04-01")], [insert(100002, "2012-01-01")]]
    table = str(tmp_path / "status")
    for number, values in enumerate(batches):
        rows = [(number * 10 + i, f"feed-{number}.req", i, None, v) for i, v in enumerate(values)]
        spark.createDataFrame(rows, ingest.REQUEST_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/feed/part-{number}")
        stream = ingest.request_stream(spark, f"{tmp_path}/feed/part-*/*.parquet")
        ingest.run_to_end([ingest.start_changed_rows(ingest.member_status(stream), table, str(tmp_path / "checkpoint"))])
    changed = ingest.parts.read_parts(spark, table)
    assert sorted((r.number, r.member_id) for r in changed.collect()) == [(0, 100001), (0, 104217), (1, 104217), (2, 100002)]
    found = {r.member_id: (r.purchases, r.last_date and str(r.last_date)) for r in ingest.read_changed_rows(spark, table, "member_id").collect()}
    assert found == {100001: (1, None), 104217: (2, "2012-05-01"), 100002: (1, "2012-01-01")}
