"""Log parsers on small hand-written log files covering the awkward cases."""

from __future__ import annotations

import time
from decimal import Decimal

import pytest

from tally.operators import logs, summaries
from tally.sources.files import read_log_folder, read_text_lines

# Logs in the shape the tools print; values are made up for the tests or typical of saved logs.
CPU_LOG = """stray line before any header
    total time:                          1.5000s
sysbench 0.4.12:  multi-threaded system evaluation benchmark
Number of threads: 8
Maximum prime number checked in CPU test: 20000
Test execution summary:
    total time:                          28.7925s
    total time taken by event execution: 28.7
    total time:                          114.9589s
Number of threads: 2
Maximum prime number checked in CPU test: 50000
Test execution summary:
"""

CPU_LOG_CRLF = "Number of threads: 4\r\nMaximum prime number checked in CPU test: 10000\r\n    total time:   3.25s\r\n"

STRESS_LOG = """stress-ng: info:  [1] dispatching hogs: 1 bigheap, 1 brk, 1 stack
stress-ng: error: [2] stress-ng-brk: brk(0x1) failed: errno=12 (Cannot allocate memory)
stress-ng: info:  [1] stressor      bogo ops real time  usr time  sys time   bogo ops/s   bogo ops/s
stress-ng: info:  [1] bigheap         2464396     30.34     36.73    191.92     81230.36     11614.99
stress-ng: info:  [1] stack                41     30.39      8.78     66.26         1.37         0.20"""

BONNIE_LOG = """Writing a byte at a time...done
1.97,1.97,host,1,1486511090,4096M,,956,72,45117,92,42702,73,6230,68,96097,81,8541,98,16,,,,,+++++,+++,45,0,68,0,80,0,+++++,+++,83,0,1496us,1990us,+++++,1010us,359us,1685us,5313us,22892us,,7499us,143ms,1843us
,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,,
average of the runs above
"""

DISK_LOG = """
/dev/sda:
 Timing cached reads:   12120 MB in  2.00 seconds = 6060.26 MB/sec
 Timing buffered disk reads: 247 MB in  3.01 seconds =  82.37 MB/sec

/dev/sdb:
 Timing cached reads:   15762 MB in  2.00 seconds = 7881.10 MB/sec
"""

DD_LOG = "1073741824 bytes (1.1 GB, 1.0 GiB) copied, 1.2 s, 880.4 MB/s\nx copied, 1.1 GB/s\ny 12 kB/s and 5 MB/sec\n7 MB/s, then 1 GB/s, 31.5 MB/s"

SPEED_LOG = """Retrieving speedtest.net configuration...
Cannot retrieve speedtest configuration
Retrieving speedtest.net configuration...
Hosted by Example Fiber (Town) [12.5 km]: 39.64 ms
Download: 308.61 Mbit/s
Upload: 184.71 Mbit/s
Retrieving speedtest.net configuration...
Hosted by Other: Net (City) [3 km]: 28.44 ms
Upload: 47.55 Mbit/s
"""

OLTP_LOG = """Number of threads: 6
    transactions:                        6914  (230.50 per sec.)
         avg:                                 26.03ms
         approx.  95 percentile:              41.65ms
Number of threads: 12
Time limit exceeded, exiting...
Number of threads: 16
    transactions:                        100  (3.5 per sec.)
"""

PING_OK = "64 bytes from 10.0.0.1: icmp_seq=1 ttl=64 time=1.5 ms\nrtt min/avg/max/mdev = 1.175/1.704/2.429/0.530 ms"
PING_LOST = "3 packets transmitted, 0 received, 100% packet loss, time 2000ms\n"

FILES = [
    ("/data/bench/h1/r1/cpu/cpu_run1", "h1", CPU_LOG),
    ("/data/bench/h1/r2/cpu/cpu_run1", "h1", CPU_LOG_CRLF),
    ("/data/bench/h2/r1/cpu/empty.log", "h2", ""),
    ("/data/bench/h2/r1/stress/h2.log", "h2", STRESS_LOG),
    ("/data/bench/h2/r1/bonnie/bonnie1.log", "h2", BONNIE_LOG),
    ("/data/bench/h3/r1/disk/disk0.txt", "h3", DISK_LOG),
    ("/data/bench/h3/r1/dd/write0.txt", "h3", DD_LOG),
    ("/data/bench/h3/r1/speed2/speedtest0.txt", "h3", SPEED_LOG),
    ("/data/bench/h4/r1/oltp/oltp-6.txt", "h4", OLTP_LOG),
    ("/data/probe/h1/round-1/dbn-main.txt", "h1", PING_LOST),
    ("/data/probe/h1/round-1/dbn-rep1.txt", "h1", PING_OK),
    ("/data/probe/h1/round-1/dbn-rep2.txt", "h1", PING_OK.replace("1.704", "0.9")),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "path string, host string, body string")


def test_log_scan_numbers_lines_and_rebuilds_bodies(files):
    lines = logs.log_scan(files).collect()
    by_path = {}
    for r in lines:
        by_path.setdefault(r["path"], []).append((r["line_no"], r["line"]))
    for path, _, body in FILES:
        got = [line for _, line in sorted(by_path.get(path, []))]
        expected = body.replace("\r\n", "\n")
        expected = expected[:-1] if expected.endswith("\n") else expected
        assert "\n".join(got) == expected or (body == "" and got == [])
    assert {r["source"] for r in lines if r["path"].endswith("h2.log")} == {"h2"}


def test_cpu_runs_use_headers_above_and_skip_cut_off_runs(files):
    runs = sorted(tuple(r) for r in logs.cpu_runs(files).collect())
    assert runs == [
        ("/data/bench/h1/r1/cpu/cpu_run1", "h1", 2, None, None, Decimal("1.5000")),
        ("/data/bench/h1/r1/cpu/cpu_run1", "h1", 7, 8, 20000, Decimal("28.7925")),
        ("/data/bench/h1/r1/cpu/cpu_run1", "h1", 9, 8, 20000, Decimal("114.9589")),
        ("/data/bench/h1/r2/cpu/cpu_run1", "h1", 3, 4, 10000, Decimal("3.2500")),
    ]


def test_carry_forward_stays_within_each_file(files):
    carried = {(r["path"], r["line_no"]): r["max_prime"] for r in logs.carry_forward(files).collect()}
    first = "/data/bench/h1/r1/cpu/cpu_run1"
    assert carried[(first, 4)] is None and carried[(first, 5)] == 20000 and carried[(first, 12)] == 50000
    assert carried[("/data/bench/h1/r2/cpu/cpu_run1", 1)] is None


def test_sort_and_number_runs(files):
    first = "/data/bench/h1/r1/cpu/cpu_run1"
    order = [(r["position"], r["seconds"]) for r in logs.sort_measurements(files).where(f"path = '{first}'").orderBy("position").collect()]
    assert order == [(1, Decimal("1.5000")), (2, Decimal("28.7925")), (3, Decimal("114.9589"))]
    runs = [(r["run"], r["line_no"]) for r in logs.number_runs(files).where(f"path = '{first}'").orderBy("run").collect()]
    assert runs == [(1, 2), (2, 7), (3, 9)]
    firsts = {(r["path"], r["max_prime"]): r["line_no"] for r in logs.first_per_setting(logs.cpu_runs(files)).collect()}
    assert firsts[(first, 20000)] == 7 and firsts[(first, None)] == 2


def test_stress_metrics_skip_errors_and_headers(files):
    got = [(r["stressor"], r["ops_per_s"]) for r in logs.stress_metrics(files).orderBy("line_no").collect()]
    assert got == [("bigheap", 81230.36), ("stack", 1.37)]


def test_disk_metrics_convert_latencies_and_keep_missing(files):
    got = {r["metric"]: r["value"] for r in logs.disk_metrics(files).collect()}
    assert len(got) == 18
    assert got["putc"] == 956 and got["seeks"] == 8541 and got["putc_latency"] == 1496
    assert got["rewrite_latency"] is None and got["seq_del_latency"] is None and got["ran_stat_latency"] == 143000


def test_read_throughput_carries_device(files):
    got = sorted((r["line_no"], r["device"], r["kind"], r["mb_per_s"]) for r in logs.read_throughput(files).collect())
    assert got == [(3, "/dev/sda", "cached", 6060.26), (4, "/dev/sda", "buffered", 82.37), (7, "/dev/sdb", "cached", 7881.10)]


def test_write_throughput_only_takes_mb_per_s(files):
    got = sorted((r["line_no"], r["occurrence"], r["mb_per_s"]) for r in logs.write_throughput(files).collect())
    assert got == [(1, 1, 880.4), (4, 1, 7.0), (4, 2, 31.5)]
    merged = summaries.log_measurements(files).where("metric = 'write_mb_s'").collect()
    assert sorted((r["item"], r["occurrence"], r["value"]) for r in merged) == got


def test_network_speeds_number_failed_runs(files):
    got = sorted(tuple(r)[2:] for r in logs.network_speeds(files).collect())
    assert got == [(2, 39.64, 308.61, 184.71), (3, 28.44, None, 47.55)]


def test_oltp_runs(files):
    got = sorted(tuple(r)[2:] for r in logs.oltp_runs(files).collect())
    assert got == [(1, 6, 6914, 230.5, 26.03, 41.65), (3, 16, 100, 3.5, None, None)]


def test_ping_and_fastest_node_use_true_minimum(files):
    rtts = logs.ping_rtts(files)
    assert sorted((r["node"], r["avg_ms"]) for r in rtts.collect()) == [("dbn-rep1", 1.704), ("dbn-rep2", 0.9)]
    best = logs.fastest_node(rtts).first()
    assert (best["round"], best["node"], best["avg_ms"]) == ("/data/probe/h1/round-1", "dbn-rep2", 0.9)


def test_log_measurements_combine_every_parser_in_one_scan(files):
    rows = summaries.log_measurements(files).collect()
    metrics = sorted({r["metric"] for r in rows})
    assert metrics == ["bigheap", "cpu_seconds", "download_mbit", "oltp_tps", "read_buffered_mb_s",
                       "read_cached_mb_s", "stack", "upload_mbit", "write_mb_s"]
    settings = {r["setting"] for r in rows if r["metric"] == "cpu_seconds"}
    assert settings == {None, "threads=8,max_prime=20000", "threads=4,max_prime=10000"}
    assert len([r for r in rows if r["metric"] == "upload_mbit"]) == 2


def test_lexical_sort_keeps_text_order(files):
    first = "/data/bench/h1/r1/cpu/cpu_run1"
    rows = logs.sort_measurements(files, lexical=True).where(f"path = '{first}'").orderBy("position").collect()
    assert [r["seconds"] for r in rows] == [Decimal("1.5000"), Decimal("114.9589"), Decimal("28.7925")]


def test_cpu_pair_files_keep_empty_settings(spark, files, tmp_path):
    logs.write_cpu_pairs(logs.cpu_runs(files), str(tmp_path / "pairs"))
    lines = sorted(r["value"] for r in spark.read.text(str(tmp_path / "pairs")).collect())
    assert lines == [",1.5000", "10000,3.2500", "20000,114.9589", "20000,28.7925"]


def test_stress_result_files_keep_merged_order(spark, tmp_path):
    # Made-up stress results of two hosts; two files of one host, given out of order.
    stress = spark.createDataFrame(
        [("hb", "/b/2.log", 4, "brk", 2.5), ("ha", "/a/1.log", 9, "stack", 12000000.0),
         ("hb", "/b/1.log", 7, "bigheap", 0.25), ("ha", "/a/1.log", 3, "brk", 1.0)],
        "host string, path string, line_no bigint, stressor string, ops_per_s double",
    )
    merged = summaries.stress_results_merged(stress)
    assert [(r["merged_line"], r["host"], r["stressor"]) for r in merged.orderBy("merged_line").collect()] == [
        (1, "ha", "brk"), (2, "ha", "stack"), (3, "hb", "bigheap"), (4, "hb", "brk")
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        summaries.write_stress_results(merged, str(tmp_path / "hosts"), str(tmp_path / "merged"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")

    def lines_in_name_order(folder):
        parts = sorted(p for p in folder.iterdir() if p.name.startswith("part-"))
        return [line for p in parts for line in p.read_text().splitlines()]

    merged_lines = lines_in_name_order(tmp_path / "merged")
    assert merged_lines == ["ha brk 1", "ha stack 12000000", "hb bigheap 0.25", "hb brk 2.5"]
    assert lines_in_name_order(tmp_path / "hosts" / "host=hb") == ["bigheap 0.25", "brk 2.5"]


def test_log_folder_reads_whole_files_with_host(spark, tmp_path):
    # Made-up saved logs in the folder layout of collected benchmark runs.
    folder = tmp_path / "data" / "bench" / "hx" / "r1" / "cpu"
    folder.mkdir(parents=True)
    (folder / "cpu_run1").write_text(CPU_LOG)
    other = tmp_path / "data" / "bench" / "hy" / "r2" / "cpu"
    other.mkdir(parents=True)
    (other / "cpu_run1").write_text(CPU_LOG_CRLF)
    files = read_log_folder(spark, str(tmp_path / "data"))
    assert sorted(r["host"] for r in files.collect()) == ["hx", "hy"]
    runs = logs.cpu_runs(files)
    assert sorted((r["host"], r["seconds"]) for r in runs.collect()) == [
        ("hx", Decimal("1.5000")), ("hx", Decimal("28.7925")), ("hx", Decimal("114.9589")), ("hy", Decimal("3.2500"))
    ]
    lines = read_text_lines(spark, str(folder))
    assert lines.count() == len(CPU_LOG.splitlines())


def test_speed_test_failures_count_runs_without_results(files):
    got = [tuple(r) for r in logs.speed_test_failures(files).collect()]
    assert got == [("h3", 3, 1, 1 / 3)]


def test_ping_loss_by_node(files):
    got = sorted(tuple(r) for r in logs.ping_loss_by_node(files).collect())
    assert got == [("dbn-main", 1, 1, 1.0), ("dbn-rep1", 1, 0, 0.0), ("dbn-rep2", 1, 0, 0.0)]


def test_a_log_with_many_runs_is_parsed_in_time_that_follows_its_length(spark):
    # A made-up log; looking up every header for every line would take minutes.
    body = "".join(
        f"Number of threads: {i % 8 + 1}\nMaximum prime number checked in CPU test: {i}\n    total time:    {i}.5s\n"
        for i in range(1, 20_001)
    )
    files = spark.createDataFrame(
        [("/data/bench/h/b/cpu/long.txt", "h", None, body)], "path string, host string, collected_at timestamp, body string"
    )
    started = time.monotonic()
    runs = logs.cpu_runs(files).collect()
    assert time.monotonic() - started < 30
    assert len(runs) == 20_000
    assert all((r.threads, r.max_prime, r.seconds) == (i % 8 + 1, i, i + 0.5) for i, r in enumerate(runs, 1))
