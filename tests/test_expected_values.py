"""Known results on small tables made up for the tests, with NULLs, ties and repeated rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tally.operators import audit, logs, purchases, requests, summaries
from tests.test_purchase_questions import table

# An invented purchase that keeps every audit rule.
VALID = {
    "member_id": "104217", "date": "2012-03-04", "country": "CA", "gender": "Female", "ip_address": "10.0.0.1",
    "amount": "$1234.50", "vip": "true", "product_id": "330007", "card_type": "visa", "serial": "123-45-6789",
    "zone": "zone7",
}

LOG = "\n".join(
    [
        "    total time:                          28.7925s",
        "    total time taken by event execution: 28.7",
        "copied 10.5 MB/s, then 3 MB/s",
        "",
        "    total time:                          28.7925s\r\n",
    ]
)


@pytest.fixture
def log_table(spark):
    return spark.createDataFrame(
        [("/bench/h1/a.log", "h1", LOG), ("/bench/h2/b.log", "h2", ""), ("/bench/h2/c.log", "h2", None)],
        "path string, host string, body string",
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_distinct_card_types_are_exact_text(spark):
    cards = table(spark, [{"card_type": c} for c in ("visa", "visa", "Visa", "visa ", None, None)])
    assert {r.card_type for r in purchases.distinct_values(cards, "card_type").collect()} == {"visa", "Visa", "visa ", None}
    assert purchases.distinct_values(cards, "card_type").count() == 4


def test_filtered_lines_and_matches(log_table):
    assert [r[:2] for r in rows(logs.filter_lines(log_table, "total time:"))] == [("/bench/h1/a.log", 1), ("/bench/h1/a.log", 5)]
    assert rows(logs.extract_matches(log_table, r"[0-9]+(\.[0-9]+)? MB/s")) == [
        ("/bench/h1/a.log", 3, 1, "10.5 MB/s"), ("/bench/h1/a.log", 3, 2, "3 MB/s"),
    ]


def test_elapsed_times_skip_event_times(log_table):
    assert rows(logs.elapsed_times(log_table)) == [
        ("/bench/h1/a.log", "h1", 1, Decimal("28.7925")), ("/bench/h1/a.log", "h1", 5, Decimal("28.7925")),
    ]


def test_late_request_files(spark):
    def at(hour: int) -> datetime:
        return datetime(2017, 4, 1, hour)

    arrivals = [("f1", at(10)), ("f1", at(12)), ("f2", at(8)), ("f3", at(9)), ("f4", at(9)), ("f5", None)]
    feed = spark.createDataFrame(arrivals, "source_file string, received_at timestamp")
    assert rows(requests.late_files(feed)) == [("f1", at(10), at(8), 7200.0)]


def test_share_of_broken_rows_per_member(spark):
    broken = dict(VALID, zone="nowhere")
    raw = table(spark, [VALID, VALID, broken, broken, dict(VALID, member_id="104218"), dict(broken, member_id=None)])
    assert rows(audit.anomaly_share_by_member(raw)) == [("104217", 4, 2, 0.5), ("104218", 1, 0, 0.0)]


def test_members_with_several_countries(spark):
    pairs = [("1", "US"), ("1", "CA"), ("1", "CA"), ("1", None), ("2", "CA"), ("2", None), (None, "CA"), (None, "US")]
    raw = table(spark, [{"member_id": m, "country": c} for m, c in pairs])
    assert rows(purchases.members_with_several_countries(raw)) == [("1", ["CA", "US"], 3)]


def test_cpu_and_disk_rankings(spark):
    times = [("a", 1.0), ("a", 5.0), ("a", 2.0), ("b", 2.0), ("c", 1.0), ("c", 2.0), ("d", 9.0)]
    runs = spark.createDataFrame([(h, 8, 20000, s) for h, s in times] + [("a", None, 20000, 0.1)], "host string, threads int, max_prime int, seconds double")
    ranked = {r.host: (r.runs, float(r.median_seconds), r["rank"]) for r in summaries.cpu_host_ranking(runs).collect()}
    assert ranked == {"a": (3, 2.0, 2), "b": (1, 2.0, 2), "c": (2, 1.5, 1), "d": (1, 9.0, 4)}

    reads = spark.createDataFrame([("cached", h, s) for h, s in times], "kind string, host string, mb_per_s double")
    assert {r.host: r["rank"] for r in summaries.disk_read_ranking(reads).collect()} == {"d": 1, "a": 2, "b": 2, "c": 4}


def test_latest_status_counts_lines_of_any_size(spark):
    lines = [("m", -(2**63), "2012-01-01", "true"), ("m", 2**63 - 1, "2012-01-01", "false"), ("m", None, "2012-01-01", None)]
    lines += [("old", 1, "0001-01-01", "true"), ("late", 1, "9999-12-31", "true"), ("late", 0, "9999-12-30", "false")]
    raw = spark.createDataFrame(lines, "member_id string, line_id bigint, date string, vip string")
    assert purchases.count_current_vips(raw).first()["vip_members"] == 3
    assert purchases.vip_lapsed_members(raw).count() == 0
