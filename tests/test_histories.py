"""Members' earlier purchases, level breaks in CPU series, lost purchases and value patterns."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tally.operators import audit, chats, members, requests, summaries
from tally.sources.tables import PURCHASE_COLUMNS

EXPORT = ", ".join(f"{c} {'bigint' if c == 'line_id' else 'string'}" for c in PURCHASE_COLUMNS)


def purchase(line, member="104217", date="2012-03-04", vip="true", **other):
    """A made-up purchase row."""
    row = dict(line_id=line, member_id=member, date=date, country="CA", gender="Male", ip_address="10.0.0.1",
               amount="$100.00", vip=vip, product_id="330001", card_type="visa", serial="123-45-6789", zone="zone1") | other
    return tuple(row[c] for c in PURCHASE_COLUMNS)


def test_status_as_of_takes_the_last_earlier_day_and_its_lowest_line(spark):
    export = spark.createDataFrame(
        [purchase(9, vip="false"), purchase(4), purchase(5, vip="false"), purchase(1, date="2011-01-01", vip="false"),
         purchase(2, date=None), purchase(3, date="2012-03-05", vip="no"), purchase(6, member="100001", date="2010-01-01")], EXPORT)
    asked = [(1, "2012-03-05"), (2, "2012-03-04"), (3, "2011-01-01"), (4, None), (5, "2012-03-05")]
    stored = requests.stored_rows(requests.decode_requests(
        spark.createDataFrame([(i, "INSERT," + ",".join(v or "" for v in purchase(i, date=d)[1:])) for i, d in asked],
                              "line_id bigint, value string")))
    found = {r.line_id: (r.last_date and str(r.last_date), r.last_vip) for r in members.status_as_of(stored, export).collect()}
    assert found == {1: ("2012-03-04", True), 2: ("2011-01-01", False), 3: (None, None), 4: (None, None), 5: ("2012-03-04", True)}


def test_retention_counts_members_once_a_month(spark):
    rows = [("100001", "2012-01-31"), ("100001", "2012-01-02"), ("100001", "2012-02-01"), ("100001", "2013-01-15"),
            ("100002", "2012-01-09"), ("100003", "2012-02-09"), ("100003", "2012-02-10"), ("100004", None), ("100004", "2012-02-31")]
    frame = spark.createDataFrame([purchase(i, m, d) for i, (m, d) in enumerate(rows)], EXPORT)
    found = sorted((str(r.first_month), r.months_later, r.members) for r in members.retention(frame).collect())
    assert found == [("2012-01-01", 0, 2), ("2012-01-01", 1, 1), ("2012-01-01", 12, 1), ("2012-02-01", 0, 1)]


@pytest.mark.parametrize("factor", [1, 3])
def test_level_breaks_match_exact_arithmetic(spark, factor):
    rng = random.Random(11)
    series = {f"s{i}": [rng.choice([100, 250, 999_999]) * factor for _ in range(rng.randint(1, 12))] for i in range(40)}
    series |= {"equal": [5, 5, 5], "one": [7], "faster": [9, 9, 1, 1]}
    rows = [(p, "h", None, 10, n, Decimal(v) / 10000) for p, s in series.items() for n, v in enumerate(s)]
    frame = spark.createDataFrame(rows, "path string, host string, threads int, max_prime bigint, line_no bigint, seconds decimal(12,4)")

    def spread(part):
        return sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)

    expected = {p: min(range(1, len(s)), key=lambda k: (spread(s[:k]) + spread(s[k:]), k)) + 1 for p, s in series.items() if len(s) > 1}
    found = summaries.level_breaks(frame).collect()
    assert {r.path: r.break_run for r in found} == expected
    (faster,) = (r for r in found if r.path == "faster")
    assert (faster.runs, faster.mean_before, faster.mean_after) == (4, 0.0009, 0.0001)


def test_transfer_losses_name_reason_or_column(spark):
    rows = [purchase(1), purchase(2, serial="12,3"), purchase(3, vip="yes"), purchase(4, serial="$12"), purchase(5, zone="zone1 ")]
    export = spark.createDataFrame(rows, EXPORT)
    decoded = requests.decode_requests(requests.to_requests(export))
    found = requests.changed_on_the_way(audit.conform_purchases(export), requests.stored_rows(decoded), requests.quarantined_rows(decoded))
    assert sorted(map(tuple, found.collect())) == [
        (2, "bad_arity", []), (3, "bad_record", ["vip:type"]), (4, "altered", ["serial"]), (5, "altered", ["zone"]),
    ]


def test_column_patterns_cover_every_row(spark):
    rows = [purchase(1), purchase(2, zone="Zone٣"), purchase(3, zone=None), purchase(4, zone=""), purchase(5, zone="zone2")]
    found = audit.column_patterns(spark.createDataFrame(rows, EXPORT)).collect()
    zones = {r.pattern: (r.purchases, r.example) for r in found if r.column_name == "zone"}
    assert zones.pop("aaaa9")[0] == 2
    assert zones == {"Aaaa٣": (1, "Zone٣"), None: (1, None), "": (1, "")}
    assert {r.pattern for r in found if r.column_name == "amount"} == {"$999.99"}
    assert sum(r.purchases for r in found) == 11 * len(rows)


def test_column_patterns_with_missing_and_repeated_line_ids(spark):
    rows = [purchase(1), purchase(1, zone="ZONE2", vip=None), purchase(1, zone="7"), purchase(None, zone="8-8", vip=""),
            purchase(None, zone="x"), purchase(None, zone="y"), purchase(2, zone="9"), purchase(2, zone="9")]
    found = audit.column_patterns(spark.createDataFrame(rows, EXPORT)).collect()
    assert len({(r.column_name, r.pattern) for r in found}) == len(found)
    zones = {r.pattern: (r.purchases, r.example) for r in found if r.column_name == "zone"}
    assert zones.pop("a") in [(2, "x"), (2, "y")] and zones.pop("9") in [(3, "7"), (3, "9")]
    assert zones == {"aaaa9": (1, "zone1"), "AAAA9": (1, "ZONE2"), "9-9": (1, "8-8")}
    assert {(r.pattern, r.purchases, r.example) for r in found if r.column_name == "vip"} == {("aaaa", 6, "true"), (None, 1, None), ("", 1, "")}
    assert audit.column_patterns(spark.createDataFrame([], EXPORT)).collect() == []


def test_snapshots_continue_shorter_ones_only(spark):
    # Made-up chat turns.
    a, b, c = ("user", "Hi"), ("assistant", None), (None, "Hi")
    snapshots = [(1, [a]), (2, [a]), (3, [a, b]), (4, [a, b, c]), (5, [b, a]), (6, []), (7, None), (8, [a, b, c]), (9, [c]), (10, [a] * 3000)]
    frame = spark.createDataFrame(snapshots, "snapshot_id bigint, messages array<struct<role string, text string>>")
    found = {r.snapshot_id: r.earlier_snapshots for r in chats.earlier_snapshots(frame).collect()}
    assert found == {1: 0, 2: 0, 3: 2, 4: 3, 5: 0, 6: 0, 7: 0, 8: 3, 9: 0, 10: 2}
