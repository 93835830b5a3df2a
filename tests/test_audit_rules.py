"""Audit rules and typed conformance on hand-built values, including NULL and edge cases."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tally.functions.rules import COUNTRY_CODES, RULE_NAMES, rule
from tally.operators import audit
from tally.sources.tables import PURCHASE_FIELDS

RAW_SCHEMA = StructType([StructField("line_id", LongType())] + [StructField(c, StringType()) for c in PURCHASE_FIELDS])

# A made-up purchase that passes every rule; tests change one field at a time.
VALID_ROW = {
    "member_id": "100042",
    "date": "2012-03-04",
    "country": "CA",
    "gender": "Female",
    "ip_address": "192.0.2.7",
    "amount": "$1234.50",
    "vip": "true",
    "product_id": "330007",
    "card_type": "visa",
    "serial": "123-45-6789",
    "zone": "zone7",
}

# Valid and invalid values per field; NULL and the empty string are invalid everywhere.
CASES = {
    "member_id": (["100000", "109999"], ["110000", "10000", "1000000", "100000\n", " 104217"]),
    "date": (
        ["2000-02-29", "2017-12-31", "2012-04-31", "2012-00-00", "2012-03-04 junk", "2015-07-19 08:14:00"],
        ["1999-12-31", "2018-01-01", "2013-02-29", "2012-02-30", "2012-13-01", "2012-03-4"],
    ),
    "country": (["CA", "NA", "XK", "BQ", "SS", "GB"], ["ca", "UK", "ZZ", "EU", "C A", "ＣＡ"]),
    "gender": (["Male", "Female", "Male\n"], ["female", "xMale", "Males", "Female ", "M", "Male\r"]),
    "ip_address": (
        ["0.0.0.0", "255.255.255.255", "010.001.000.099"],
        ["10.0.256.1", "10.0.300.1", "1.2.3", "1.2.3.0004", "::1", "1.2.3.4 "],
    ),
    "amount": (["$100.00", "$9999.99", "$0000.00"], ["$12.50", "$10000.00", "100.00", "$100.5", "$1,234.50"]),
    "vip": (["true", "false"], ["True", "1", "FALSE", " true", "yes"]),
    "product_id": (["330000", "330999"], ["331000", "33000", "3300071", "330-007"]),
    "card_type": (
        ["jcb", "visa-electron", "visa-gold", "jcb ", "diners-club-us-ca"],
        ["discover", "Visa", "xvisa", "diners-club"],
    ),
    "serial": (["123-45-6789", "123-45-6789\n"], ["123-45-67890", "0123-45-6789", "123 45 6789"]),
    "zone": (["zone1", "zone7", "zone1\n"], ["zone0", "zone8", "zone11", "Zone7", "xzone1", "zone1\r", "zone3 "]),
}


def test_country_list_has_every_2017_code_and_kosovo():
    assert len(COUNTRY_CODES) == 250
    assert len(set(COUNTRY_CODES)) == 250
    assert "XK" in COUNTRY_CODES and "UK" not in COUNTRY_CODES


@pytest.mark.parametrize("field", RULE_NAMES)
def test_rule_accepts_valid_and_rejects_invalid(spark, field):
    valid, invalid = CASES[field]
    values = [(v, True) for v in valid] + [(v, False) for v in invalid] + [(None, False), ("", False)]
    df = spark.createDataFrame(values, f"{field} string, expected boolean")
    got = df.select(field, "expected", rule(field).alias("ok")).collect()
    wrong = [(r[field], r["expected"]) for r in got if r["ok"] != r["expected"]]
    assert not wrong


def _rows(spark, overrides: list[dict]):
    rows = []
    for i, override in enumerate(overrides):
        row = dict(VALID_ROW, **override)
        rows.append(tuple([i] + [row[c] for c in PURCHASE_FIELDS]))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_validate_rows_names_broken_rules_in_field_order(spark):
    df = _rows(spark, [{}, {"zone": "zone8", "member_id": None}, {"date": "2012-02-30", "vip": "True", "zone": None}])
    got = {r["line_id"]: (r["failed_rules"], r["valid"]) for r in audit.validate_rows(df).collect()}
    assert got == {
        0: ([], True),
        1: (["member_id", "zone"], False),
        2: (["date", "vip", "zone"], False),
    }


def test_anomalies_plus_valid_rows_equal_input_and_each_row_appears_once(spark):
    df = _rows(spark, [{}, {"serial": "123-45-67890", "ip_address": "10.0.777.1"}, {}, {"country": None}])
    anomalies = audit.find_anomalies(df)
    assert sorted(r["line_id"] for r in anomalies.collect()) == [1, 3]
    assert audit.count_anomalies(df).first()["anomalies"] == 2
    assert audit.valid_rows(df).count() + anomalies.count() == df.count()


def test_rule_failure_counts_lists_all_rules_with_zero(spark):
    df = _rows(spark, [{"zone": "zone9"}, {"zone": "zone0", "vip": "1"}])
    counts = {r["rule"]: r["failing_rows"] for r in audit.rule_failure_counts(df).collect()}
    assert list(counts) == list(RULE_NAMES)
    assert counts["zone"] == 2 and counts["vip"] == 1 and sum(counts.values()) == 3


def test_empty_table_gives_zero_anomalies(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert audit.count_anomalies(empty).first()["anomalies"] == 0
    assert audit.rule_failure_counts(empty).where(F.col("failing_rows") != 0).count() == 0


def test_conform_types_values_and_reports_violations(spark):
    df = _rows(
        spark,
        [
            {"amount": "1234.5", "member_id": "+104217"},
            {"amount": "$12345678901.00", "date": "2012-04-31", "vip": "True"},
            {"member_id": "99999999999", "product_id": None, "country": "CAN", "date": None},
            {"card_type": "visa" + "x" * 200, "serial": "123-45-6789-000", "zone": "zone10 "},
        ],
    )
    got = {r["line_id"]: r for r in audit.conform_purchases(df).collect()}
    assert got[0]["amount"] == Decimal("1234.50") and got[0]["member_id"] == 104217 and got[0]["violations"] == []
    assert got[0]["date"] == datetime.date(2012, 3, 4) and got[0]["vip"] is True
    assert got[1]["amount"] is None and got[1]["date"] is None
    assert got[1]["violations"] == ["date:type", "amount:type", "vip:type"]
    assert got[2]["violations"] == ["member_id:type", "country:length", "product_id:null"]
    assert got[3]["violations"] == ["card_type:length", "serial:length", "zone:length"]


def test_rules_agree_with_types_finds_lenient_dates(spark):
    df = _rows(spark, [{}, {"date": "2012-04-31"}, {"date": "2012-00-00"}, {"date": "2012-03-04 junk"}])
    got = {r["line_id"]: r["failed_casts"] for r in audit.rules_agree_with_types(df).collect()}
    assert got == {1: ["date:type"], 2: ["date:type"], 3: ["date:type"]}


def test_storable_rows_keep_duplicates(spark):
    df = _rows(spark, [{}, {}, {"zone": None}])
    assert audit.storable_purchases(df).count() == 2


def test_card_type_junk_rows_take_the_longest_brand(spark):
    df = _rows(spark, [{"card_type": "visa-electronXYZ"}, {"card_type": "visa"}, {"card_type": "visa-gold"}, {"card_type": "Visa!"}])
    got = sorted(tuple(r) for r in audit.card_type_junk_rows(df).collect())
    assert got == [(0, "visa-electron", 3), (2, "visa", 5)]
