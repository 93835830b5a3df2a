"""Purchase questions on small hand-built tables with ties, NULLs and odd values."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tally.operators import purchases
from tally.sources.tables import PURCHASE_FIELDS

SCHEMA = StructType([StructField("line_id", LongType())] + [StructField(c, StringType()) for c in PURCHASE_FIELDS])


def table(spark, rows: list[dict]):
    """A purchase table from made-up rows; missing fields are NULL."""
    base = {c: None for c in PURCHASE_FIELDS}
    return spark.createDataFrame(
        [tuple([i] + [dict(base, **r)[c] for c in PURCHASE_FIELDS]) for i, r in enumerate(rows)], SCHEMA
    )


def test_empty_table(spark):
    empty = table(spark, [])
    assert purchases.count_members(empty).first()["members"] == 0
    assert purchases.first_purchase_date(empty).first()["first_date"] is None
    assert purchases.count_current_vips(empty).first()["vip_members"] == 0
    assert purchases.most_expensive(empty).count() == 0
    assert purchases.top_countries(empty).count() == 0


def test_null_member_counts_as_one_value_and_text_is_exact(spark):
    df = table(spark, [{"member_id": "104217"}, {"member_id": " 104217"}, {"member_id": None}, {"member_id": None}])
    assert purchases.count_members(df).first()["members"] == 3


def test_first_date_skips_malformed_and_impossible_dates(spark):
    df = table(spark, [{"date": "2007-12-01 08:00"}, {"date": "2007-02-30"}, {"date": "2007-3-4"}, {"date": "2008-01-05"}])
    assert purchases.first_purchase_date(df).first()["first_date"] == datetime.date(2008, 1, 5)


def test_current_vip_uses_latest_date_then_lowest_line(spark):
    df = table(
        spark,
        [
            # member A stops being VIP
            {"member_id": "A", "date": "2010-01-01", "vip": "true"},
            {"member_id": "A", "date": "2011-01-01", "vip": "false"},
            # member B: same-day rows, the lower line id wins
            {"member_id": "B", "date": "2012-05-05", "vip": "true"},
            {"member_id": "B", "date": "2012-05-05", "vip": "false"},
            # member C: latest vip is NULL, which is not VIP; the malformed date is ignored
            {"member_id": "C", "date": "2012-01-01", "vip": "true"},
            {"member_id": "C", "date": "2013-01-01", "vip": None},
            {"member_id": "C", "date": "2019-01-1", "vip": "true"},
        ],
    )
    assert purchases.count_current_vips(df).first()["vip_members"] == 1
    lapsed = {r["member_id"]: r["last_vip_date"] for r in purchases.vip_lapsed_members(df).collect()}
    assert lapsed == {"A": datetime.date(2010, 1, 1), "C": datetime.date(2012, 1, 1)}
    latest = {r["member_id"]: r["line_id"] for r in purchases.latest_per_member(df).collect()}
    assert latest == {"A": 1, "B": 2, "C": 5}


def test_most_expensive_compares_numbers_not_text(spark):
    df = table(
        spark,
        [
            {"product_id": "330001", "amount": "$999.50"},
            {"product_id": "330002", "amount": "$9985.00"},
            {"product_id": "330003", "amount": "$9985.00"},
            {"product_id": "330004", "amount": "99999.00"},
            {"product_id": "330005", "amount": "$1,000.00"},
        ],
    )
    row = purchases.most_expensive(df).first()
    assert (row["line_id"], row["product_id"], row["amount"]) == (1, "330002", Decimal("9985.00"))


def test_top_countries_breaks_ties_by_country_and_puts_null_last(spark):
    rows = [{"country": c} for c in ["CN"] * 3 + ["US"] * 2 + ["CA"] * 2 + [None] * 2 + ["ca"]]
    got = [tuple(r) for r in purchases.top_countries(table(spark, rows)).collect()]
    assert got == [(1, "CN", 3), (2, "CA", 2), (3, "US", 2)]


def test_segment_is_case_sensitive_and_untrimmed(spark):
    df = table(
        spark,
        [
            {"member_id": "1", "gender": "Female", "country": "CA", "zone": "zone7"},
            {"member_id": "1", "gender": "Female", "country": "CA", "zone": "zone7"},
            {"member_id": "2", "gender": "female", "country": "CA", "zone": "zone7"},
            {"member_id": "3", "gender": "Female", "country": "CA", "zone": "zone7 "},
            {"member_id": None, "gender": "Female", "country": "CA", "zone": "zone7"},
        ],
    )
    segment = {"gender": "Female", "country": "CA", "zone": "zone7"}
    assert purchases.segment_filter(df, **segment).count() == 3
    assert purchases.count_segment_members(df, **segment).first()["members"] == 2


def test_genders_per_member_and_conflicts(spark):
    df = table(
        spark,
        [
            {"member_id": "1", "gender": "Male"},
            {"member_id": "1", "gender": "Female"},
            {"member_id": "1", "gender": "Female"},
            {"member_id": "2", "gender": None},
            {"member_id": "3", "gender": "male"},
            {"member_id": "3", "gender": "Female"},
        ],
    )
    genders = {r["member_id"]: r["genders"] for r in purchases.genders_per_member(df).collect()}
    assert genders == {"1": ["Female", "Male"], "2": [], "3": ["Female", "male"]}
    conflicts = [tuple(r) for r in purchases.members_with_conflicting_gender(df).collect()]
    assert conflicts == [("1", 1, 2)]


def test_approx_members_is_close_to_exact(spark):
    df = spark.range(0, 50000).selectExpr("id AS line_id", "CAST(100000 + id % 20000 AS STRING) AS member_id")
    estimate = purchases.approx_count_members(df).first()["members_estimate"]
    assert abs(estimate - 20000) / 20000 < 0.05


def test_most_expensive_in_text_order(spark):
    df = table(spark, [{"product_id": "330001", "amount": "$999.50"}, {"product_id": "330002", "amount": "$9985.00"}])
    assert purchases.most_expensive(df, lexical=True).first()["product_id"] == "330001"


def test_member_activity_span_uses_strict_dates_only(spark):
    df = table(
        spark,
        [
            {"member_id": "A", "date": "2010-01-01"},
            {"member_id": "A", "date": "2010-03-01"},
            {"member_id": "A", "date": "2011-02-30"},
            {"member_id": "B", "date": "2012-1-1"},
            {"member_id": None, "date": "2012-01-01"},
        ],
    )
    got = [tuple(r) for r in purchases.member_activity_span(df).collect()]
    assert got == [("A", datetime.date(2010, 1, 1), datetime.date(2010, 3, 1), 2, 59)]


def test_latest_per_key_is_generic(spark):
    df = spark.createDataFrame(
        [("k", 1, 5, "a"), ("k", 2, 5, "b"), ("k", None, 9, "c"), ("j", None, 1, "d")],
        "key string, version int, seq bigint, payload string",
    )
    got = sorted(tuple(r) for r in purchases.latest_per_key(df, "key", "version", "seq").collect())
    assert got == [("j", None, 1, "d"), ("k", 2, 5, "b")]


def test_serials_of_several_members(spark):
    df = table(
        spark,
        [
            {"serial": "1", "member_id": "b"},
            {"serial": "1", "member_id": "a"},
            {"serial": "1", "member_id": "a"},
            {"serial": "1 ", "member_id": "c"},
            {"serial": "2", "member_id": "a"},
            {"serial": "2", "member_id": None},
            {"serial": None, "member_id": "a"},
            {"serial": None, "member_id": "b"},
        ],
    )
    assert [tuple(r) for r in purchases.serial_sharing_members(df).collect()] == [("1", ["a", "b"])]


def test_repeated_rows_compare_whole_fields(spark):
    df = table(
        spark,
        [
            {"member_id": "1", "date": "23"},
            {"member_id": "12", "date": "3"},
            {"member_id": "1", "date": "23"},
            {"member_id": None, "date": "1"},
            {"member_id": "1", "date": None},
            {"member_id": "", "date": "1"},
            {"member_id": None, "date": "1"},
            {"member_id": None, "date": "1"},
            {"member_id": "-", "date": "1"},
        ],
    )
    assert sorted(tuple(r) for r in purchases.repeated_rows(df, list(PURCHASE_FIELDS)).collect()) == [(0, 2), (3, 3)]


def test_latest_row_is_one_per_member_even_if_lines_repeat_or_are_missing(spark):
    df = table(
        spark,
        [
            {"member_id": "A", "date": "2012-05-05", "vip": "true"},
            {"member_id": "A", "date": "2012-05-04", "vip": "false"},
            {"member_id": "B", "date": "0001-01-01"},
            {"member_id": "C", "date": "9999-12-31"},
            {"member_id": "D", "date": "0000-02-01"},
            {"member_id": None, "date": "2012-05-05"},
        ],
    )
    twice = df.union(df).union(df.withColumn("line_id", F.lit(None).cast("bigint")))
    latest = sorted((r.member_id, r.line_id, r.date) for r in purchases.latest_per_member(twice).collect())
    assert latest == [("A", 0, "2012-05-05"), ("B", 2, "0001-01-01"), ("C", 3, "9999-12-31"), ("D", 4, "0000-02-01")]
    unnumbered = purchases.latest_per_member(twice.where("line_id IS NULL")).collect()
    assert sorted((r.member_id, r.date) for r in unnumbered) == [(m, d) for m, _, d in latest]
