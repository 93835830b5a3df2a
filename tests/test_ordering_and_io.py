"""Global positions, CSV round trips and the stored purchase table."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tally.operators.ordering import min_after, number_rows, top_k
from tally.sources import export, store
from tally.sources.tables import PURCHASE_COLUMNS


def test_number_rows_matches_a_sorted_enumeration(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 37).alias("k"), F.col("id"), F.concat(F.lit("v"), (F.col("id") * 7 % 101).cast("string")).alias("v")
    )
    got = number_rows(df, [F.col("k").desc(), F.col("v"), F.col("id")], "pos").collect()
    expected = sorted(((r["k"], r["v"], r["id"]) for r in df.collect()), key=lambda t: (-t[0], t[1], t[2]))
    by_pos = sorted((r["pos"], (r["k"], r["v"], r["id"])) for r in got)
    assert [p for p, _ in by_pos] == list(range(1, 5001))
    assert [t for _, t in by_pos] == expected


def test_number_rows_does_not_depend_on_partition_count(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x"))
    expected = {x: x + 1 for x in range(1000)}
    assert {r["x"]: r["p"] for r in number_rows(df, [F.col("x")], "p").collect()} == expected
    for partitions in ("3", "200"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            got = {r["x"]: r["p"] for r in number_rows(df.repartition(5), [F.col("x")], "p").collect()}
            later = {r["x"]: r["m"] for r in min_after(df, [F.col("x")], "x", "m").collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert got == expected
        assert later == {x: (x + 1 if x < 999 else None) for x in range(1000)}


def test_top_k_of_fewer_rows(spark):
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    assert [tuple(r) for r in top_k(df, 3, [F.col("n").desc()]).collect()] == [("a", 1, 1)]


# Made-up purchase-like rows whose values stress CSV quoting; none is real data.
ODD_VALUES = [None, "", " padded ", "a,b", 'say "hi"', "line\nfeed", "carriage\rreturn", "both\r\n", "\\N",
              '""', "x" * 4000, "ｃａ é", 'back\\"slash', "#comment", "trailing\\"]


def test_header_csv_round_trip_is_lossless(spark, tmp_path):
    rows = []
    for i, value in enumerate(ODD_VALUES):
        rows.append(tuple([i] + [value] * 11))
    schema = export.text_schema(list(PURCHASE_COLUMNS), long_columns=("line_id",))
    df = spark.createDataFrame(rows, schema)
    export.write_header_csv(df.repartition(3), str(tmp_path / "csv"))
    back = export.read_header_csv(spark, str(tmp_path / "csv"), schema)
    assert sorted(back.collect(), key=lambda r: r["line_id"]) == sorted(df.collect(), key=lambda r: r["line_id"])


def test_long_partition_is_exported_as_several_csv_files(spark, tmp_path):
    df = spark.range(600_000).selectExpr("id AS line_id", "concat('line', chr(10), id) AS note").coalesce(1)
    schema = export.text_schema(["line_id", "note"], long_columns=("line_id",))
    export.write_header_csv(df, str(tmp_path / "csv"))
    back = export.read_header_csv(spark, str(tmp_path / "csv"), schema)
    assert len(back.inputFiles()) >= 3
    assert back.count() == 600_000 and back.exceptAll(df).count() == 0


def test_stored_table_appends_and_keeps_duplicates(spark, tmp_path):
    target = str(tmp_path / "purchases")
    store.create_purchase_table(spark, target)
    row = (104217, datetime.date(2012, 3, 4), "CA", "Female", "1.2.3.4", Decimal("12.50"), True, 330007, "visa", "1-2", "zone7")
    typed = spark.createDataFrame([row, row], store.PURCHASE_SCHEMA)
    store.append_purchases(typed, target)
    store.append_purchases(typed, target)
    back = store.scan_purchases(spark, target)
    assert back.schema == store.PURCHASE_SCHEMA and back.count() == 4


def test_min_after_matches_a_suffix_scan(spark):
    df = spark.range(0, 3000).select(
        F.format_string("f%05d", F.col("id")).alias("name"), ((F.col("id") * 7919) % 1009).cast("double").alias("v")
    )
    got = {r["name"]: r["later"] for r in min_after(df, [F.col("name")], "v", "later").collect()}
    rows = sorted((r["name"], r["v"]) for r in df.collect())
    expected, smallest = {}, None
    for name, v in reversed(rows):
        expected[name] = smallest
        smallest = v if smallest is None else min(smallest, v)
    assert got == expected


def test_inferred_csv_scan_types_clean_columns(spark, tmp_path):
    # Made-up export rows with clean values in every column.
    rows = [(1, "100042", "2012-03-04", "CA", "$12.50", "true"), (2, "100043", "2013-01-31", "GB", "$999.99", "false")]
    df = spark.createDataFrame(rows, "line_id bigint, member_id string, date string, country string, amount string, vip string")
    export.write_header_csv(df, str(tmp_path / "csv"))
    types = dict(export.read_csv_inferred(spark, str(tmp_path / "csv")).dtypes)
    assert types == {"line_id": "int", "member_id": "int", "date": "date", "country": "string", "amount": "string", "vip": "boolean"}


def test_raw_csv_scan_keeps_text(spark, tmp_path):
    df = spark.createDataFrame([(1, "007", "2012-03-04")], "line_id bigint, code string, day string")
    export.write_header_csv(df, str(tmp_path / "csv"))
    back = export.read_csv_raw(spark, str(tmp_path / "csv"), long_columns=("line_id",))
    assert back.dtypes == [("line_id", "bigint"), ("code", "string"), ("day", "string")]
    assert [tuple(r) for r in back.collect()] == [(1, "007", "2012-03-04")]
