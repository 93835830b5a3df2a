"""Request feed: client lines, gatekeeper verdicts, routing and decoding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import LongType, StringType, StructField, StructType

from pyspark.sql import functions as F

from tally.operators import requests
from tally.operators.delimited import WHITESPACE_RUN, count_distinct_field, first_fields, project_fields
from tally.sources.tables import PURCHASE_FIELDS

# Request lines made up for the tests.
GOOD = "INSERT,104217,2012-03-04,CA,Female,192.0.2.7,1234.50,true,330007,visa,123-45-6789,zone7"

LINES = [
    GOOD,  # 0 stored
    "SELECT",  # 1 read
    "SELECT,x",  # 2 bad arity
    "DELETE,x",  # 3 bad type
    "insert" + GOOD[6:],  # 4 lower-case verb
    "",  # 5 empty line
    "   ",  # 6 blank line
    GOOD.replace("visa", '"visa,gold"'),  # 7 quoted comma -> 13 fields
    GOOD[: GOOD.rindex(",") + 1],  # 8 empty last field -> zone NULL
    GOOD.replace("visa", "INSERT"),  # 9 INSERT inside a field, still ok
    GOOD.replace(",CA,", ",CAN,"),  # 10 over-long country
    "SELECT\r",  # 11 carriage return
    GOOD.replace("1234.50", "$1234.50"),  # 12 amount keeps its dollar sign
    ",".join(GOOD.split(",")[:11]),  # 13 ten fields
]


def feed(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "line_id bigint, value string")


def test_gate_verdicts(spark):
    got = {r["line_id"]: (r["verb"], r["verdict"]) for r in requests.gate_requests(feed(spark)).collect()}
    assert got[0] == ("INSERT", "ok") and got[1] == ("SELECT", "ok")
    assert got[2][1] == "bad_arity" and got[3][1] == "bad_type" and got[4][1] == "bad_type"
    assert got[5] == ("", "bad_type") and got[6][1] == "bad_type" and got[7][1] == "bad_arity"
    assert got[8][1] == "ok" and got[9][1] == "ok" and got[11][1] == "bad_type" and got[13][1] == "bad_arity"


def test_route_maps_fields_and_leaves_reads_empty(spark):
    routed = {r["line_id"]: r for r in requests.route_requests(feed(spark)).collect()}
    assert set(routed) == {0, 1, 8, 9, 10, 12}
    assert routed[1]["kind"] == "read" and all(routed[1][c] is None for c in PURCHASE_FIELDS)
    assert routed[0]["kind"] == "write" and routed[0]["card_type"] == "visa" and routed[0]["amount"] == "1234.50"
    assert routed[8]["zone"] is None and routed[9]["card_type"] == "INSERT"


def test_decoded_outcomes_partition_the_feed(spark):
    decoded = requests.decode_requests(feed(spark))
    outcome = {r["line_id"]: r["outcome"] for r in decoded.collect()}
    assert outcome[0] == "stored" and outcome[1] == "read" and outcome[12] == "stored"
    assert outcome[8] == "bad_record" and outcome[10] == "bad_record"
    stored = requests.stored_rows(decoded)
    quarantined = requests.quarantined_rows(decoded)
    reads = decoded.where("outcome = 'read'").count()
    assert stored.count() + quarantined.count() + reads == len(LINES)
    reasons = {r["line_id"]: (r["reason"], r["violations"]) for r in quarantined.collect()}
    assert reasons[8] == ("bad_record", ["zone:null"]) and reasons[10] == ("bad_record", ["country:length"])
    assert reasons[3] == ("bad_type", []) and reasons[2] == ("bad_arity", [])
    amounts = {r["line_id"]: r["amount"] for r in stored.collect()}
    assert amounts == {0: Decimal("1234.50"), 9: Decimal("1234.50"), 12: Decimal("1234.50")}


def test_client_feed_strips_dollars_and_trailing_space(spark):
    schema = StructType([StructField("line_id", LongType())] + [StructField(c, StringType()) for c in PURCHASE_FIELDS])
    row = ["104217", "2012-03-04", "CA", "Female", "1.2.3.4", "$1,234.50", "true", "330007", "visa", "1-2", "zone7 \t\r\n"]
    nulls = [None] * 11
    df = spark.createDataFrame([tuple([0] + row), tuple([1] + nulls)], schema)
    got = {r["line_id"]: r["value"] for r in requests.to_requests(df).collect()}
    assert got[0] == "INSERT,104217,2012-03-04,CA,Female,1.2.3.4,1,234.50,true,330007,visa,1-2,zone7"
    assert got[1] == "INSERT," + "," * 10


def test_first_fields(spark):
    df = spark.createDataFrame([("INSERT,a",), ("insert",), (" INSERT,b",), ("",), ("INSERT,c",)], "value string")
    assert sorted(r[0] for r in first_fields(df).distinct().collect()) == ["", " INSERT", "INSERT", "insert"]


def test_project_fields_by_position(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ("x",), ("  one  two\tthree",)], "value string")
    got = [tuple(r) for r in project_fields(df, {"first": 0, "third": 2}).collect()]
    assert got == [("a", "c\""), ("x", None), ("  one  two\tthree", None)]
    spaced = [tuple(r) for r in project_fields(df, {"second": 1}, sep=WHITESPACE_RUN).collect()]
    assert spaced == [(None,), (None,), ("two",)]


def test_export_file_lines_become_the_insert_feed(spark):
    header = "member_id,date,country,gender,ip_address,amount,vip,product_id,card_type,serial,zone"
    # Made-up export lines; the header repeats where two export files were joined.
    lines = [header, "104217,2012-03-04,CA,Female,1.2.3.4,$1234.50,true,330007,visa,123-45-6789,zone7 \r",
             header, "104218,2012-03-05,GB,Male,1.2.3.5,$99.00,false,330008,jcb,123-45-6780,zone1"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r["value"] for r in requests.file_to_requests(df, header).collect()]
    assert got == [
        "INSERT,104217,2012-03-04,CA,Female,1.2.3.4,1234.50,true,330007,visa,123-45-6789,zone7",
        "INSERT,104218,2012-03-05,GB,Male,1.2.3.5,99.00,false,330008,jcb,123-45-6780,zone1",
    ]
    assert requests.gate_requests(requests.file_to_requests(df, header).withColumn("line_id", F.lit(1))).where(
        "verdict = 'ok'"
    ).count() == 2


def test_count_distinct_field_by_position(spark):
    df = spark.createDataFrame([("a,x",), ("b,x",), ("c",), ("d,y",)], "value string")
    assert count_distinct_field(df, 0).first()["distinct_fields"] == 4
    assert count_distinct_field(df, 1).first()["distinct_fields"] == 3
