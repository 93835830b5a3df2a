"""Purchase audit queries: the eleven field rules, anomalies, typed storage, CSV.

The ``*_SQL`` constants state each result in plain SQL (DuckDB dialect)
over the tables as views; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.rules import CARD_NAMES, COUNTRY_CODES
from tally.operators import audit, members
from tally.operators.ordering import top_k
from tally.operators.purchases import group_count
from tally.session import fresh_folder
from tally.sources import export, store
from tally.sources.parts import store_output
from tally.sources.tables import PURCHASE_COLUMNS, purchase_rows

# --- equivalent SQL pieces -------------------------------------------------

_OCTET_RE = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# Validity of each field, one SQL predicate per rule, in field order.
RULE_SQL: dict[str, str] = {
    "member_id": "regexp_full_match(member_id, '10[0-9]{4}')",
    "date": (
        "(regexp_matches(date, '^(200[0-9]|201[0-7])-(0[0-9]|1[0-2])-([0-2][0-9]|3[01])') AND NOT "
        "(substr(date, 6, 2) = '02' AND (try_cast(substr(date, 9, 2) AS INTEGER) > 29 OR "
        "(try_cast(substr(date, 9, 2) AS INTEGER) = 29 AND try_cast(substr(date, 1, 4) AS INTEGER) % 4 <> 0))))"
    ),
    "country": "country IN (" + ", ".join(f"'{c}'" for c in COUNTRY_CODES) + ")",
    "gender": "regexp_full_match(gender, '(Male|Female)\\n?')",
    "ip_address": f"regexp_full_match(ip_address, '{_OCTET_RE}(\\.{_OCTET_RE}){{3}}')",
    "amount": "regexp_full_match(amount, '\\$[0-9]{3,4}\\.[0-9]{2}')",
    "vip": "vip IN ('true', 'false')",
    "product_id": "regexp_full_match(product_id, '330[0-9]{3}')",
    "card_type": "regexp_matches(card_type, '^(" + "|".join(CARD_NAMES) + ")')",
    "serial": "regexp_full_match(serial, '[0-9]{3}-[0-9]{2}-[0-9]{4}\\n?')",
    "zone": "regexp_full_match(zone, 'zone[1-7]\\n?')",
}

ALL_RULES_HOLD_SQL = " AND ".join(f"coalesce({p}, false)" for p in RULE_SQL.values())

FAILED_RULES_SQL = (
    "list_filter(["
    + ", ".join(f"CASE WHEN NOT coalesce({p}, false) THEN '{n}' END" for n, p in RULE_SQL.items())
    + "], lambda x: x IS NOT NULL)"
)

_UNSIGNED_AMOUNT = "regexp_replace(amount, '^\\$', '')"

# Typed value of each stored column.
TYPED_SQL: dict[str, str] = {
    "member_id": "CASE WHEN regexp_full_match(member_id, '[+-]?[0-9]+') THEN try_cast(member_id AS INTEGER) END",
    "date": "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END",
    "country": "country",
    "gender": "gender",
    "ip_address": "ip_address",
    "amount": (
        f"CASE WHEN regexp_full_match({_UNSIGNED_AMOUNT}, '[0-9]+(\\.[0-9]{{1,2}})?') "
        f"THEN try_cast({_UNSIGNED_AMOUNT} AS DECIMAL(12,2)) END"
    ),
    "vip": "CASE WHEN vip = 'true' THEN true WHEN vip = 'false' THEN false END",
    "product_id": "CASE WHEN regexp_full_match(product_id, '[+-]?[0-9]+') THEN try_cast(product_id AS INTEGER) END",
    "card_type": "card_type",
    "serial": "serial",
    "zone": "zone",
}

_LIMITS_SQL = {"country": 2, "gender": 6, "ip_address": 15, "card_type": 100, "serial": 12, "zone": 6}


def _violation_sql(column: str) -> str:
    if column == "date":
        return f"CASE WHEN date IS NOT NULL AND ({TYPED_SQL['date']}) IS NULL THEN 'date:type' END"
    if column in _LIMITS_SQL:
        return (
            f"CASE WHEN {column} IS NULL THEN '{column}:null' "
            f"WHEN length({column}) > {_LIMITS_SQL[column]} THEN '{column}:length' END"
        )
    return (
        f"CASE WHEN {column} IS NULL THEN '{column}:null' "
        f"WHEN ({TYPED_SQL[column]}) IS NULL THEN '{column}:type' END"
    )


VIOLATIONS_SQL = (
    "list_filter([" + ", ".join(_violation_sql(c) for c in TYPED_SQL) + "], lambda x: x IS NOT NULL)"
)

CONFORMED_SQL = (
    "SELECT line_id, "
    + ", ".join(f"{expr} AS {c}" for c, expr in TYPED_SQL.items())
    + f", {VIOLATIONS_SQL} AS violations FROM purchase_rows"
)

# --- queries ----------------------------------------------------------------


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the rules it breaks and whether it is valid."""
    return audit.validate_rows(purchase_rows(spark, data_dir))


VALIDATE_ROWS_SQL = f"""
SELECT line_id, {FAILED_RULES_SQL} AS failed_rules, len({FAILED_RULES_SQL}) = 0 AS valid FROM purchase_rows
"""


def find_anomalies(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rows breaking any rule, written as headerless CSV files and read back.

    The export is lossless, so reading it back returns the anomalies without
    scanning and validating the whole table a second time.  Anomalies that an
    earlier run stored in ``output`` are replaced.
    """
    anomalies = audit.find_anomalies(purchase_rows(spark, data_dir))
    stored = store_output(spark, "anomalies", output, lambda path: export.write_delimited_csv(anomalies, path))
    schema = export.text_schema(list(PURCHASE_COLUMNS), long_columns=("line_id",))
    return export.read_delimited_csv(spark, stored, schema)


FIND_ANOMALIES_SQL = f"SELECT * FROM purchase_rows WHERE NOT ({ALL_RULES_HOLD_SQL})"


def count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows breaking at least one rule."""
    return audit.count_anomalies(purchase_rows(spark, data_dir))


COUNT_ANOMALIES_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE NOT ({ALL_RULES_HOLD_SQL})) AS BIGINT) AS anomalies FROM purchase_rows
"""


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each rule, one row per rule."""
    return audit.rule_failure_counts(purchase_rows(spark, data_dir))


RULE_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce({p}, false)) AS BIGINT) AS failing_rows "
    "FROM purchase_rows"
    for n, p in RULE_SQL.items()
)


def conform_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase columns and the constraints each row breaks."""
    return audit.conform_purchases(purchase_rows(spark, data_dir))


CONFORM_PURCHASES_SQL = CONFORMED_SQL


def rules_agree_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing every lenient rule that still cannot be stored."""
    return audit.rules_agree_with_types(purchase_rows(spark, data_dir))


RULES_AGREE_WITH_TYPES_SQL = f"""
SELECT line_id, {VIOLATIONS_SQL} AS failed_casts FROM purchase_rows
WHERE ({ALL_RULES_HOLD_SQL}) AND len({VIOLATIONS_SQL}) > 0
"""


def clean_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three countries counting only rows that pass every rule."""
    counts = group_count(audit.valid_rows(purchase_rows(spark, data_dir)), "country", "purchases")
    return top_k(counts, 3, [F.col("purchases").desc(), F.col("country").asc_nulls_last()]).select(
        "rank", "country", "purchases"
    )


CLEAN_TOP_COUNTRIES_SQL = f"""
SELECT CAST(rnk AS INTEGER) AS rank, country, purchases FROM (
  SELECT country, purchases, row_number() OVER (ORDER BY purchases DESC, country ASC NULLS LAST) AS rnk
  FROM (SELECT country, count(*) AS purchases FROM purchase_rows WHERE {ALL_RULES_HOLD_SQL} GROUP BY country)
) WHERE rnk <= 3
"""


def store_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append storable rows to a new typed purchase table and read it back."""
    target = fresh_folder(spark, "purchases")
    store.create_purchase_table(spark, target)
    store.append_purchases(audit.storable_purchases(purchase_rows(spark, data_dir)), target)
    return store.scan_purchases(spark, target)


STORE_PURCHASES_SQL = (
    "SELECT " + ", ".join(TYPED_SQL) + f" FROM ({CONFORMED_SQL}) WHERE len(violations) = 0"
)


def purchase_csv_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export purchases as header CSV files and read them back as text.

    An export that an earlier run stored in ``output`` is replaced.
    """
    rows = purchase_rows(spark, data_dir)
    stored = store_output(spark, "purchase_csv", output, lambda path: export.write_header_csv(rows, path))
    schema = export.text_schema(list(PURCHASE_COLUMNS), long_columns=("line_id",))
    return export.read_header_csv(spark, stored, schema)


PURCHASE_CSV_ROUNDTRIP_SQL = "SELECT * FROM purchase_rows"


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export purchases as header CSV files and read them back with inferred types."""
    target = fresh_folder(spark, "purchase_csv_inferred")
    export.write_header_csv(purchase_rows(spark, data_dir), target, mode="overwrite")
    return export.read_csv_inferred(spark, target)


def card_type_junk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose card type is a known brand followed by extra text."""
    return audit.card_type_junk_rows(purchase_rows(spark, data_dir))


CARD_TYPE_JUNK_ROWS_SQL = (
    "SELECT line_id, brand, length(card_type) - length(brand) AS trailing_chars FROM ("
    "SELECT line_id, card_type, regexp_extract(card_type, '^("
    + "|".join(sorted(CARD_NAMES, key=len, reverse=True))
    + ")', 1) AS brand FROM purchase_rows) WHERE brand <> '' AND length(card_type) > length(brand)"
)


def anomaly_share_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, rows and the share of them breaking at least one rule."""
    return audit.anomaly_share_by_member(purchase_rows(spark, data_dir))


ANOMALY_SHARE_BY_MEMBER_SQL = f"""
SELECT member_id, count(*) AS rows, CAST(count(*) FILTER (WHERE NOT ({ALL_RULES_HOLD_SQL})) AS BIGINT) AS anomalies,
       count(*) FILTER (WHERE NOT ({ALL_RULES_HOLD_SQL})) / count(*) AS share
FROM purchase_rows WHERE member_id IS NOT NULL GROUP BY member_id
"""


def _invalid(field: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return audit.invalid_rows(purchase_rows(spark, data_dir), field)

    query.__name__ = f"invalid_{field}"
    query.__doc__ = f"Purchase rows whose {field} breaks its audit rule, columns unchanged."
    return query


invalid_member_id = _invalid("member_id")
invalid_date = _invalid("date")
invalid_country = _invalid("country")
invalid_gender = _invalid("gender")
invalid_ip_address = _invalid("ip_address")
invalid_amount = _invalid("amount")
invalid_vip = _invalid("vip")
invalid_product_id = _invalid("product_id")
invalid_card_type = _invalid("card_type")
invalid_serial = _invalid("serial")
invalid_zone = _invalid("zone")

INVALID_MEMBER_ID_SQL = f"SELECT * FROM purchase_rows WHERE NOT coalesce({RULE_SQL['member_id']}, false)"
INVALID_DATE_SQL = f"SELECT * FROM purchase_rows WHERE NOT coalesce({RULE_SQL['date']}, false)"
INVALID_COUNTRY_SQL = f"SELECT * FROM purchase_rows WHERE NOT coalesce({RULE_SQL['country']}, false)"
INVALID_GENDER_SQL = f"SELECT * FROM purchase_rows WHERE NOT coalesce({RULE_SQL['gender']}, false)"
INVALID_IP_ADDRESS_SQL = f"SELECT * FROM purchase_rows WHERE NOT coalesce({RULE_SQL['ip_address']}, false)"
INVALID_AMOUNT_SQL = f"SELECT * FROM purchase_rows WHERE NOT coalesce({RULE_SQL['amount']}, false)"
INVALID_VIP_SQL = f"SELECT * FROM purchase_rows WHERE NOT coalesce({RULE_SQL['vip']}, false)"
INVALID_PRODUCT_ID_SQL = f"SELECT * FROM purchase_rows WHERE NOT coalesce({RULE_SQL['product_id']}, false)"
INVALID_CARD_TYPE_SQL = f"SELECT * FROM purchase_rows WHERE NOT coalesce({RULE_SQL['card_type']}, false)"
INVALID_SERIAL_SQL = f"SELECT * FROM purchase_rows WHERE NOT coalesce({RULE_SQL['serial']}, false)"
INVALID_ZONE_SQL = f"SELECT * FROM purchase_rows WHERE NOT coalesce({RULE_SQL['zone']}, false)"


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per month and country, over the rows that can be stored."""
    return audit.monthly_revenue(purchase_rows(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, country, count(*) AS purchases,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM ({CONFORMED_SQL}) WHERE len(violations) = 0 GROUP BY ALL
"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by month, country and card type, with the subtotals of every combination."""
    return audit.revenue_cube(purchase_rows(spark, data_dir))


REVENUE_CUBE_SQL = f"""
SELECT grouping(month) = 1 AS all_months, month, grouping(country) = 1 AS all_countries, country,
       grouping(card_type) = 1 AS all_card_types, card_type,
       count(*) AS purchases, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM ({CONFORMED_SQL}) WHERE len(violations) = 0)
GROUP BY CUBE (month, country, card_type) HAVING count(*) > 0
"""


def member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members by first month who buy again in each later month."""
    return members.retention(purchase_rows(spark, data_dir))


MEMBER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT member_id, CAST(date_trunc('month', date) AS DATE) AS month
  FROM ({CONFORMED_SQL}) WHERE len(violations) = 0 AND date IS NOT NULL
), started AS (SELECT *, min(month) OVER (PARTITION BY member_id) AS first_month FROM active)
SELECT first_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS months_later, count(*) AS members
FROM started GROUP BY ALL
"""


def column_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patterns of the values in each purchase column, to find format rules and odd values."""
    rows = purchase_rows(spark, data_dir)
    counts = spark.read.parquet(store_output(spark, "pattern_counts", None, audit.pattern_counts(rows).write.parquet))
    lines = store_output(spark, "pattern_lines", None, counts.select("line_id").write.parquet)
    return audit.column_patterns(rows, counts, spark.read.parquet(lines))
