"""Purchase questions as ready-made queries over a data folder.

Each query takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same result in plain SQL over the tables as
views (DuckDB dialect); the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import purchases as ops
from tally.operators.sketches import shared_members
from tally.sources.parts import store_output
from tally.sources.tables import PURCHASE_FIELDS, purchase_rows

SEGMENT = {"gender": "Female", "country": "CA", "zone": "zone7"}
"""The customer segment of the segment queries: female buyers in Canada, zone 7."""

# A strict date: exactly yyyy-MM-dd naming a real calendar day.
STRICT_DATE_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_cast(date AS DATE) END"
)


def count_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct members."""
    return ops.count_members(purchase_rows(spark, data_dir))


COUNT_MEMBERS_SQL = """
SELECT CAST(count(DISTINCT member_id) + max(CASE WHEN member_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS members
FROM purchase_rows
"""


def first_purchase_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest strict purchase date."""
    return ops.first_purchase_date(purchase_rows(spark, data_dir))


FIRST_PURCHASE_DATE_SQL = f"SELECT min({STRICT_DATE_SQL}) AS first_date FROM purchase_rows"


def distinct_card_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct card types."""
    return ops.distinct_values(purchase_rows(spark, data_dir), "card_type")


DISTINCT_CARD_TYPES_SQL = "SELECT DISTINCT card_type FROM purchase_rows"


def count_current_vips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose latest purchase is VIP."""
    return ops.count_current_vips(purchase_rows(spark, data_dir))


LATEST_ROWS_SQL = f"""
SELECT * EXCLUDE (d) FROM (
  SELECT *, {STRICT_DATE_SQL} AS d,
         row_number() OVER (PARTITION BY member_id ORDER BY {STRICT_DATE_SQL} DESC, line_id) AS rn
  FROM purchase_rows
  WHERE member_id IS NOT NULL AND {STRICT_DATE_SQL} IS NOT NULL
) WHERE rn = 1
"""

COUNT_CURRENT_VIPS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE vip = 'true') AS BIGINT) AS vip_members FROM ({LATEST_ROWS_SQL})
"""


def count_segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct female members buying in Canada in zone 7."""
    return ops.count_segment_members(purchase_rows(spark, data_dir), **SEGMENT)


COUNT_SEGMENT_MEMBERS_SQL = """
SELECT CAST(count(DISTINCT member_id) + coalesce(max(CASE WHEN member_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
       AS members
FROM purchase_rows WHERE gender = 'Female' AND country = 'CA' AND zone = 'zone7'
"""


def segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the customer segment, unchanged."""
    return ops.segment_filter(purchase_rows(spark, data_dir), **SEGMENT)


SEGMENT_ROWS_SQL = """
SELECT * FROM purchase_rows WHERE gender = 'Female' AND country = 'CA' AND zone = 'zone7'
"""


def most_expensive_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and amount of the most expensive purchase."""
    return ops.most_expensive(purchase_rows(spark, data_dir))


MOST_EXPENSIVE_PURCHASE_SQL = """
SELECT line_id, product_id, CAST(substr(amount, 2) AS DECIMAL(12,2)) AS amount
FROM purchase_rows
WHERE regexp_full_match(amount, '\\$[0-9]+\\.[0-9]{2}') AND length(amount) <= 14
ORDER BY CAST(substr(amount, 2) AS DECIMAL(12,2)) DESC, line_id
LIMIT 1
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three countries with the most purchase rows."""
    return ops.top_countries(purchase_rows(spark, data_dir), 3)


TOP_COUNTRIES_SQL = """
SELECT CAST(rnk AS INTEGER) AS rank, country, purchases FROM (
  SELECT country, purchases,
         row_number() OVER (ORDER BY purchases DESC, country ASC NULLS LAST) AS rnk
  FROM (SELECT country, count(*) AS purchases FROM purchase_rows GROUP BY country)
) WHERE rnk <= 3
"""


def purchases_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per country."""
    return ops.group_count(purchase_rows(spark, data_dir), "country", "purchases")


PURCHASES_PER_COUNTRY_SQL = "SELECT country, count(*) AS purchases FROM purchase_rows GROUP BY country"


def latest_purchase_per_member(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each member's newest row, written as the current-member table and read back.

    A table that an earlier run stored in ``output`` is replaced.
    """
    rows = purchase_rows(spark, data_dir)
    keys = store_output(spark, "newest_keys", None, ops.newest_keys(rows).write.parquet)
    latest = ops.latest_per_member(rows, newest=spark.read.parquet(keys))
    return spark.read.parquet(store_output(spark, "current_members", output, latest.write.parquet))


LATEST_PURCHASE_PER_MEMBER_SQL = f"SELECT * EXCLUDE (rn) FROM ({LATEST_ROWS_SQL})"


def vip_lapsed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who were VIP once but are not VIP on their latest purchase."""
    return ops.vip_lapsed_members(purchase_rows(spark, data_dir))


VIP_LAPSED_MEMBERS_SQL = f"""
WITH latest AS ({LATEST_ROWS_SQL}),
vip_dates AS (
  SELECT member_id, max({STRICT_DATE_SQL}) AS last_vip_date FROM purchase_rows
  WHERE member_id IS NOT NULL AND {STRICT_DATE_SQL} IS NOT NULL AND vip = 'true'
  GROUP BY member_id
)
SELECT v.member_id, v.last_vip_date FROM vip_dates v JOIN latest l USING (member_id)
WHERE l.vip IS DISTINCT FROM 'true'
"""


def genders_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted set of genders recorded per member."""
    return ops.genders_per_member(purchase_rows(spark, data_dir))


GENDERS_PER_MEMBER_SQL = """
SELECT member_id, list_sort(coalesce(list(DISTINCT gender) FILTER (WHERE gender IS NOT NULL), [])) AS genders
FROM purchase_rows WHERE member_id IS NOT NULL GROUP BY member_id
"""


def members_with_conflicting_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members recorded as both Male and Female."""
    return ops.members_with_conflicting_gender(purchase_rows(spark, data_dir))


MEMBERS_WITH_CONFLICTING_GENDER_SQL = """
SELECT member_id,
       CAST(count(*) FILTER (WHERE gender = 'Male') AS BIGINT) AS male_rows,
       CAST(count(*) FILTER (WHERE gender = 'Female') AS BIGINT) AS female_rows
FROM purchase_rows WHERE member_id IS NOT NULL
GROUP BY member_id
HAVING count(*) FILTER (WHERE gender = 'Male') > 0 AND count(*) FILTER (WHERE gender = 'Female') > 0
"""


def approx_count_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct members, within a few percent, at sketch cost."""
    return ops.approx_count_members(purchase_rows(spark, data_dir))


def duplicate_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that repeat another line's eleven fields, one row per set of copies."""
    return ops.repeated_rows(purchase_rows(spark, data_dir), list(PURCHASE_FIELDS))


DUPLICATE_PURCHASE_GROUPS_SQL = f"""
SELECT min(line_id) AS first_line_id, count(*) AS copies FROM purchase_rows
GROUP BY {", ".join(PURCHASE_FIELDS)} HAVING count(*) > 1
"""


def members_with_several_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members recorded in more than one country, with their countries."""
    return ops.members_with_several_countries(purchase_rows(spark, data_dir))


MEMBERS_WITH_SEVERAL_COUNTRIES_SQL = """
SELECT member_id, list_sort(list(country)) AS countries, CAST(sum(n) AS BIGINT) AS rows FROM (
  SELECT member_id, country, count(*) AS n FROM purchase_rows
  WHERE member_id IS NOT NULL AND country IS NOT NULL GROUP BY member_id, country
) GROUP BY member_id HAVING count(*) > 1
"""


def member_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase date per member, with the days between them."""
    return ops.member_activity_span(purchase_rows(spark, data_dir))


MEMBER_ACTIVITY_SPAN_SQL = f"""
SELECT member_id, min(d) AS first_date, max(d) AS last_date, count(*) AS rows,
       CAST(max(d) - min(d) AS INTEGER) AS active_days
FROM (SELECT member_id, {STRICT_DATE_SQL} AS d FROM purchase_rows)
WHERE member_id IS NOT NULL AND d IS NOT NULL GROUP BY member_id
"""


def serial_sharing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serial numbers recorded for more than one member, though a serial belongs to one."""
    return ops.serial_sharing_members(purchase_rows(spark, data_dir))


SERIAL_SHARING_MEMBERS_SQL = """
SELECT serial, list_sort(list(DISTINCT member_id)) AS member_ids FROM purchase_rows
WHERE serial IS NOT NULL AND member_id IS NOT NULL GROUP BY serial HAVING count(DISTINCT member_id) > 1
"""


def shared_members_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of members that bought in both of two countries, for every pair."""
    return shared_members(purchase_rows(spark, data_dir))
