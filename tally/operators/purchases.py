"""Business questions over purchase rows.

All operators take the raw purchase table (``line_id`` plus eleven text
fields) and compare values as exact text unless they say otherwise.  They
are single aggregations that Spark runs with a map-side partial step, so a
member or country holding a large share of the rows is combined on every
executor before anything is shuffled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.conform import to_amount, to_strict_date
from tally.operators.ordering import top_k


def count_distinct_values(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Number of distinct values of ``column``; NULL counts as one more value.

    ``count(DISTINCT x)`` skips NULL, so a NULL flag is added.  Spark plans the
    distinct count as a two-step aggregation: values are de-duplicated on
    each executor first, then per hash partition.
    """
    value = F.col(column)
    return df.agg(
        (F.count_distinct(value) + F.max(value.isNull().cast("int")).cast("bigint")).alias(alias)
    ).select(F.coalesce(F.col(alias), F.lit(0)).cast("bigint").alias(alias))


def count_members(df: DataFrame) -> DataFrame:
    """Distinct ``member_id`` values, compared as exact text."""
    return count_distinct_values(df, "member_id", "members")


def first_purchase_date(df: DataFrame) -> DataFrame:
    """The earliest strict ``yyyy-MM-dd`` calendar date.

    Malformed dates, impossible days and NULL are skipped; no counted date
    gives NULL.
    """
    return df.agg(F.min(to_strict_date(F.col("date"))).alias("first_date"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Every distinct value of one column, as exact text."""
    return df.select(column).distinct()


def segment_filter(df: DataFrame, **equals: str) -> DataFrame:
    """Rows whose columns equal all given values; case-sensitive, NULL never matches."""
    condition = F.lit(True)
    for column, value in equals.items():
        condition = condition & (F.col(column) == F.lit(value))
    return df.filter(condition)


def count_segment_members(df: DataFrame, **equals: str) -> DataFrame:
    """Distinct members among the rows of one segment."""
    return count_members(segment_filter(df, **equals))


def strict_dated(df: DataFrame) -> DataFrame:
    """Rows with a member and a strict calendar date, with ``purchase_date`` added."""
    return df.where(F.col("member_id").isNotNull()).withColumn(
        "purchase_date", to_strict_date(F.col("date"))
    ).where(F.col("purchase_date").isNotNull())


def _newest_first_key() -> Column:
    """Orders a member's rows: greatest date first, then lowest ``line_id``.

    Date and line are packed into the digits of one number, greatest for the newest row.
    Spark takes the greatest number in a hash aggregation, while ``max_by`` on a struct
    would sort every partition first.
    """
    day = (F.unix_date("purchase_date") + 1_000_000).cast("decimal(8,0)")
    line = F.coalesce(F.lit(2**63 - 1).cast("decimal(20,0)") - F.col("line_id"), F.lit(-1)) + 1
    return (day * F.lit(Decimal(10**20)) + line.cast("decimal(20,0)")).cast("decimal(29,0)")


def latest_per_key(df: DataFrame, key: str, order: str, tiebreak: str, columns: list[str] | None = None) -> DataFrame:
    """Each key's row with the greatest ``order``, ties to the lowest ``tiebreak``.

    Rows with a NULL ``order`` never win over rows with one.  ``max_by`` in
    a ``groupBy`` keeps one candidate per key on every executor before the
    shuffle.  ``tiebreak`` must be numeric.
    """
    columns = columns or list(df.columns)
    ranking = F.struct(F.col(order).isNotNull(), F.col(order), (-F.col(tiebreak)).alias("neg_tiebreak"))
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(key)
        .agg(F.max_by(payload, ranking).alias("latest"))
        .select(*[F.col("latest")[c].alias(c) for c in columns])
    )


def newest_keys(df: DataFrame) -> DataFrame:
    """``member_id``, ``date`` text and ``line_id`` of each member's newest row."""
    newest = strict_dated(df).groupBy("member_id").agg(F.max(_newest_first_key()).alias("key"))
    day = F.floor(F.col("key") / F.lit(Decimal(10**20))).cast("int") - 1_000_000
    line = F.col("key") % F.lit(Decimal(10**20))
    return newest.select(
        "member_id",
        F.date_from_unix_date(day).cast("string").alias("date"),
        F.when(line > 0, F.lit(Decimal(2**63)) - line).cast("bigint").alias("line_id"),
    )


def latest_per_member(
    df: DataFrame, columns: list[str] | None = None, newest: DataFrame | None = None
) -> DataFrame:
    """Each member's newest row: greatest strict date, ties to the lowest ``line_id``.

    A hash aggregation finds each member's newest date and line, and only rows
    that match them go on to ``max_by``, which sorts whole rows and settles
    repeated line ids.  A member with a huge share of the rows costs no more
    than any other.

    ``newest`` is the result of :func:`newest_keys`, if it is stored already.
    Spark then knows its size and need not shuffle the rows when it is small.
    """
    columns = columns or [c for c in df.columns]
    newest = newest_keys(df) if newest is None else newest
    same_row = (
        (F.col("row.member_id") == F.col("newest.member_id"))
        & (F.col("row.date") == F.col("newest.date"))
        & F.col("row.line_id").eqNullSafe(F.col("newest.line_id"))
    )
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        df.alias("row")
        .join(newest.alias("newest"), same_row, "left_semi")
        .groupBy("member_id")
        .agg(F.max_by(payload, F.col("date")).alias("latest"))
        .select(*[F.col("latest")[c].alias(c) for c in columns])
    )


def _latest_is_vip() -> Column:
    """Whether a member's newest row has ``vip`` exactly ``true``, as an aggregate.

    The VIP flag is the last digit of the number that orders the rows.
    """
    vip = F.coalesce(F.col("vip") == "true", F.lit(False)).cast("int")
    return F.max((_newest_first_key() * 10 + vip).cast("decimal(38,0)")) % 10 == 1


def count_current_vips(df: DataFrame) -> DataFrame:
    """Members whose latest row has ``vip`` exactly ``true``."""
    latest = strict_dated(df).groupBy("member_id").agg(_latest_is_vip().alias("vip"))
    return latest.agg(F.count_if("vip").cast("bigint").alias("vip_members")).select(
        F.coalesce(F.col("vip_members"), F.lit(0)).cast("bigint").alias("vip_members")
    )


def vip_lapsed_members(df: DataFrame) -> DataFrame:
    """Members VIP on some purchase but not on their latest one.

    ``last_vip_date`` is the latest strict date of a VIP row.  One aggregation
    computes both the latest status and the last VIP date.
    """
    is_vip = F.col("vip") == "true"
    per_member = (
        strict_dated(df)
        .groupBy("member_id")
        .agg(
            _latest_is_vip().alias("latest_vip"),
            F.max(F.when(is_vip, F.col("purchase_date"))).alias("last_vip_date"),
        )
    )
    return per_member.where(F.col("last_vip_date").isNotNull() & ~F.col("latest_vip")).select(
        "member_id", "last_vip_date"
    )


def most_expensive(df: DataFrame, lexical: bool = False) -> DataFrame:
    """The row with the highest amount, ties to the lowest ``line_id``.

    Amounts must be ``$``, digits, ``.`` and two digits, and compare as
    numbers, so ``$9985.00`` beats ``$999.50``; ``lexical=True`` compares the
    amount text instead, as a plain sort of the text column does.  ``max_by``
    keeps one candidate per partition; nothing is sorted.
    """
    amount = F.when(F.col("amount").rlike(r"\A\$[0-9]+\.[0-9]{2}\z"), to_amount(F.col("amount")))
    counted = df.select("line_id", "product_id", "amount", amount.alias("value")).where(F.col("value").isNotNull())
    order = F.col("amount") if lexical else F.col("value")
    counted = counted.select("line_id", "product_id", F.col("value").alias("amount"), order.alias("order"))
    key = F.struct(F.col("order"), (-F.col("line_id")).alias("neg_line_id"))
    best = counted.agg(F.max_by(F.struct("line_id", "product_id", "amount"), key).alias("best"))
    return best.where(F.col("best").isNotNull()).select(
        F.col("best.line_id").alias("line_id"),
        F.col("best.product_id").alias("product_id"),
        F.col("best.amount").cast("decimal(12,2)").alias("amount"),
    )


def group_count(df: DataFrame, key: str, alias: str = "count") -> DataFrame:
    """Rows per distinct value of ``key`` (NULL is one group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def top_countries(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` countries with the most rows, ranked.

    Ties go to the country first in binary order, NULL last.  The counts
    are combined per partition; only ``k`` rows per partition reach the
    final ordering.
    """
    counts = group_count(df, "country", "purchases")
    return top_k(counts, k, [F.col("purchases").desc(), F.col("country").asc_nulls_last()]).select(
        "rank", "country", "purchases"
    )


def values_per_key(df: DataFrame, key: str, column: str, alias: str) -> DataFrame:
    """The sorted set of distinct non-NULL values of ``column`` per ``key``.

    Values are de-duplicated per key before they are gathered, so a key's
    list grows with its distinct values only, never with its row count.
    """
    distinct_pairs = df.where(F.col(key).isNotNull()).select(key, column).distinct()
    return distinct_pairs.groupBy(key).agg(
        F.sort_array(F.collect_list(F.col(column))).alias(alias)
    )


def genders_per_member(df: DataFrame) -> DataFrame:
    """Distinct genders recorded per member, sorted; empty when all are NULL."""
    return values_per_key(df, "member_id", "gender", "genders")


def members_with_conflicting_gender(df: DataFrame) -> DataFrame:
    """Members with at least one ``Male`` row and one ``Female`` row."""
    counts = (
        df.where(F.col("member_id").isNotNull() & F.col("gender").isin("Male", "Female"))
        .groupBy("member_id")
        .agg(
            F.count_if(F.col("gender") == "Male").cast("bigint").alias("male_rows"),
            F.count_if(F.col("gender") == "Female").cast("bigint").alias("female_rows"),
        )
    )
    return counts.where((F.col("male_rows") > 0) & (F.col("female_rows") > 0))


def approx_count_members(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL members.

    The sketch is merged across partitions; memory per task is a few
    kilobytes whatever the table size.
    """
    return df.agg(
        F.approx_count_distinct("member_id", rsd=relative_error).cast("double").alias("members_estimate")
    )


def _same_text_digest(fields: list[str]) -> Column:
    """SHA-256 of all fields, equal for rows whose fields are equal as exact text (NULLs equal).

    Each text is preceded by its length, so no two different rows give the same input.
    """
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in fields]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def repeated_rows(df: DataFrame, fields: list[str], key: str = "line_id") -> DataFrame:
    """Sets of rows with identical text ``fields`` (NULLs equal) and more than one row.

    One row per set: ``first_<key>`` (the lowest key) and ``copies`` (rows in
    the set).  Rows are compared by a digest of their fields and dealt out in
    even shares first, so a task's memory depends neither on the length of the
    texts nor on the size of the files read.  Each share combines its copies
    before they are gathered, even of a set holding most of the table.
    """
    digests = df.select(_same_text_digest(fields).alias("digest"), key).repartition("digest", key)
    groups = digests.groupBy("digest").agg(F.min(key).alias(f"first_{key}"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(f"first_{key}", "copies")


def member_activity_span(df: DataFrame) -> DataFrame:
    """Per member with a strict date: first and last purchase date, the days
    between them and the rows with a strict date."""
    spans = strict_dated(df).groupBy("member_id").agg(
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    )
    return spans.withColumn("active_days", F.datediff("last_date", "first_date"))


def members_with_several_countries(df: DataFrame) -> DataFrame:
    """Members recorded in more than one country.

    ``countries`` is the sorted list of distinct non-NULL country texts and
    ``rows`` the member's rows with a country.  Rows are first counted per
    (member, country) pair with a partial aggregation, so the lists grow
    with distinct countries only.
    """
    pairs = (
        df.where(F.col("member_id").isNotNull() & F.col("country").isNotNull())
        .groupBy("member_id", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    members = pairs.groupBy("member_id").agg(
        F.sort_array(F.collect_list("country")).alias("countries"), F.sum("n").cast("bigint").alias("rows")
    )
    return members.where(F.size("countries") > 1)


def serial_sharing_members(df: DataFrame) -> DataFrame:
    """Serial numbers recorded for more than one member, with those members in order."""
    known = df.where(F.col("serial").isNotNull() & F.col("member_id").isNotNull())
    return values_per_key(known, "serial", "member_id", "member_ids").where(F.size("member_ids") > 1)
