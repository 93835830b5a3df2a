"""Rule-driven audit of raw purchase rows, and conformance to the stored schema.

Every operator here is a projection or a filter over the raw rows: no
shuffle, one pass, and a malformed value never stops the job.  Rules are
passed as ``{name: Column}``; by default the eleven field rules of
:mod:`tally.functions.rules`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import conform
from tally.functions.rules import CARD_NAMES, audit_rules, rule
from tally.sources.tables import PURCHASE_FIELDS


def failed_rules(rules: dict[str, Column] | None = None) -> Column:
    """``array<string>`` naming the broken rules, in rule order, without repeats."""
    rules = rules or audit_rules()
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in rules.items()]))


def validate_rows(raw: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """``line_id``, the rules each row breaks, and whether it passes all of them."""
    failed = failed_rules(rules)
    return raw.select("line_id", failed.alias("failed_rules")).withColumn(
        "valid", F.size("failed_rules") == 0
    )


def all_rules_hold(rules: dict[str, Column] | None = None) -> Column:
    rules = rules or audit_rules()
    condition = F.lit(True)
    for ok in rules.values():
        condition = condition & ok
    return condition


def find_anomalies(raw: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Each row that breaks at least one rule, once, with its columns unchanged."""
    return raw.where(~all_rules_hold(rules))


def valid_rows(raw: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """The rows that pass every rule."""
    return raw.where(all_rules_hold(rules))


def count_anomalies(raw: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Number of rows breaking at least one rule; a row counts once."""
    return raw.agg(F.count_if(~all_rules_hold(rules)).cast("bigint").alias("anomalies")).select(
        F.coalesce(F.col("anomalies"), F.lit(0)).cast("bigint").alias("anomalies")
    )


def invalid_rows(raw: DataFrame, field: str) -> DataFrame:
    """Rows whose ``field`` breaks its rule, columns unchanged."""
    return raw.where(~rule(field))


def rule_failure_counts(raw: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """One row per rule with the number of rows breaking it (0 included).

    All counts come from one aggregation over the table; the eleven
    results are then unpivoted into rows.
    """
    rules = rules or audit_rules()
    counts = raw.agg(*[F.count_if(~ok).cast("bigint").alias(f"n{i}") for i, ok in enumerate(rules.values())])
    pairs = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.coalesce(F.col(f"n{i}"), F.lit(0)).alias("failing_rows"))
          for i, name in enumerate(rules)]
    )
    return counts.select(F.inline(pairs))


def conform_purchases(raw: DataFrame) -> DataFrame:
    """``line_id``, the eleven typed columns and the constraints each row breaks."""
    return raw.select("line_id", *conform.typed_columns(), conform.violations().alias("violations"))


def storable_purchases(raw: DataFrame) -> DataFrame:
    """The typed eleven columns of rows with no violations."""
    conformed = conform_purchases(raw)
    return conformed.where(F.size("violations") == 0).select(*PURCHASE_FIELDS)


def rules_agree_with_types(raw: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Rows that pass every lenient rule but cannot be stored under the typed schema."""
    passing = valid_rows(raw, rules)
    return passing.select("line_id", conform.violations().alias("failed_casts")).where(
        F.size("failed_casts") > 0
    )


def card_type_junk_rows(raw: DataFrame) -> DataFrame:
    """Rows whose card type starts with a known brand but carries more text.

    ``brand`` is the longest known name the value starts with (so
    ``visa-electron`` wins over ``visa``) and ``trailing_chars`` the length
    of the rest.  Such rows pass the lenient card rule; their tails are
    usually pieces of broken export lines.
    """
    names = sorted(CARD_NAMES, key=len, reverse=True)
    pattern = r"\A(" + "|".join(names) + ")"
    brand = F.regexp_extract(F.col("card_type"), pattern, 1)
    with_brand = raw.select("line_id", "card_type", brand.alias("brand")).where(F.col("brand") != "")
    trailing = F.length("card_type") - F.length("brand")
    return with_brand.where(trailing > 0).select("line_id", "brand", trailing.alias("trailing_chars"))


def anomaly_share_by_member(raw: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Per member: rows, rows breaking at least one rule, and their share."""
    broken = ~all_rules_hold(rules)
    per_member = raw.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(broken).cast("bigint").alias("anomalies")
    )
    return per_member.withColumn("share", F.col("anomalies") / F.col("rows"))


def monthly_revenue(raw: DataFrame) -> DataFrame:
    """Purchases and exact revenue of the storable rows per calendar month and country."""
    month = F.trunc("date", "month").alias("month")
    return storable_purchases(raw).groupBy(month, "country").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("decimal(22,2)").alias("revenue")
    )


def revenue_cube(raw: DataFrame) -> DataFrame:
    """Purchases and exact revenue per month, country and card type, with all subtotals.

    ``all_months``, ``all_countries`` and ``all_card_types`` tell a subtotal from a missing
    value.  Rows are added up to one per cell first, so only cells are copied for the eight
    kinds of subtotal.
    """
    axes = {"month": "all_months", "country": "all_countries", "card_type": "all_card_types"}
    cells = storable_purchases(raw).groupBy(F.trunc("date", "month").alias("month"), "country", "card_type").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue")
    )
    summed = cells.cube(*axes).agg(
        *[(F.grouping(axis) == 1).alias(name) for axis, name in axes.items()],
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    order = [column for axis, name in axes.items() for column in (name, axis)]
    return summed.where("purchases > 0").select(*order, "purchases", "revenue")


def _cells(raw: DataFrame) -> DataFrame:
    """One row per purchase and column: ``line_id``, ``column_name``, ``value`` and its ``pattern``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in PURCHASE_FIELDS])
    pattern = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]", "9"), "[A-Z]", "A"), "[a-z]", "a")
    return raw.select("line_id", F.inline(cells)).withColumn("pattern", pattern)


def pattern_counts(raw: DataFrame) -> DataFrame:
    """``column_name``, ``pattern``, ``purchases`` with it and the lowest ``line_id`` of these."""
    return _cells(raw).groupBy("column_name", "pattern").agg(
        F.count(F.lit(1)).alias("purchases"), F.min("line_id").alias("line_id")
    )


def column_patterns(raw: DataFrame, counts: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Patterns of the values in each purchase column, how often they occur, and an example.

    A pattern is the value with ASCII digits written as ``9``, capitals as ``A`` and small
    letters as ``a``; a missing value has a missing pattern.  A hash aggregation counts the
    patterns and finds a line for each.  Examples are taken from these lines only, because
    Spark sorts all rows of a grouping that keeps a text.

    ``counts`` is the result of :func:`pattern_counts` and ``lines`` its ``line_id`` column, if
    they are stored already.  Spark then knows that the lines are few and need not shuffle the rows.
    """
    counts = pattern_counts(raw) if counts is None else counts
    lines = counts.select("line_id") if lines is None else lines
    same_line = F.col("row.line_id").eqNullSafe(F.col("line.line_id"))
    examples = _cells(raw.alias("row").join(lines.alias("line"), same_line, "left_semi"))
    return (
        counts.select("column_name", "pattern", "purchases", F.lit(None).cast("string").alias("value"))
        .union(examples.select("column_name", "pattern", F.lit(0).cast("bigint"), "value"))
        .groupBy("column_name", "pattern")
        .agg(F.sum("purchases").alias("purchases"), F.any_value("value", ignoreNulls=True).alias("example"))
    )
