"""Fields of delimited text lines, taken by position without quote handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITESPACE_RUN = r"\s+"


def project_fields(lines: DataFrame, positions: dict[str, int], sep: str = ",", column: str = "value") -> DataFrame:
    """Named fields by 0-based position: ``{name: position}``.

    ``sep`` is a regular expression (``","`` for comma-separated text,
    :data:`WHITESPACE_RUN` for white-space separated columns, where leading
    white space is ignored).  Quotes are not interpreted; a missing field
    is NULL.
    """
    text = F.col(column)
    if sep == WHITESPACE_RUN:
        text = F.regexp_replace(text, r"\A\s+", "")
    parts = F.split(text, sep, -1)
    return lines.select(*[F.get(parts, i).alias(name) for name, i in positions.items()])


def count_distinct_field(lines: DataFrame, position: int = 0, sep: str = ",", column: str = "value") -> DataFrame:
    """``distinct_fields``: distinct values of one field of the lines (NULL, for
    lines too short to have it, counts as one value)."""
    field = project_fields(lines, {"field": position}, sep, column)
    counted = field.agg(
        (F.count_distinct("field") + F.max(F.col("field").isNull().cast("int"))).cast("bigint").alias("distinct_fields")
    )
    return counted.select(F.coalesce("distinct_fields", F.lit(0)).cast("bigint").alias("distinct_fields"))


def first_fields(lines: DataFrame, column: str = "value") -> DataFrame:
    """The text before the first comma of each line (the whole line if none)."""
    return lines.select(F.get(F.split(F.col(column), ",", 2), 0).alias("first_field"))
