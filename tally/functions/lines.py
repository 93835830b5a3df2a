"""Column expressions that turn whole texts into lines, numbers and names.

A log file is one row holding its whole body.  Splitting it into an array
of lines inside that row keeps every file on the executor that read it:
parsers filter, carry context and number runs with array functions and
only then explode the few rows they emit, so no log line is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"[0-9]+(?:\.[0-9]+)?"
"""A number in log text: ASCII digits, optionally ``.`` and more digits."""


def body_lines(body: Column) -> Column:
    """``array<string>`` of the lines of a whole text.

    Lines end at line feeds; a carriage return just before a line feed is
    dropped; a final line feed starts no extra line; an empty text has no
    lines.  Other white space is kept.
    """
    text = F.regexp_replace(body, "\r\n", "\n")
    parts = F.split(text, "\n", -1)
    ends_open = text.endswith("\n") | (text == "")
    return F.when(ends_open, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def numbered(lines: Column) -> Column:
    """``array<struct<line_no: bigint, line: string>>`` numbering lines from 1."""
    return F.transform(lines, lambda line, i: F.struct((i + 1).cast("bigint").alias("line_no"), line.alias("line")))


def file_stem(path: Column) -> Column:
    """The last part of a path without its final ``.`` and what follows."""
    name = F.regexp_extract(path, r"([^/]*)\z", 1)
    return F.regexp_replace(name, r"\.[^.]*\z", "")


def parent_folder(path: Column) -> Column:
    """The path without its last part."""
    return F.regexp_replace(path, r"/[^/]*\z", "")


def has_folder(path: Column, *folders: str) -> Column:
    """True when one of the path's folders (not its file name) is named as given."""
    names = "|".join(folders)
    return path.rlike(rf"/({names})/")


def capture(text: Column, pattern: str, group: int = 1) -> Column:
    """The text of a capture group, or NULL when the pattern does not match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def capture_number(text: Column, pattern: str, group: int = 1, kind: str = "double") -> Column:
    """A captured number cast to ``kind``; NULL when absent or out of range."""
    return capture(text, pattern, group).try_cast(kind)


def plain_number(value: Column) -> Column:
    """A number as plain decimal text (no exponent, no trailing zeros)."""
    text = value.cast("decimal(38,10)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+\z", "$1"), r"\.\z", "")
