"""Tokenisers for word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = "[ \t\n\r\f]+"
"""Word separators: runs of space, tab, line feed, carriage return, form feed."""


def word_pieces(text: Column) -> Column:
    """``array<string>`` of the pieces between separator runs.

    The words are the non-empty pieces: maximal runs of characters other
    than the separators, with case and punctuation kept (non-breaking
    spaces and vertical tabs belong to words).  A text starting or ending
    with a separator also gives an empty piece, which callers drop after
    exploding (a plain filter in generated code rather than a lambda).  NULL text gives an
    empty array.
    """
    return F.split(F.coalesce(text, F.lit("")), WHITESPACE, -1)


def space_tokens(text: Column) -> Column:
    """``array<string>`` of the pieces between single spaces and line feeds.

    Empty pieces count (double spaces, blank lines, an empty text), except
    one empty piece after a final line feed.  Tabs and carriage returns stay
    inside tokens.  NULL text gives an empty array.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), "[ \n]", -1)
    drop_last = text.isNull() | text.endswith("\n")
    return F.when(drop_last, F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
