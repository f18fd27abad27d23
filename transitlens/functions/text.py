"""Null cells, Unicode-aware trimming and ASCII-only case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.config import NA_TOKENS, WHITESPACE

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def null_cell(c: Column, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """The cell, or NULL when it is null, empty or exactly one of the NA tokens."""
    return F.when(c.isNull() | (c == F.lit("")) | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode white space and U+001C..U+001F (Spark's plain trim keeps tabs)."""
    return F.trim(c, F.lit(WHITESPACE))


def is_blank(c: Column) -> Column:
    """True when the cell is null or trims to the empty string; never null."""
    return c.isNull() | (trim_ws(c) == F.lit(""))


def ascii_lower(c: Column) -> Column:
    """Lower-case only A to Z, leaving every other letter as it is (SQLite's LOWER and LIKE folding)."""
    return F.translate(c, _UPPER, _LOWER)
