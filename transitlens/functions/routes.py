"""Route list splitting and the two route orders used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.config import WHITESPACE

_DIGITS = r"^[0-9]+$"


def split_route_tokens(trimmed: Column, separator: str = "-") -> Column:
    """Split a trimmed route list into its non-empty trimmed tokens, in order; NULL gives an empty array."""
    tokens = F.transform(F.split(trimmed, _escape(separator)), lambda t: F.trim(t, F.lit(WHITESPACE)))
    return F.coalesce(F.filter(tokens, lambda t: t != F.lit("")), F.array().cast("array<string>"))


def valid_routes(tokens: Column) -> Column:
    """Tokens made only of ASCII digits, first occurrences only, in order."""
    return F.array_distinct(F.filter(tokens, lambda t: t.rlike(_DIGITS)))


def invalid_routes(tokens: Column) -> Column:
    """The other tokens, first occurrences only, in order."""
    return F.array_distinct(F.filter(tokens, lambda t: ~t.rlike(_DIGITS)))


def numeric_route_key(route: Column) -> Column:
    """Sort key for numeric order: integer value, ties by text. Digit strings compare by length, then digits."""
    stripped = F.ltrim(route, F.lit("0"))
    return F.struct(F.length(stripped).alias("n"), stripped.alias("d"), route.alias("t"))


def natural_route_key(route: Column) -> Column:
    """Sort key for natural order: digit routes by integer value first, then others by folded text, then text."""
    is_digits = route.rlike(_DIGITS)
    stripped = F.ltrim(route, F.lit("0"))
    return F.struct(
        (~is_digits).alias("other"),
        F.when(is_digits, F.length(stripped)).otherwise(F.lit(0)).alias("n"),
        F.when(is_digits, stripped).otherwise(F.lit("")).alias("d"),
        F.when(is_digits, F.lit("")).otherwise(F.lower(route)).alias("folded"),
        route.alias("t"),
    )


def _escape(separator: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
