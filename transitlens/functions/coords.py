"""Repair of damaged coordinate text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repair_coordinate(trimmed: Column, integer_digits: int = 2) -> Column:
    """Rebuild a coordinate from its digits: the first `integer_digits` digits, a point, then the rest.

    The original point or comma is ignored, so '384.151' and '38,4151' both give 38.4151. Fewer than
    `integer_digits + 1` digits gives NULL; a leading '-' on the trimmed text negates the value.
    """
    # Well-formed values (`integer_digits` digits, a point, more digits) already are their own repair.
    plain = rf"\A[0-9]{{{integer_digits}}}\.[0-9]+\z"
    digits = F.regexp_replace(trimmed, r"[^0-9]", "")
    text = F.concat(F.substring(digits, 1, integer_digits), F.lit("."), F.substring(digits, integer_digits + 1, 1 << 30))
    value = text.try_cast("double")
    signed = F.when(trimmed.startswith("-"), -value).otherwise(value)
    repaired = F.when(F.length(digits) > integer_digits, signed).otherwise(F.lit(None).cast("double"))
    return F.when(trimmed.rlike(plain), trimmed.try_cast("double")).otherwise(repaired)


def in_box(value: Column, low: float, high: float) -> Column:
    """The value when it lies in [low, high], else NULL."""
    return F.when(value.between(F.lit(low), F.lit(high)), value).otherwise(F.lit(None).cast("double"))
