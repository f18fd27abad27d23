"""Exact parsing of stop ID text into a 64-bit integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 18 ASCII digits: always a whole number that fits a signed 64-bit integer.
_PLAIN = r"\A[0-9]{1,18}\z"
# Optional sign, digits with an optional fraction, optional exponent; ASCII digits only.
_NUMBER = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"


def parse_stop_id(trimmed: Column) -> Column:
    """Read trimmed ID text as a decimal number and return it as bigint when it is whole and fits, else NULL.

    The value is computed exactly from its digits rather than through a float or a fixed-scale decimal, so
    '12.0' and '1e3' are accepted while '12.5', '12.0000000000000000001' and out-of-range values are not.
    """
    sign = F.regexp_extract(trimmed, _NUMBER, 1)
    int_part = F.regexp_extract(trimmed, _NUMBER, 2)
    frac_part = F.regexp_extract(trimmed, _NUMBER, 3)
    exp_text = F.regexp_extract(trimmed, _NUMBER, 4)
    mantissa = F.concat(int_part, frac_part)
    well_formed = trimmed.rlike(_NUMBER) & (F.length(mantissa) > 0)
    # Significant digits; trailing zeros move into the exponent.
    significant = F.ltrim(mantissa, F.lit("0"))
    core = F.rtrim(significant, F.lit("0"))
    exponent = F.when(exp_text == F.lit(""), F.lit(0)).otherwise(exp_text.try_cast("bigint"))
    # An exponent near the limits of 64 bits reaches no whole number either way, so clamping it changes nothing.
    exponent = F.greatest(F.least(exponent, F.lit(1 << 40)), F.lit(-(1 << 40)))
    scale = exponent - F.length(frac_part) + (F.length(significant) - F.length(core))
    digits = F.when(
        (scale >= 0) & (F.length(core) + scale <= 19),
        F.concat(core, F.repeat(F.lit("0"), F.least(F.greatest(scale, F.lit(0)), F.lit(19)).cast("int"))),
    )
    signed = F.concat(F.when(sign == F.lit("-"), F.lit("-")).otherwise(F.lit("")), digits)
    value = F.when(core == F.lit(""), F.lit(0).cast("bigint")).otherwise(signed.try_cast("bigint"))
    exact = F.when(trimmed.isNotNull() & well_formed, value).otherwise(F.lit(None).cast("bigint"))
    # Plain digit strings, nearly every ID, take a direct cast; only the rest pay for the exact decimal reading.
    return F.when(trimmed.rlike(_PLAIN), trimmed.try_cast("bigint")).otherwise(exact)
