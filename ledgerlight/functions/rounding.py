"""Exact half-up rounding of ratios, as JVM column expressions.

Dividing first and rounding after rounds twice: Spark's decimal division keeps
six places and a double mean is inexact, so a mean such as 1.0049999 can end
up as 1.01. These helpers round the exact rational ``num / den`` once, half
away from zero, with integral division on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scaled_quotient(num: Column, den: Column, places: int) -> Column:
    """num / den * 10**places rounded half away from zero, as DECIMAL(38,0).

    Null when either side is null or den is 0. `num` may carry up to two
    decimals (money); `den` is a whole count.
    """
    scale = 10 ** places
    n = num.cast("decimal(38,2)")
    d = den.cast("decimal(38,0)")
    # floor((2 * scale * |n| + d) / (2 * d)) = round_half_up(|n| / d * scale)
    numer = (F.abs(n) * F.lit(2 * scale) + d).cast("decimal(38,2)")
    denom = (d * F.lit(2)).cast("decimal(38,0)")
    # `div` gives a BIGINT, which wraps for large quotients
    magnitude = ((numer - numer % denom) / denom).cast("decimal(38,0)")
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(signed)


def half_up_ratio_double(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded half away from zero to `places` decimals, as DOUBLE.

    Dividing the exact integer by a power of ten is correctly rounded, so the
    result is the double closest to the decimal value.
    """
    return _scaled_quotient(num, den, places).cast("double") / F.lit(float(10 ** places))


def half_up_ratio_decimal(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded half away from zero to `places` decimals, as DECIMAL(38, places)."""
    q = _scaled_quotient(num, den, places)
    return (q / F.lit(10 ** places)).cast(f"decimal(38,{places})")
