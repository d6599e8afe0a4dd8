"""Exact decimal arithmetic with half-to-even rounding.

Spark rounds decimal division to a fixed scale half-up before any later
rounding, which can turn a value just above a tie into a tie. These helpers
divide scaled integers instead, so the only rounding is the final one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def _unscaled(c: Column, scale: int) -> Column:
    """Integer value of c x 10^scale as decimal(38, 0); exact for values of that scale."""
    return (c * F.lit(10 ** scale)).cast(_WIDE) if scale else c.cast(_WIDE)


def ratio_half_even(num: Column, num_scale: int, den: Column, den_scale: int,
                    scale: int, out: T.DecimalType, factor: int = 1) -> Column:
    """round_half_even(factor x num / den, scale) as decimal type out.

    num and den are decimals (or integers) with the given scales. A zero or null
    denominator gives null.
    """
    exponent = den_scale + scale - num_scale
    n = _unscaled(num, num_scale) * F.lit(factor)
    d = _unscaled(den, den_scale)
    if exponent >= 0:
        n = n * F.lit(10 ** exponent)
    else:
        d = d * F.lit(10 ** (-exponent))
    n = n.cast(_WIDE)
    d = d.cast(_WIDE)
    an, ad = F.abs(n), F.abs(d)
    q = (an - F.pmod(an, ad)) / ad
    q = q.cast(_WIDE)
    r = an - q * ad
    bump = (r * 2 > ad) | ((r * 2 == ad) & (F.pmod(q, F.lit(2)) == 1))
    q = F.when(bump, q + 1).otherwise(q)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed.cast(_WIDE) / F.lit(10 ** scale)).cast(T.DecimalType(38, scale))
    return F.when(d != 0, value.try_cast(out))


def half_even(c: Column, scale: int, out: T.DecimalType) -> Column:
    """Round a decimal half to even into type out."""
    return F.bround(c, scale).try_cast(out)
