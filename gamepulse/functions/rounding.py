"""Exact rounding of ratios of integers.

Means reported to a fixed number of decimals must round the *exact* value, not a
binary double that may sit just below a tie (37 / 32 = 1.15625 must give 1.1563).
The helpers keep numerator and denominator as exact scale-0 decimals and round
with Spark's integral division ``div``, so every engine agrees bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    # ``div`` divides exactly to an integral value, unlike ``/`` on decimals,
    # whose result scale is capped and rounded before any floor could be taken.
    return F.call_function("div", a.cast(_EXACT), b.cast(_EXACT))


def _finish(n: Column, d: Column, quotient: Column, digits: int) -> Column:
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(10 ** digits)))


def round_ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """Round ``num / den`` to ``digits`` decimals, halves away from zero, as a double.

    ``num`` and ``den`` must be exact integers (integral or scale-0 decimal).
    Null when either is null or ``den`` is 0.
    """
    n = num.cast(_EXACT) * F.lit(10 ** digits).cast(_EXACT)
    d = den.cast(_EXACT)
    quotient = _div(F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    return _finish(n, d, quotient, digits)


def round_ratio_half_even(num: Column, den: Column, digits: int) -> Column:
    """Round ``num / den`` to ``digits`` decimals, halves to even, as a double."""
    n = num.cast(_EXACT) * F.lit(10 ** digits).cast(_EXACT)
    d = den.cast(_EXACT)
    an, ad = F.abs(n), F.abs(d)
    base = _div(an, ad)
    rem2 = (an - base * ad) * F.lit(2)
    up = (rem2 > ad) | ((rem2 == ad) & (F.pmod(base, F.lit(2)) == 1))
    quotient = base + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return _finish(n, d, quotient, digits)


def scaled_sum(col: Column | str, scale: int) -> Column:
    """``sum(col) * 10**scale`` as an exact integer; ``scale`` is the column's decimal scale."""
    return (F.sum(_col(col)) * F.lit(10 ** scale)).cast(_EXACT)


def mean_half_up(col: Column | str, scale: int, digits: int) -> Column:
    """Aggregate: mean of a ``scale``-decimal column (0 for integers), rounded half up exactly."""
    c = _col(col)
    return round_ratio_half_up(scaled_sum(c, scale), F.count(c) * F.lit(10 ** scale), digits)


def mean_half_even(col: Column | str, scale: int, digits: int) -> Column:
    """Aggregate: mean of a ``scale``-decimal column, rounded halves to even exactly."""
    c = _col(col)
    return round_ratio_half_even(scaled_sum(c, scale), F.count(c) * F.lit(10 ** scale), digits)
