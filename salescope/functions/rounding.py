"""Exact rounding of ratios of money amounts.

Spark's decimal division keeps a limited number of digits (six when the
operands are wide), so rounding its quotient again can round twice. These
helpers work on whole numbers of cents and round the exact rational value
once, either half away from zero (as SQL ``ROUND`` does on decimals) or half
to even (as Python's ``round`` does).

Whole-number quotients are taken as ``(a - a % b) / b``: the remainder is
exact and the division then has no fraction to round, so no correction step
is needed and the expression stays small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.columns import col

_INT = "decimal(38,0)"


def _cents(x: Column) -> Column:
    """A decimal with at most two places as a whole number of cents."""
    return (x * F.lit(100)).cast(_INT)


def _whole_quotient(a: Column, b: Column) -> Column:
    """floor(a / b) for whole numbers a >= 0, b > 0, exactly."""
    return ((a - a % b) / b).cast(_INT)


def round_ratio(num: str | Column, den: str | Column, places: int = 0,
                half_even: bool = False, scale: int = 100) -> Column:
    """Round ``num * scale / den`` to ``places`` decimals, exactly.

    ``num`` and ``den`` are decimals with at most two places. The result is a
    ``decimal(38, places)``; NULL when either input is NULL or ``den`` is 0.
    """
    n = _cents(col(num)) * F.lit(scale * 10 ** places)
    d = _cents(col(den))
    a = F.abs(n).cast(_INT)
    b = F.abs(d).cast(_INT)
    # Half away from zero: floor((2a + b) / 2b).
    mag = _whole_quotient(a * 2 + b, b * 2)
    if half_even:
        # An exact half rounded up to an odd number goes back down by one.
        tie = (a * 2) % (b * 2) == b
        mag = F.when(tie & (mag % 2 == 1), mag - 1).otherwise(mag)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    signed = (mag * sign).cast(_INT)
    scaled = signed if places == 0 else signed / F.lit(10 ** places)
    return F.when(d != 0, scaled.cast(f"decimal(38,{places})"))


def percent_change_half_up_2(new: str | Column, old: str | Column) -> Column:
    """``(new - old) * 100 / old`` rounded half away from zero to two places;
    0.00 when ``old`` is 0 (the SQL scorecard's convention)."""
    value = round_ratio(col(new) - col(old), old, places=2, half_even=False)
    return F.coalesce(value, F.lit(0).cast("decimal(38,2)"))


def percent_change_half_even(new: str | Column, old: str | Column) -> Column:
    """``(new - old) * 100 / old`` rounded half to even to a whole number;
    NULL when ``old`` is 0. A change beyond a tiny base can need more digits than
    an integer has, so the result is a whole decimal; ``try_cast`` it where an
    integer column is wanted."""
    return round_ratio(col(new) - col(old), old, places=0, half_even=True)


def share_half_even(part: str | Column, whole: str | Column) -> Column:
    """``part * 100 / whole`` rounded half to even to a whole percent; NULL when
    either is NULL or ``whole`` is 0."""
    return round_ratio(part, whole, places=0, half_even=True).cast("int")
