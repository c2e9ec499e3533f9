"""Exact ratio rounding and labels against Python's exact arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.functions.labels import signed_percent_label, thousands_label
from salescope.functions.rounding import round_ratio

cents = st.integers(min_value=-10**13, max_value=10**13)


def exact(num_c: int, den_c: int, places: int, mode) -> Decimal:
    value = Fraction(num_c * 100, den_c)
    q = Decimal(value.numerator) / Decimal(value.denominator)
    # Decimal division above keeps 28 digits; redo it exactly with integers.
    scaled = Fraction(num_c * 100 * 10 ** places, den_c)
    whole, rest = divmod(abs(scaled.numerator), scaled.denominator)
    twice = 2 * rest
    if twice > scaled.denominator or (twice == scaled.denominator and
                                      (mode == ROUND_HALF_UP or whole % 2 == 1)):
        whole += 1
    sign = -1 if scaled < 0 else 1
    del q
    return Decimal(sign * whole).scaleb(-places)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(cents, cents.filter(lambda c: c != 0)), min_size=1, max_size=20))
def test_round_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(
        [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in pairs],
        "n decimal(33,2), d decimal(33,2)")
    out = df.select(round_ratio("n", "d", 2, half_even=False).alias("up"),
                    round_ratio("n", "d", 0, half_even=True).alias("even")).collect()
    for (n, d), row in zip(pairs, out):
        assert row["up"] == exact(n, d, 2, ROUND_HALF_UP)
        assert row["even"] == exact(n, d, 0, ROUND_HALF_EVEN)


def test_halves_and_zero_base(spark):
    df = spark.createDataFrame([(Decimal("820.00"), Decimal("800.00")),
                                (Decimal("1.00"), Decimal("0.00")),
                                (Decimal("-0.01"), Decimal("1000.00"))],
                               "n decimal(33,2), d decimal(33,2)")
    got = [tuple(r) for r in df.select(
        round_ratio(F.col("n") - F.col("d"), "d", 0, True),
        round_ratio(F.col("n") - F.col("d"), "d", 2, False)).collect()]
    assert got[0] == (Decimal(2), Decimal("2.50"))
    assert got[1] == (None, None)
    assert got[2][1] == Decimal("-100.00")


def test_labels(spark):
    df = spark.createDataFrame([(Decimal("1200.50"), 2), (Decimal("1201.50"), -18),
                                (Decimal("-2.50"), 0)], "v decimal(33,2), p int")
    got = [tuple(r) for r in df.select(thousands_label("v"), signed_percent_label("p")).collect()]
    assert got == [("1,200", "+ 2%"), ("1,202", " -18%"), ("-2", "+ 0%")]
