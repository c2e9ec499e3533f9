"""The effects behind a change of revenue against exact fractions."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from fixtures import lines_df
from salescope.plans.drivers import change_drivers
from salescope.sources import tables


def cents(x: Fraction) -> Decimal:
    whole = (abs(x) * 100 + Fraction(1, 2)) // 1
    return (Decimal(int(whole)) / 100 * (-1 if x < 0 else 1)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def expected(rows) -> dict:
    last = max((r.order_date for r in rows if r.order_date), default=None)
    codes = defaultdict(lambda: [Fraction(0)] * 5)
    for r in rows:
        if None in (r.order_date, r.quantity_ordered, r.price_each):
            continue
        ago = last.year * 12 + last.month - r.order_date.year * 12 - r.order_date.month
        if ago < 2:
            code = codes[r.product_line, r.product_code] = list(codes[r.product_line, r.product_code])
            at = 0 if ago == 0 else 2 if r.order_date.day <= last.day else 4
            code[at] += r.quantity_ordered * Fraction(r.price_each)
            if at < 4:
                code[at + 1] += r.quantity_ordered
    out = defaultdict(lambda: [Fraction(0)] * 5)
    for (line, _), (r1, q1, r0, q0, days) in codes.items():
        both = q0 > 0 and q1 > 0
        volume = (q1 - q0) * r0 / q0 if both else 0
        price = r1 - q1 * r0 / q0 if both else 0
        effects = [r1 - r0 - days, -days, volume, price, 0 if both else r1 - r0]
        out[line] = [a + b for a, b in zip(out[line], effects)]
        assert sum(effects[1:]) == effects[0]
    return {line: tuple(map(cents, effects)) for line, effects in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_effects_match_exact_fractions(spark, data_root, folder):
    if not os.path.isdir(os.path.join(data_root, folder)):
        pytest.skip(f"no folder {folder}")
    lines = tables.order_lines(spark, os.path.join(data_root, folder))
    got = {r.product_line: tuple(r)[1:] for r in change_drivers(lines).collect()}
    assert got == expected(lines.select("order_date", "product_line", "product_code", "quantity_ordered", "price_each").collect())


def test_thirds_add_up_and_empty_tables_give_no_rows(spark):
    # Each row has a code of its own in the made-up table, so codes are set by hand.
    rows = [("2024-04-03", "Cars", 3, "1.00", None, None, None), ("2024-04-29", "Cars", 1, "5.00", None, None, None),
            ("2024-05-10", "Cars", 1, "2.00", None, None, None), ("2024-05-01", "Cars", 2, "4.00", None, None, None)]
    lines = lines_df(spark, rows)
    same = lines.replace({"P02-0001": "P00-0001"}, subset=["product_code"])
    assert [tuple(r) for r in change_drivers(same).collect()] == [
        ("Cars", *map(Decimal, ("2.00", "-5.00", "-2.00", "1.00", "8.00")))]
    assert change_drivers(lines.limit(0)).isEmpty()
