"""Filled fields and expected revenue against plain Python over the given tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from salescope.plans import repair
from salescope.plans.periods import periods_of
from salescope.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path if os.path.isdir(path) else pytest.skip(f"no folder {path}")


def test_missing_fields_come_from_the_order(spark, folder, scratch_dir):
    lines = tables.order_lines(spark, folder)
    catalog = {r.product_code: r.product_line for r in tables.product_catalog(spark, folder).collect()}
    votes = defaultdict(set)
    rows = lines.collect()
    for r in rows:
        for field in repair.ORDER_FIELDS:
            if r[field] is not None:
                votes[r.order_number, field].add((r.order_line_number, r[field]))
    expected = Counter()
    for r in rows:
        row, filled = r.asDict(), 0
        for field in repair.ORDER_FIELDS:
            held = Counter(v for _, v in votes[r.order_number, field])
            if row[field] is None and held:
                row[field], filled = min(held, key=lambda v: (-held[v], v)), filled + 1
        if row["product_line"] is None and catalog.get(row["product_code"]):
            row["product_line"], filled = catalog[row["product_code"]], filled + 1
        expected[tuple(row.values()) + (filled,)] += 1
    got = repair.missing_field_repair(spark, folder, scratch_dir)
    assert Counter(map(tuple, got.collect())) == expected
    again = repair.repair_missing_fields(got.drop("filled"), tables.product_catalog(spark, folder))
    assert again.where("filled > 0").isEmpty() and got.where("filled > 0").count() > 0


def test_expected_revenue_of_recent_months(spark, folder):
    lines = tables.order_lines(spark, folder)
    until = periods_of(lines).month(0)
    last = until.year * 12 + until.month - 2
    cells = defaultdict(float)
    for r in lines.collect():
        if r.order_date and r.order_date < until and r.loaded_at.date() < until:
            month, loaded = (d.year * 12 + d.month - 1 for d in (r.order_date, r.loaded_at))
            amount = r.quantity_ordered * r.price_each if None not in (r.quantity_ordered, r.price_each) else 0
            cells[r.product_line, month, max(loaded - month, 0)] += float(amount)
    oldest = last - min(m for _, m, _ in cells)
    growth = {}
    for k in range(1, oldest + 1):
        known, before = (sum(v for (_, m, d), v in cells.items() if last - m >= k and d <= k - less) for less in (0, 1))
        growth[k] = known / before if before else 1
    expected = defaultdict(float)
    for (line, month, _), amount in cells.items():
        for k in range(last - month + 1, oldest + 1):
            amount *= growth[k]
        expected[line, month] += amount
    got = {(r.product_line, r.month_start.year * 12 + r.month_start.month - 1): r.expected_revenue
           for r in repair.late_revenue_estimate(spark, folder).collect()}
    assert got == pytest.approx(dict(expected), rel=1e-9, abs=1e-6) and max(growth.values()) > 1
