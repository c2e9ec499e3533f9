"""Groups behind the headline change against a count of every possible group."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from fixtures import SALES_MIN, lines_df
from salescope.plans.deck import report_headline_change
from salescope.plans.segments import SEGMENT_COLUMNS, change_segments, headline_months
from salescope.sources import tables


def every_group(lines, least_share: str) -> dict:
    names, months = headline_months(lines)
    whole = months[0].total - months[1].total
    changes = defaultdict(Decimal)
    for r in lines.collect():
        if r.product_line in names and r.order_date and r.order_date.replace(day=1) in [m.month_start for m in months]:
            worth = (r.quantity_ordered or 0) * (r.price_each or Decimal(0))
            later = r.order_date.replace(day=1) == months[0].month_start
            for size in range(1, 7):
                for fixed in combinations(SEGMENT_COLUMNS, size):
                    changes[tuple((c, r[c]) for c in fixed)] += worth if later else -worth
    matter = {g: c for g, c in changes.items() if c * (1 if whole > 0 else -1) >= Decimal(least_share) * abs(whole)}
    return {g: c for g, c in matter.items() if not any(set(g) < set(other) for other in matter)}


def found(lines, least_share: float) -> dict:
    rows = change_segments(lines, least_share).collect()
    groups = {tuple((c, r[c]) for c in r.fixed_columns.split(",")): r.change for r in rows}
    assert len(groups) == len(rows)
    assert all(r[c] is None for r in rows for c in SEGMENT_COLUMNS if c not in r.fixed_columns.split(","))
    return groups


@pytest.mark.parametrize("folder, share", [("sf0.001", "0.1"), ("sf0.001", "0.02"), ("odd", "0.1")])
def test_segments_match_a_count_of_every_group(spark, data_root, folder, share):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    lines = tables.order_lines(spark, path)
    headline, (_, months) = report_headline_change(spark, path).first(), headline_months(lines)
    assert [months[0].total, months[1].total] == [headline.total, headline.previous_total]
    expected = every_group(lines, share)
    assert expected and found(lines, float(share)) == expected


def test_shares_and_tables_without_a_headline(spark):
    lines = lines_df(spark, SALES_MIN)
    assert found(lines, 0.1) == every_group(lines, "0.1")
    _, months = headline_months(lines)
    whole = float(months[0].total - months[1].total)
    assert all(r.share == float(r.change) / whole for r in change_segments(lines).collect())
    assert change_segments(lines.limit(0)).isEmpty()
    assert change_segments(lines_df(spark, SALES_MIN[:1])).isEmpty()
