"""The revision merge against a plain-Python merge of random revisions,
with tied revision times, NULL fields, deletes and unknown lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import diff
from salescope.plans import quality
from salescope.sources.tables import ORDER_LINE_SCHEMA

REVISION_SCHEMA = ("revision_id bigint, order_number bigint, order_line_number int, op string, "
                   "status string, quantity_ordered int, price_each decimal(12,2), revised_at timestamp")
T0 = dt.datetime(2024, 1, 1, 12)


def base_rows():
    # Made-up order lines: three lines, one stored twice with a later version.
    def line(n, loaded_day, qty):
        return (n, 1, dt.date(2024, 1, 1), 5, "P01-0001", "Cars", qty, Decimal("10.00"), "NA", "USA",
                "CA", "city", "Shipped", None, T0 + dt.timedelta(days=loaded_day))
    return [line(1, 0, 1), line(1, 1, 2), line(2, 0, 3), line(3, 0, 4)]


revision = st.tuples(st.sampled_from([1, 2, 3, 9]), st.sampled_from(["update", "update", "delete"]),
                     st.sampled_from([None, "Disputed", "On Hold"]), st.sampled_from([None, 7, 8]),
                     st.sampled_from([None, "12.50", "3.00"]), st.integers(min_value=0, max_value=3))


def python_merge(base, revisions):
    latest = {}
    for r in base:
        key = (r[0], r[1])
        if key not in latest or r[-1] > latest[key][-1]:
            latest[key] = r
    out = []
    for key, row in latest.items():
        revs = [r for r in revisions if (r[1], r[2]) == key]
        if any(r[3] == "delete" for r in revs):
            continue
        row = list(row)
        order = sorted(revs, key=lambda r: (r[7], r[0]))
        for field, idx, pos in (("status", 12, 4), ("quantity", 6, 5), ("price", 7, 6)):
            values = [r[pos] for r in order if r[pos] is not None]
            if values:
                row[idx] = values[-1]
        out.append(tuple(row) + (max((r[7] for r in revs), default=None),))
    return out


@settings(max_examples=20, deadline=None)
@given(st.lists(revision, max_size=12))
def test_merge_matches_python(spark, revs):
    rows = [(100 + i, n, 1, op, status, qty, Decimal(price) if price else None,
             T0 + dt.timedelta(hours=hour))
            for i, (n, op, status, qty, price, hour) in enumerate(revs)]
    lines = spark.createDataFrame(base_rows(), ORDER_LINE_SCHEMA)
    revisions = spark.createDataFrame(rows, REVISION_SCHEMA)
    got = quality.apply_revisions(quality.latest_versions(lines), quality.revision_state(revisions))
    problem = diff([tuple(r) for r in got.collect()], python_merge(base_rows(), rows))
    assert not problem, problem
