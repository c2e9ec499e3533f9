"""Order-line history against a replay of each line's loads and revisions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from salescope.plans.history import STATE_FIELDS, line_history, lines_as_of
from salescope.plans.periods import facts_from_lines
from salescope.plans.quality import apply_revisions, current_lines, latest_versions, revision_state
from salescope.sources import tables
from salescope.sources.tables import LINE_KEY


def lowest_null(values) -> tuple:
    return tuple((v is not None, v.encode("utf-32-be") if isinstance(v, str) else v) if v is not None else (False,)
                 for v in values)


def state_at(loads, revisions, moment):
    """A line's fields at ``moment``, read from all that was known by then."""
    known = [r for r in loads if r.loaded_at <= moment]
    changes = sorted((r for r in revisions if r.revised_at <= moment), key=lambda r: (r.revised_at, r.revision_id))
    if not known or any(r.op == "delete" for r in changes):
        return None
    row = max(known, key=lambda r: (r.loaded_at, lowest_null(r[c] for c in STATE_FIELDS)))
    state = {c: row[c] for c in STATE_FIELDS}
    for change in changes:
        state |= {c: change[c] for c in ("status", "quantity_ordered", "price_each") if change[c] is not None}
    return tuple(state.values())


def replayed(lines, revisions) -> set[tuple]:
    loads, changes = defaultdict(list), defaultdict(list)
    for found, rows in ((loads, lines.collect()), (changes, revisions.collect())):
        for r in rows:
            found[r.order_number, r.order_line_number].append(r)
    out = set()
    for key, own in loads.items():
        moments = sorted({r.loaded_at for r in own} | {r.revised_at for r in changes[key]})
        since, held = None, None
        for moment in moments:
            state = state_at(own, changes[key], moment)
            if state != held:
                if held is not None:
                    out.add((*key, since, moment, *held))
                since, held = moment, state
        if held is not None:
            out.add((*key, since, None, *held))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_match_a_replay(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    lines, revisions = tables.order_lines(spark, path), tables.order_revisions(spark, path)
    got = [tuple(r) for r in line_history(lines, revisions).collect()]
    assert len(got) == len(set(got))
    assert set(got) == replayed(lines, revisions)
    still = {r[:2] for r in got if r[3] is None}
    assert still == {tuple(r) for r in current_lines(spark, path).select(*LINE_KEY).collect()}
    again = line_history(lines.union(lines), revisions.union(revisions))
    assert {tuple(r) for r in again.collect()} == set(got)


def test_a_past_moment_reads_as_it_did(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    lines, revisions = tables.order_lines(spark, path), tables.order_revisions(spark, path)
    moment = dt.datetime(2023, 10, 1)
    then = apply_revisions(latest_versions(lines.filter(lines.loaded_at <= moment)),
                           revision_state(revisions.filter(revisions.revised_at <= moment)))
    past = lines_as_of(line_history(lines, revisions), moment)
    assert past.count() == then.count() > 0
    by_line = [{(r.product_line, r.month_start): r["sum(revenue)"] for r in facts_from_lines(rows)
                .groupBy("product_line", "month_start").sum("revenue").collect()} for rows in (past, then)]
    assert by_line[0] == by_line[1]


# Made-up loads and revisions of one order line.
def test_a_returning_state_gets_a_period_of_its_own(spark):
    def at(day):
        return dt.datetime(2024, 1, day)

    def load(day, quantity):
        return (1, 1, None, 1, "P1", "Cars", quantity, None, "NA", None, None, None, "Shipped", None, at(day))

    lines = spark.createDataFrame([load(2, 5), load(2, 5), load(4, 6), load(6, 5)], tables.ORDER_LINE_SCHEMA)
    revisions = spark.createDataFrame(
        [(1, 1, 1, "update", "Cancelled", None, None, at(1)), (2, 1, 1, "update", None, None, None, at(3)),
         (3, 1, 1, "delete", None, None, None, at(8)), (4, 1, 1, "update", None, 9, None, at(9)),
         (5, 2, 1, "update", None, 9, None, at(9))],
        "revision_id long, order_number long, order_line_number int, op string, status string, quantity_ordered int, "
        "price_each decimal(12,2), revised_at timestamp")
    got = line_history(lines, revisions).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to.day, r.quantity_ordered, r.status) for r in got] == [
        (2, 4, 5, "Cancelled"), (4, 6, 6, "Cancelled"), (6, 8, 5, "Cancelled")]
    assert line_history(lines.limit(0), revisions).isEmpty()
    assert line_history(lines, revisions.limit(0)).count() == 3
