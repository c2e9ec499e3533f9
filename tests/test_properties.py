"""Laws the reports must keep: answers from the stored rollup equal answers
from raw rows, the top three are a prefix of the top six, and neither row
order nor partitioning changes a result. Rankings are checked against a
brute-force ranking of random tables with ties and NULL keys."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import diff
from fixtures import lines_df
from salescope.plans import deck
from salescope.plans.deck_run import deck_datasets
from salescope.plans.periods import facts_from_lines, facts_from_rollup, periods_of
from salescope.plans.rollup import build_rollup
from salescope.sources import tables

REPORT_JOBS = {
    "report_top_products": deck.report_top_products,
    "report_top3_trend": deck.report_top3_trend,
    "report_latest_cards": deck.report_latest_cards,
    "report_headline_change": deck.report_headline_change,
    "report_scorecard": deck.report_scorecard,
    "report_product_mix": deck.report_product_mix,
    "report_mix_share": deck.report_mix_share,
    "report_top6_trend": deck.report_top6_trend,
    "report_region_trend": deck.report_region_trend,
    "report_top_regions": deck.report_top_regions,
    "report_best_month": deck.report_best_month,
}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rollup_answers_equal_raw_answers(spark, data_root):
    d = os.path.join(data_root, "odd")
    facts = facts_from_rollup(build_rollup(tables.order_lines(spark, d)))
    from_rollup = deck_datasets(facts, periods_of(facts))
    for name, job in REPORT_JOBS.items():
        problem = diff(rows(from_rollup[name]), rows(job(spark, d)))
        assert not problem, (name, problem)


def test_top_three_is_prefix_of_top_six(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    three = sorted(rows(deck.report_top_products(spark, d)))
    six = sorted(rows(deck.report_product_mix(spark, d)))
    assert three == [r[:2] for r in six[:3]]


def test_partitioning_changes_nothing(spark, data_root):
    lines = tables.order_lines(spark, os.path.join(data_root, "odd"))
    results = []
    for parts in (1, 13):
        facts = facts_from_lines(lines.repartition(parts))
        p = periods_of(facts)
        results.append((rows(deck.slot_trend(facts, p, 6)), rows(deck.scorecard(facts, p, 3))))
    assert not diff(results[0][0], results[1][0]) and not diff(results[0][1], results[1][1])


names = st.sampled_from(["A", "B", "C", "a", "B ", None])
amounts = st.sampled_from(["1.00", "2.00", "2.50", "0.00", "-1.00", None])
row = st.tuples(st.integers(min_value=0, max_value=7), names, st.integers(min_value=0, max_value=3), amounts)


def brute_force_top(data, k):
    """Python ranking of history lines: revenue desc (NULL last), name asc (NULL last)."""
    months = [m for m, *_ in data]
    if not months:
        return []
    anchor = max(months)
    totals: dict = {}
    for m, line, q, price in data:
        if m > anchor - 2:
            continue
        rev = None if price is None else Decimal(q) * Decimal(price)
        cur = totals.get(line, "missing")
        if cur == "missing":
            totals[line] = rev
        elif rev is not None:
            totals[line] = rev if cur is None else cur + rev

    def key(item):
        line, rev = item
        return (rev is None, -(rev or 0), line is None, line or "")
    ranked = sorted(totals.items(), key=key)[:k]
    return [(i + 1, line) for i, (line, _) in enumerate(ranked)]


@settings(max_examples=25, deadline=None)
@given(st.lists(row, max_size=25))
def test_ranking_matches_brute_force(spark, data):
    base = dt.date(2024, 1, 1)
    records = [((base + dt.timedelta(days=31 * m)).replace(day=1).isoformat(), line, q, price,
                "NA", "USA", "CA") for m, line, q, price in data]
    facts = facts_from_lines(lines_df(spark, records))
    p = periods_of(facts)
    got = sorted(rows(deck.rank_history_lines(facts, p, 3).select("slot", "product_line")))
    assert got == brute_force_top(data, 3)


territories = st.sampled_from(["NA", "na", "EMEA", None])
group_row = st.tuples(st.integers(min_value=0, max_value=5), names, territories, amounts)


@settings(max_examples=20, deadline=None)
@given(st.lists(group_row, max_size=30))
def test_per_territory_ranking_matches_brute_force(spark, data):
    import tempfile

    from fixtures import write_lines
    from salescope.plans import analytics
    base = dt.date(2024, 1, 1)
    records = [((base + dt.timedelta(days=31 * m)).replace(day=1).isoformat(), line, 1, price,
                terr, "USA", "CA") for m, line, terr, price in data]
    folder = write_lines(spark, records, tempfile.mkdtemp(prefix="salescope-rank-"))
    got = sorted(((r[0] or "~"), r[1], r[2]) for r in
                 analytics.top_products_by_territory(spark, folder).collect())
    expected = []
    if data:
        anchor = max(m for m, *_ in data)
        for terr in {t for _, _, t, _ in data}:
            part = [(m, line, 1, price) for m, line, t, price in data if t == terr]
            hist = [r for r in part if r[0] <= anchor - 2]
            if not hist:
                continue
            # brute_force_top anchors on its own rows, so pad with a row at the global anchor.
            ranked = brute_force_top(hist + [(anchor, "__pad__", 1, None)], 3)
            expected += [((terr or "~"), slot, line) for slot, line in ranked]
    assert got == sorted(expected)
