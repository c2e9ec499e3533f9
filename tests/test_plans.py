"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import os

from salescope.plans import analytics, deck
from salescope.plans.history import line_history
from salescope.plans.quality import latest_versions
from salescope.sources import tables
from salescope.sources.merged import DEALT_BY, MergedLines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_deck_plans(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for job in [deck.report_top3_trend, deck.report_scorecard, deck.report_region_trend,
                deck.report_best_month, deck.report_headline_change]:
        text = plan(job(spark, d))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scorecard_pushes_month_bound_to_scan(spark, data_root):
    text = plan(deck.report_scorecard(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text


def test_ranked_lists_are_broadcast(spark, data_root):
    text = plan(deck.report_top6_trend(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_group_top_k_limits_before_shuffle(spark, data_root):
    df = analytics.top_customers_per_territory(spark, os.path.join(data_root, "sf0.001"))
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_history_shuffles_lines_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    text = plan(line_history(tables.order_lines(spark, d), tables.order_revisions(spark, d)))
    assert text.count("Exchange") == 1


def test_lines_dealt_to_parts_are_shuffled_once(spark, data_root, scratch_dir):
    lines = tables.order_lines(spark, os.path.join(data_root, "sf0.001"))
    dealt = latest_versions(MergedLines(spark, scratch_dir, lines.schema).dealt(lines), DEALT_BY)
    assert plan(dealt).count("Exchange") == 1
    whole = latest_versions(lines)
    assert whole.exceptAll(dealt.drop(*DEALT_BY)).isEmpty() and dealt.count() == whole.count()
