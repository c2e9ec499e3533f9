"""The deck reports on a hand-built table with worked results, and on
variations of it that hit ties, gaps, zero bases, NULL keys and emptiness."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtures import SALES_MIN, replace, write_lines
from salescope.plans import analytics, deck


def rows(df):
    return [tuple(r) for r in df.collect()]


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_top_products_and_mix(spark, scratch_dir):
    d = write_lines(spark, SALES_MIN, scratch_dir)
    assert sorted(rows(deck.report_top_products(spark, d))) == [
        (1, "Cars"), (2, "Bikes"), (3, "Planes")]
    mix = sorted(rows(deck.report_product_mix(spark, d)))
    assert mix == [(1, "Cars", Decimal("3200.00")), (2, "Bikes", Decimal("850.00")),
                   (3, "Planes", Decimal("600.00")), (4, "Ships", Decimal("225.00")),
                   (5, "Trains", Decimal("105.00")), (6, "Trucks", Decimal("20.00"))]
    shares = sorted(rows(deck.report_mix_share(spark, d)))
    assert [s[2] for s in shares] == [64, 17, 12, 4, 2, 0]


def test_top6_trend(spark, scratch_dir):
    d = write_lines(spark, SALES_MIN, scratch_dir)
    trend = by(deck.report_top6_trend(spark, d), "month_label")
    assert sorted(trend) == sorted(["Jun-2023", "Dec-2023", "Jan-2024", "Feb-2024",
                                    "Mar-2024", "Apr-2024", "May-2024"])
    may = trend["May-2024"]
    assert [may[f"p{i}"] for i in range(1, 7)] == [Decimal("700.00"), Decimal("120.00"), Decimal("0.00"),
                                                   Decimal("5100.50"), Decimal("0.00"), Decimal("0.00")]
    assert trend["Mar-2024"]["p5"] == Decimal("105.00")


def test_scorecard(spark, scratch_dir):
    d = write_lines(spark, SALES_MIN, scratch_dir)
    card = by(deck.report_scorecard(spark, d), "product_line")
    assert sorted(card) == ["Bikes", "Cars", "Ships"]
    assert card["Ships"]["cm"] == Decimal("5101")
    assert (card["Bikes"]["cm_vs_pm"], card["Bikes"]["c3m_vs_p3m"]) == ("0.00%", "-85.88%")
    assert (card["Cars"]["cm_vs_pm"], card["Cars"]["c3m_vs_p3m"]) == ("-12.50%", "66.67%")
    assert [card["Cars"][c] for c in ["pm5", "pm4", "pm3", "pm2", "pm1", "cm"]] == \
        [Decimal(x) for x in ["1200", "0", "0", "500", "800", "700"]]
    cells = rows(deck.scorecard_table_cells(spark, d))
    assert (2, 6, "cm", "$700") in cells and (1, 0, "product_line", "Bikes") in cells


def test_regions_and_best_month(spark, scratch_dir):
    d = write_lines(spark, SALES_MIN, scratch_dir)
    trend = by(deck.report_region_trend(spark, d), "month_label")
    assert trend["Jun-2023"]["r1"] == Decimal("500.00") and trend["Jun-2023"]["r2"] is None
    assert trend["Dec-2023"]["r2"] == Decimal("1200.00")
    assert sorted(trend) == sorted(["Jun-2023", "Dec-2023", "Mar-2024", "Apr-2024", "May-2024"])
    assert sorted(rows(deck.report_top_regions(spark, d))) == [(1, "France"), (2, "USA-CA")]
    best = sorted(rows(deck.report_best_month(spark, d)))
    assert best == [(1, "EMEA", "Jun-2023", Decimal("500.00"), "500"),
                    (2, "USA-CA", "Dec-2023", Decimal("1200.00"), "1,200")]


def test_cards_and_headline(spark, scratch_dir):
    d = write_lines(spark, SALES_MIN, scratch_dir)
    assert sorted(rows(deck.report_latest_cards(spark, d))) == [
        (1, "Cars", Decimal("700.00"), "700"), (2, "Bikes", Decimal("120.00"), "120"),
        (3, "Planes", Decimal("0.00"), "0")]
    assert rows(deck.report_headline_change(spark, d)) == [
        (dt.date(2024, 5, 1), Decimal("820.00"), Decimal("800.00"), 2, "+ 2%")]
    texts = rows(deck.card_text_set(spark, d))
    assert (1, "name", "Cars") in texts and (1, "sales", "700") in texts and len(texts) == 6


def test_tie_inside_top_k(spark, scratch_dir):
    tied = replace(SALES_MIN, 4, quantity=17, price="50.00")
    d = write_lines(spark, tied, scratch_dir)
    assert sorted(rows(deck.report_top_products(spark, d)))[1:] == [(2, "Bikes"), (3, "Planes")]
    ranks = {r["product_line"]: r["rank"] for r in deck.revenue_rank_with_ties(spark, d).collect()}
    assert ranks["Bikes"] == ranks["Planes"] == 2 and ranks["Ships"] == 4


def test_gap_negative_and_zero_base(spark, scratch_dir):
    no_april = [r for i, r in enumerate(SALES_MIN) if i != 11]
    d = write_lines(spark, no_april, scratch_dir + "/gap")
    assert rows(deck.report_headline_change(spark, d))[0][3:] == (64, "+ 64%")
    d = write_lines(spark, replace(SALES_MIN, 11, quantity=10), scratch_dir + "/neg")
    assert rows(deck.report_headline_change(spark, d))[0][3:] == (-18, " -18%")
    d = write_lines(spark, replace(SALES_MIN, 11, quantity=0), scratch_dir + "/zero")
    assert rows(deck.report_headline_change(spark, d))[0][3:] == (None, None)


def test_null_keys(spark, scratch_dir):
    d = write_lines(spark, replace(SALES_MIN, 4, product_line=None), scratch_dir + "/line")
    top = sorted(rows(deck.report_top_products(spark, d)))
    assert top[2] == (3, None)
    trend = by(deck.report_top3_trend(spark, d), "month_label")
    assert "Jan-2024" not in trend and all(v["p3"] == Decimal("0.00") for v in trend.values())
    d = write_lines(spark, replace(SALES_MIN, 2, state=None), scratch_dir + "/state")
    regions = sorted(rows(deck.report_region_trend(spark, d)))
    assert all(r[3] is None for r in regions)


def test_few_keys_no_history_and_empty(spark, scratch_dir):
    two = [r for r in SALES_MIN if r[1] in ("Cars", "Bikes")]
    d = write_lines(spark, two, scratch_dir + "/two")
    assert len(rows(deck.report_top_products(spark, d))) == 2
    assert all(r["p3"] == Decimal("0.00") for r in deck.report_top3_trend(spark, d).collect())
    recent = [r for r in SALES_MIN if r[0] >= "2024-04-01"]
    d = write_lines(spark, recent, scratch_dir + "/recent")
    assert rows(deck.report_top_products(spark, d)) == []
    assert rows(deck.report_best_month(spark, d)) == []
    assert len(rows(deck.report_scorecard(spark, d))) == 3
    d = write_lines(spark, [], scratch_dir + "/empty")
    for job in [deck.report_top_products, deck.report_top3_trend, deck.report_scorecard,
                deck.report_region_trend, deck.report_headline_change, deck.report_best_month]:
        assert rows(job(spark, d)) == []
    anchor = rows(deck.anchor_periods(spark, d))
    assert anchor == [(None, None, None, None, 0)]
    cube = rows(analytics.revenue_cube(spark, d))
    assert cube == [(7, None, None, None, None, 0)]


def test_row_order_and_partitioning_change_nothing(spark, scratch_dir):
    d1 = write_lines(spark, SALES_MIN, scratch_dir + "/a")
    d2 = write_lines(spark, list(reversed(SALES_MIN)), scratch_dir + "/b")
    for job in [deck.report_top6_trend, deck.report_scorecard, deck.report_region_trend]:
        assert sorted(rows(job(spark, d1))) == sorted(rows(job(spark, d2)))


def test_late_months_never_change_ranking(spark, scratch_dir):
    changed = replace(SALES_MIN, 12, quantity=900)
    d1 = write_lines(spark, SALES_MIN, scratch_dir + "/a")
    d2 = write_lines(spark, changed, scratch_dir + "/b")
    assert rows(deck.report_top_products(spark, d1)) == rows(deck.report_top_products(spark, d2))
