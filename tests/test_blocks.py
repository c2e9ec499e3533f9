"""Building blocks on the hand-built table, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import SALES_MIN, write_lines
from salescope.plans import blocks


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    # Two made-up rows without a territory or a price join the hand-built ones.
    extra = [("2024-04-02", "Planes", 1, None, "NA", "USA", None), ("2024-04-03", "Boats", 2, "4.00", None, None, None)]
    return write_lines(spark, SALES_MIN + extra, str(tmp_path_factory.mktemp("lines")))


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def day(text):
    return dt.date.fromisoformat(text)


def test_regions_are_added_to_the_report_columns(spark, data):
    got = blocks.project_columns(spark, data)
    assert got.columns[-2:] == ["state", "region"] and got.count() == 17
    assert set(rows(got, "territory", "region")) == {
        ("EMEA", "EMEA"), ("APAC", "APAC"), ("NA", "USA-CA"), ("NA", "USA-NY"), ("NA", "Canada-BC"), ("NA", None), (None, None)}


def test_history_of_the_best_line(spark, data):
    got = blocks.filter_scalar_subquery(spark, data)
    assert got.count() == 4 and set(rows(got, "product_line", "order_date")) == {
        ("Cars", day(d)) for d in ("2023-05-31", "2023-06-01", "2023-12-15", "2024-03-31")}


def test_empty_cells_become_zero(spark, data):
    got = {r.month_label: (r.r1, r.r2) for r in blocks.fill_nulls(spark, data).collect()}
    assert got["Jun-2023"] == (500, 0) and got["Dec-2023"] == (0, 1200) and len(got) == 5


def test_anchor_stands_beside_every_row(spark, data):
    got = blocks.join_cross_anchor(spark, data)
    assert got.count() == 17 and rows(got.select("anchor_date").distinct()) == [(day("2024-05-31"),)]


def test_rows_get_the_slot_of_their_line(spark, data):
    got = rows(blocks.join_rank_lookup(spark, data).select("product_line", "slot").distinct())
    assert got == [("Bikes", 2), ("Cars", 1), ("Planes", 3), ("Ships", 4), ("Trains", 5), ("Trucks", 6)]
    assert blocks.join_rank_lookup(spark, data).where("order_date < '2023-06-01'").isEmpty()


def test_revenue_by_months_back(spark, data):
    got = {r.product_line: tuple(r)[1:] for r in blocks.agg_pivot_by_month_offset(spark, data).collect()}
    assert got["Cars"] == (1200, 0, 0, 500, 800, 700) and got["Planes"] == (0, 600, 0, 0, 0, 0)
    assert got["Ships"] == (0, 0, 0, 225, 0, Decimal("5100.50")) and got["Boats"] == (0, 0, 0, 10, 8, 0)


def test_totals_beside_the_row_before(spark, data):
    totals = {r.month_label: (r.p1, r.p2, r.p3, r.total) for r in blocks.agg_row_total(spark, data).collect()}
    assert totals["Dec-2023"] == (1200, 400, 0, 1600) and totals["Jan-2024"] == (0, 0, 600, 600)
    assert set(rows(blocks.window_previous_row(spark, data))) == {(day(d), t, p) for d, t, p in [
        ("2023-06-01", 500, None), ("2023-12-01", 1600, 500), ("2024-01-01", 600, 1600), ("2024-02-01", 450, 600),
        ("2024-03-01", 500, 450), ("2024-04-01", 800, 500), ("2024-05-01", 820, 800)]}


def test_shares_of_the_six_lines(spark, data):
    got = blocks.window_share_of_total(spark, data).sort("slot").collect()
    assert [r.share for r in got] == pytest.approx([64, 17, 12, 4.5, 2.1, 0.4])


def test_positions(spark, data):
    months = [r.month_label for r in blocks.sort_chronological(spark, data).sort("position").collect()]
    assert months == ["May-2023", "Jun-2023", "Dec-2023", "Jan-2024", "Feb-2024", "Mar-2024", "Apr-2024", "May-2024"]
    assert rows(blocks.sort_by_position(spark, data), "position", "product_line") == [(1, "Bikes"), (2, "Cars"), (3, "Ships")]


def test_months_back_keep_to_the_end_of_the_month(spark, data):
    got = rows(blocks.fn_subtract_months(spark, data), "months", "shifted")
    assert got == sorted(((n, day(d)) for n, d in [(1, "2024-04-30"), (2, "2024-03-31"), (3, "2024-02-29"), (4, "2024-01-31"),
                                                   (5, "2023-12-31"), (11, "2023-06-30")]), key=repr)


def test_labels_read_back_as_months(spark, data):
    got = blocks.fn_parse_month_label(spark, data).collect()
    assert len(got) == 8 and all(r.parsed == r.month_start for r in got)


def test_conditions_and_defaults(spark, data):
    assert rows(blocks.fn_case_when(spark, data)) == sorted([
        ("NA", "North America", "North America"), ("EMEA", "Rest of world", None), ("APAC", "Rest of world", None),
        (None, "Rest of world", None)], key=repr)
    got = {(r.month_start, r.product_line): (r.revenue, r.revenue_or_zero) for r in blocks.fn_coalesce(spark, data).collect()}
    assert got[day("2024-04-01"), "Planes"] == (None, 0) and got[day("2024-04-01"), "Cars"] == (800, 800)
