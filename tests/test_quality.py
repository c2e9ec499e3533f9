"""Data-hygiene jobs against brute-force answers computed in Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

from compare import diff
from salescope.functions.text import normal_form
from salescope.plans import quality
from salescope.sources import tables
from salescope.sources.tables import ORDER_LINE_SCHEMA


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_latest_version_is_idempotent_and_unique(spark, data_root, scratch_dir):
    lines = tables.order_lines(spark, os.path.join(data_root, "odd"))
    latest = quality.latest_versions(lines)
    keys = [(r[0], r[1]) for r in latest.select("order_number", "order_line_number").collect()]
    assert len(keys) == len(set(keys))
    expected = defaultdict(set)
    for r in lines.collect():
        expected[(r["order_number"], r["order_line_number"])].add(tuple(r))
    for r in latest.collect():
        versions = expected[(r["order_number"], r["order_line_number"])]
        assert r["versions"] == len(versions)
        assert r["loaded_at"] == max(v[-1] for v in versions)
    again = quality.latest_versions(latest.drop("versions"))
    assert {r["versions"] for r in again.collect()} == {1}


def _line(n, k, loaded, qty, price, status="Shipped"):
    return (n, k, dt.date(2024, 1, 5), 7, "P01-0001", "Cars", qty, Decimal(price), "NA", "USA", "CA",
            "city", status, None, loaded)


def test_key_conflicts_and_revisions(spark):
    t0, t1, t2 = (dt.datetime(2024, 1, d, 12) for d in (5, 6, 7))
    # Made-up order lines: repeats, re-sent versions and a tie at one load time.
    data = [
        _line(1, 1, t0, 5, "10.00"), _line(1, 1, t0, 5, "10.00"),   # an exact repeat
        _line(1, 1, t1, 6, "11.00"),                                # a later version
        _line(2, 1, t0, 1, "1.00"), _line(2, 1, t0, 2, "1.00"),     # two versions at one time
        _line(3, 1, t0, 9, "9.00"),
    ]
    lines = spark.createDataFrame(data, ORDER_LINE_SCHEMA)
    # Revisions are made up: an update, a later price-only update, a stale
    # status change and a delete of another line.
    revisions = spark.createDataFrame([
        (10, 1, 1, "update", "Disputed", 7, None, t1),
        (11, 1, 1, "update", None, None, Decimal("12.50"), t2),
        (12, 1, 1, "update", "On Hold", None, None, t0),
        (13, 3, 1, "delete", None, None, None, t1),
        (14, 9, 9, "update", "Shipped", 1, None, t1),
    ], "revision_id bigint, order_number bigint, order_line_number int, op string, status string, "
       "quantity_ordered int, price_each decimal(12,2), revised_at timestamp")
    base = quality.latest_versions(lines)
    current = {(r[0], r[1]): r for r in quality.apply_revisions(base, quality.revision_state(revisions)).collect()}
    assert set(current) == {(1, 1), (2, 1)}
    assert (current[(1, 1)]["status"], current[(1, 1)]["quantity_ordered"],
            current[(1, 1)]["price_each"]) == ("Disputed", 7, Decimal("12.50"))
    assert current[(1, 1)]["last_revised_at"] == t2
    assert current[(2, 1)]["last_revised_at"] is None


def test_key_conflicts_on_odd_table(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {(r[0], r[1]): r for r in quality.key_conflicts(spark, d).collect()}
    versions = defaultdict(set)
    for r in tables.order_lines(spark, d).collect():
        versions[(r["order_number"], r["order_line_number"])].add(tuple(r))
    multi = {k: v for k, v in versions.items() if len(v) >= 2}
    assert set(got) == set(multi)
    for k, vs in multi.items():
        first = min(v[-1] for v in vs)
        at_first = [v for v in vs if v[-1] == first]
        expected_q = at_first[0][6] if len(at_first) == 1 else None
        assert got[k]["versions"] == len(vs)
        assert got[k]["first_quantity"] == expected_q


def test_repeated_rows(spark, data_root):
    d = os.path.join(data_root, "odd")
    report = rows(quality.repeated_row_report(spark, d))
    total_rows = tables.order_lines(spark, d).count()
    distinct = tables.order_lines(spark, d).distinct().count()
    assert sum(r[1] for r in report) == total_rows
    assert sum(r[2] for r in report) == distinct
    assert all(r[3] >= 0 for r in report)


def test_variants_and_mismatch(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    variants = quality.product_line_variants(spark, d).collect()
    import unicodedata
    for r in variants:
        assert r["normal_form"] == unicodedata.normalize("NFC", r["variant"]).strip().lower()
    mismatch = quality.catalog_line_mismatch(spark, d).collect()
    assert all(r["typed_line"] != r["catalog_line"] for r in mismatch)
    assert any(r["variant_only"] for r in mismatch)


def test_current_status_revenue_adds_up(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    by_status = quality.current_status_revenue(spark, d)
    current = quality.current_lines(spark, d).filter("order_date is not null")
    from pyspark.sql import functions as F
    expected = current.groupBy(F.trunc("order_date", "month")).agg(
        F.sum(F.col("quantity_ordered") * F.col("price_each")).cast("decimal(33,2)"))
    got = by_status.groupBy("month_start").agg(F.sum("revenue").cast("decimal(33,2)"))
    assert not diff(rows(got), rows(expected))


def test_letters_that_change_spelling_with_case_are_variants(spark):
    pairs = spark.createDataFrame([("STRASSE", "Straße "), ("Cars", "Car")], "a string, b string")
    same = pairs.select(normal_form("a", True) == normal_form("b", True)).collect()
    assert [r[0] for r in same] == [True, False]
