"""Forecasts, anomalies and segments on small tables made up for each case, and
headline changes from tiny bases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtures import lines_df, write_lines
from pyspark.sql import functions as F

from salescope.plans import analytics, deck, outlook


def sale(day: str, line: str, price: str) -> tuple:
    return (day, line, 1, price, "EMEA", "France", None)


def monthly(line: str, price: str, months: int) -> list[dict]:
    return [sale(f"{2022 + m // 12}-{m % 12 + 1:02d}-10", line, price) for m in range(months)]


def test_every_line_is_forecast_from_its_whole_history(spark, scratch_dir):
    rows = monthly("Cars", "100.00", 24) + [sale("2021-03-01", "Ships", "500.00"), sale("2023-12-05", "New", "70.00")]
    got = outlook.revenue_forecast_by_line(spark, write_lines(spark, rows, scratch_dir)).collect()
    months = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    assert sorted((r.product_line, r.month_start) for r in got) == [
        (n, m) for n in ("Cars", "New", "Ships") for m in months]
    assert {r.forecast_revenue for r in got if r.product_line == "Cars"} == {Decimal("100.00")}
    assert {r.forecast_revenue for r in got if r.product_line == "New"} == {Decimal("70.00")}
    assert {r.fitted_months for r in got if r.product_line == "Ships"} == {33}


def test_jump_in_the_latest_month_after_a_flat_year_is_flagged(spark, scratch_dir):
    rows = monthly("Cars", "100.00", 12) + [sale("2023-01-03", "Cars", "500000.00")]
    got = outlook.monthly_revenue_anomalies(spark, write_lines(spark, rows, scratch_dir)).collect()
    assert [(r.month_start, r.direction, r.partial, r.z_score) for r in got] == [
        (dt.date(2023, 1, 1), "high", True, None)]


def test_recency_counts_from_the_latest_order_of_the_table(spark, scratch_dir):
    lines = lines_df(spark, [sale("2024-01-01", "Cars", "5.00"), sale("2024-01-31", "Ships", "5.00")])
    lines.withColumn("customer_id", F.when(F.col("product_line") == "Cars", F.col("customer_id"))) \
        .write.parquet(f"{scratch_dir}/order_lines.parquet")
    got = outlook.customer_segments(spark, scratch_dir).collect()
    assert [(r.customer_id, r.recency_days) for r in got] == [(1, 30)]


def test_change_from_a_tiny_base_does_not_fail(spark, scratch_dir):
    rows = [sale("2023-12-01", "Cars", "1.00"), sale("2024-03-01", "Cars", "0.01"),
            sale("2024-04-01", "Cars", "9000000.00")]
    d = write_lines(spark, rows, scratch_dir)
    for report in (deck.report_headline_change, analytics.headline_change_by_territory):
        row = report(spark, d).first()
        assert row.change_pct is None and row.change_label == "+ 89999999900%"
