"""Placed texts and chart data of one deck, of a deck for every territory, and of an
earlier deck, on the hand-built table and on the given tables."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import SALES_MIN, lines_df, write_lines
from salescope.functions.columns import region_by_country
from salescope.plans import slides
from salescope.plans.periods import facts_from_lines, periods_of
from salescope.sources import tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd(data_root):
    """The tables with NULLs, repeats and odd keys, where they are given."""
    folder = os.path.join(data_root, "odd")
    return folder if os.path.isdir(folder) else os.path.join(data_root, "sf0.01")


def test_every_text_has_its_place(spark, scratch_dir):
    texts = slides.deck_slide_texts(spark, write_lines(spark, SALES_MIN, scratch_dir))
    got = {tuple(r)[:5]: r.text for r in texts.collect()}
    assert got[2, "product_1", "name", 0, 0] == "Cars" and got[2, "product_1", "sales", 0, 0] == "700"
    assert got[2, "summary", "percent", 0, 0] == "+ 2%"
    assert got[3, "table", "cell", 2, 0] == "Cars" and got[3, "table", "cell", 2, 6] == "$700"
    assert got[4, "product_1", "percent", 0, 0] == "64%"
    assert got[5, "best_month_2", "date", 0, 0] == "Dec-2023" and got[5, "best_month_2", "sales", 0, 0] == "1,200"
    assert got[5, "region_2", "name", 0, 0] == "USA-CA"
    assert len(got) == 6 + 1 + 3 * 9 + 12 + 4 + 2


def test_charts_of_all_slides(spark, scratch_dir):
    got = rows(slides.deck_chart_data(spark, write_lines(spark, SALES_MIN, scratch_dir)))
    assert (4, "pie_chart", 1, "Cars", 1, "products", Decimal("64.00")) in got
    assert (2, "line_chart", 7, "May-2024", 1, "P1", Decimal("700.00")) in got
    assert (5, "bar_chart", 1, "Jun-2023", 2, "USA-CA", Decimal("0.00")) in got
    assert len([r for r in got if r[:2] == (4, "line_chart")]) == 7 * 6


def test_a_territory_has_the_deck_of_its_rows_alone(spark, odd, scratch_dir):
    lines = tables.order_lines(spark, odd)
    p = periods_of(lines)
    all_texts = slides.decks_by_territory(spark, odd, f"{scratch_dir}/charts").collect()
    charts = spark.read.parquet(f"{scratch_dir}/charts").collect()
    territories = [r[0] for r in lines.select("territory").distinct().collect()]
    assert None in territories and "NA" in territories
    for territory in (None, "NA", "APAC"):
        facts = facts_from_lines(lines.where(F.col("territory").eqNullSafe(territory)))
        for got, build in ((all_texts, slides.slide_texts), (charts, slides.chart_data)):
            own = sorted((tuple(r)[1:] for r in got if r.territory == territory), key=repr)
            assert own and own == rows(build(facts, p, region=region_by_country()))


def test_restated_texts(spark):
    # May 2024 is loaded on the day of the order; a made-up late row changes December.
    late = SALES_MIN[:-1] + [("2023-12-24", "Cars", 10, "100.00", "NA", "USA", "CA")]
    lines = lines_df(spark, late).withColumn("loaded_at", F.when(
        (F.col("order_date") == "2023-12-24"), F.timestamp_seconds(F.lit(1717000000))).otherwise(F.col("loaded_at")))
    got = {tuple(r)[:5]: tuple(r)[5:] for r in slides.restated_texts(lines, F.lit("2024-05-25 00:00:00+00:00").cast("timestamp")).collect()}
    assert got[5, "best_month_1", "sales", 0, 0] == ("500", "2,200")
    assert got[5, "region_1", "name", 0, 0] == ("EMEA", "USA-CA")
    assert (2, "summary", "percent", 0, 0) not in got
    assert slides.restated_texts(lines, F.lit("2024-07-01 00:00:00+00:00").cast("timestamp")).isEmpty()
    assert slides.restated_texts(lines, F.lit("2020-01-01 00:00:00+00:00").cast("timestamp")).isEmpty()
    # Orders after the month of the earlier deck never matter.
    early = F.lit("2024-04-20 00:00:00+00:00").cast("timestamp")
    assert rows(slides.restated_texts(lines, early)) == rows(slides.restated_texts(lines.where("order_date < '2024-05-01'"), early))


def test_default_restatement_on_the_given_tables(spark, data_root):
    got = slides.deck_restatement(spark, os.path.join(data_root, "sf0.001")).collect()
    assert got and all(r.old_text != r.new_text for r in got)
