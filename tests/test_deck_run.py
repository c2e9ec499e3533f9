"""A whole deck run and the report snapshot on the hand-built table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtures import SALES_MIN, write_lines
from salescope.plans import blocks, deck_run

RUN_TIME = dt.datetime(2024, 5, 17, 9, 30)


def written(spark, manifest):
    """The datasets that a manifest lists, read back; their counts must agree."""
    out = {}
    for r in manifest.collect():
        df = spark.read.parquet(r.path)
        assert df.count() == r.row_count
        out[r.dataset] = df
    return out


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_deck_run_writes_charts_and_cards(spark, scratch_dir):
    data = write_lines(spark, SALES_MIN, scratch_dir)
    got = written(spark, deck_run.deck_data_run(spark, data, f"{scratch_dir}/decks", RUN_TIME))
    assert rows(got["mix_card_texts"].where("slot <= 2")) == [
        (1, "name", "Cars"), (1, "percent", "64%"), (2, "name", "Bikes"), (2, "percent", "17%")]
    assert rows(got["best_month_card_texts"]) == [
        (1, "date", "Jun-2023"), (1, "region", "EMEA"), (1, "sales", "500"),
        (2, "date", "Dec-2023"), (2, "region", "USA-CA"), (2, "sales", "1,200")]
    assert (3, "name", "Planes") in rows(got["card_text_set"])
    assert rows(got["mix_chart"])[0] == (1, "Cars", 1, "products", 64)
    regions = rows(got["region_chart"].where("category = 'Dec-2023'").select("series", "value"))
    assert ("USA-CA", Decimal("1200.00")) in regions and [r[0] for r in regions] == ["EMEA", "USA-CA"]
    assert got["top3_chart"].where("category = 'May-2024' AND series = 'P1'").first().value == Decimal("700.00")
    assert got["chart_series_long"].select("series").distinct().count() == 6


def test_report_bundle_holds_the_data_of_all_slides(spark, scratch_dir):
    data = write_lines(spark, SALES_MIN, scratch_dir)
    got = {r.element: r.slide for r in blocks.report_bundle(spark, data).select("element", "slide").distinct().collect()}
    assert "order_lines.parquet" not in blocks.report_bundle(spark, data)._jdf.queryExecution().toString()
    assert len(got) == 19 and set(got.values()) == {2, 3, 4, 5}
    assert [got[name] for name in ("top3_chart", "mix_chart", "mix_card_texts", "region_chart",
                                   "best_month_card_texts")] == [2, 4, 4, 5, 5]


def test_snapshot_replaces_itself_and_keeps_empty_schemas(spark, scratch_dir):
    data, root = write_lines(spark, SALES_MIN, f"{scratch_dir}/full"), f"{scratch_dir}/reports"
    full = written(spark, deck_run.report_snapshot_write(spark, data, root, RUN_TIME))
    schemas = {name: df.dtypes for name, df in full.items()}
    assert len(full) == 11 and full["report_top_products"].count() == 3
    again = deck_run.report_snapshot_write(spark, data, root, RUN_TIME)
    assert {r.path for r in again.collect()} == {f"{root}/051724_0930/{name}" for name in full}
    assert written(spark, again)["report_top_products"].count() == 3
    empty = write_lines(spark, [], f"{scratch_dir}/empty")
    none = written(spark, deck_run.report_snapshot_write(spark, empty, root, RUN_TIME))
    assert {name: df.dtypes for name, df in none.items()} == schemas
    assert all(df.count() == 0 for df in none.values())
