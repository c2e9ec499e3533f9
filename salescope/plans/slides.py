"""The deck as a renderer places it: every text of its slides, and the data of its
charts, for one deck or for many at once.

``slide_texts`` and ``chart_data`` build on the reports in ``deck``. With
``groups`` (say, the territory) one plan makes a deck for every group. The jobs
answer from a monthly rollup written once, so the order lines are read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.columns import MONEY, region_by_country
from salescope.operators.joins import join_ranked
from salescope.plans import deck
from salescope.plans.periods import Periods, periods_of
from salescope.plans.rollup import stored_facts
from salescope.plans.sales_table import sales_table_build
from salescope.session import run_folder
from salescope.sources import tables

PLACE = ["slide", "shape", "field", "row_pos", "col_pos"]


def _placed(texts: DataFrame, slide: int, shape: Column, groups: Sequence[str]) -> DataFrame:
    """Texts with their place; only table cells have positions of their own."""
    positions = [F.col(c) if c in texts.columns else F.lit(0).alias(c) for c in ("row_pos", "col_pos")]
    return texts.select(*groups, F.lit(slide).alias("slide"), shape.alias("shape"), "field", *positions, "text")


def _cards(cards: DataFrame, slide: int, shape: str, fields: deck.CardFields, groups: Sequence[str]) -> DataFrame:
    return _placed(deck.card_texts(cards, fields, groups), slide, F.concat(F.lit(shape), F.col("slot")), groups)


def slide_texts(facts: DataFrame, p: Periods, groups: Sequence[str] = (), region: Column | None = None) -> DataFrame:
    """(slide, shape, field, row_pos, col_pos, text): every headline, card and table text."""
    trend = deck.slot_trend(facts, p, 3, groups=groups)
    shares = deck.mix_share(deck.rank_history_lines(facts, p, 6, groups=groups), groups)
    regions = deck.best_month(*deck.region_trend(facts, p, region=region, groups=groups), groups=groups)
    fields = deck.BEST_MONTH_CARD
    headline = deck.headline_change(trend, groups=groups).select(
        *groups, F.lit("percent").alias("field"), F.col("change_label").alias("text"))
    cells = deck.table_cells(deck.scorecard(facts, p, groups=groups), groups=groups)
    return reduce(DataFrame.unionByName, [
        _cards(deck.latest_cards(facts, p, trend=trend, groups=groups), 2, "product_", deck.PRODUCT_CARD, groups),
        _placed(headline, 2, F.lit("summary"), groups),
        _placed(cells.withColumn("field", F.lit("cell")), 3, F.lit("table"), groups),
        _cards(shares, 4, "product_", deck.SHARE_CARD, groups),
        _cards(regions, 5, "best_month_", {k: fields[k] for k in ("date", "sales")}, groups),
        _cards(regions, 5, "region_", {"name": fields["region"]}, groups)])


def chart_data(facts: DataFrame, p: Periods, groups: Sequence[str] = (), region: Column | None = None) -> DataFrame:
    """(slide, chart, category_pos, category, series_pos, series, value): all charts.

    Line charts have all their slots, filled or not. The bar chart has the regions
    that were ranked, named as ranked, with 0 in empty months.
    """
    shares = deck.mix_share(deck.rank_history_lines(facts, p, 6, groups=groups), groups)
    trend, regions = deck.region_trend(facts, p, region=region, groups=groups)
    bars = join_ranked(deck.chart_series(trend, "r", 2, groups=groups).drop("series"),
                       regions.select(*groups, F.col("slot").alias("series_pos"), F.col("region").alias("series")),
                       ["series_pos"], groups).withColumn("value", F.coalesce("value", F.lit(0)))
    charts = [(2, "line_chart", deck.chart_series(deck.slot_trend(facts, p, 3, groups=groups), "p", 3, groups=groups)),
              (4, "pie_chart", deck.share_chart(shares, groups=groups)),
              (4, "line_chart", deck.chart_series(deck.slot_trend(facts, p, 6, groups=groups), "p", 6, groups=groups)),
              (5, "bar_chart", bars)]
    return reduce(DataFrame.unionByName, [chart.select(
        *groups, F.lit(slide).alias("slide"), F.lit(name).alias("chart"), "category_pos", "category", "series_pos",
        "series", F.col("value").cast(MONEY).alias("value")) for slide, name, chart in charts])


def deck_slide_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text of the deck over all order lines."""
    facts = stored_facts(tables.order_lines(spark, data_dir))
    return slide_texts(facts, periods_of(facts))


def deck_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data of all four charts of the deck."""
    facts = stored_facts(tables.order_lines(spark, data_dir))
    return chart_data(facts, periods_of(facts))


def decks_by_territory(spark: SparkSession, data_dir: str, charts: str | None = None) -> DataFrame:
    """The texts of a deck for every territory; their chart data is written to ``charts``.

    All decks report the latest month of the whole table. Regions are keyed by
    country, which shows where inside its territory the best line sells.
    """
    facts = stored_facts(tables.order_lines(spark, data_dir))
    p, groups, region = periods_of(facts), ["territory"], region_by_country()
    chart_data(facts, p, groups, region).write.mode("overwrite").parquet(
        charts or f"{run_folder(spark, 'territory_decks')}/charts")
    return slide_texts(facts, p, groups, region)


def restated_texts(lines: DataFrame, as_of: Column) -> DataFrame:
    """Texts of the deck made at ``as_of`` that would read differently today.

    The deck of that time used the rows loaded by then; today's uses all rows of the
    same months. Both are made in one plan, as two groups of the same table.
    """
    early = F.col("loaded_at") <= as_of
    then = periods_of(lines.filter(early))
    both, new = (F.array(*map(F.lit, decks)) for decks in (["old", "new"], ["new"]))
    dated = lines.filter(then.history(lag=0)).withColumn("deck", F.explode(F.when(early, both).otherwise(new)))
    texts = slide_texts(stored_facts(dated, ["deck"]), then, ["deck"])
    old, new = (F.max(F.when(F.col("deck") == d, F.col("text"))).alias(f"{d}_text") for d in ("old", "new"))
    return texts.groupBy(*PLACE).agg(old, new).filter(~F.col("old_text").eqNullSafe(F.col("new_text")))


def deck_restatement(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Texts of an earlier deck that late or corrected order lines have changed since;
    the deck made at ``as_of`` (a UTC time), by default at the start of the latest month."""
    lines = tables.order_lines(spark, data_dir)
    time = as_of or f"{periods_of(lines).month(0)} 00:00:00"
    return restated_texts(lines, F.lit(f"{time}+00:00").try_cast("timestamp"))


def deck_clean_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text of the deck made from the order lines as stored and from the clean
    sales table, side by side, and whether it differs. Each deck reports the latest
    month of its own rows."""
    decks = []
    for name, lines in (("raw", tables.order_lines(spark, data_dir)), ("clean", sales_table_build(spark, data_dir))):
        facts = stored_facts(lines)
        decks.append(slide_texts(facts, periods_of(facts)).withColumnRenamed("text", f"{name}_text"))
    return (decks[0].join(decks[1], PLACE, "full")
            .withColumn("changed", ~F.col("raw_text").eqNullSafe(F.col("clean_text"))))
