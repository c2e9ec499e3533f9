"""The monthly revenue deck: rankings, trends, scorecard, mix and regions.

Each builder takes *facts* (order lines or a monthly rollup in the shape of
``periods.FACT_COLUMNS``) and the ``Periods`` anchored on them, so the same
code answers from raw rows or from a stored rollup. Each ``report_*`` job
takes ``(spark, data_dir)``, reads ``order_lines`` and returns one dataset.

Plans stay small after the first aggregation: rankings hold k rows and are
broadcast into the joins that use them, so the only shuffle of fact-sized
data is the partial-aggregated ``groupBy`` on the report's own keys.

Builders take ``groups``, columns that split the facts: each group then gets a
result of its own from the same plan, and a NULL is a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.columns import (MONEY, WHOLE_MONEY, date_lit, month_index,
                                         month_label, region_by_country,
                                         region_by_territory)
from salescope.functions.labels import (currency_label, percent_label, share_label,
                                        signed_percent_label, thousands_label)
from salescope.functions.rounding import (percent_change_half_even,
                                          percent_change_half_up_2, share_half_even)
from salescope.operators.joins import join_null_safe, join_ranked
from salescope.operators.ranking import best_rows, competition_rank, latest_rows
from salescope.operators.series import argmax_earliest, pivot_slots, sum_by_offset, unpivot_slots
from salescope.plans.periods import Periods, facts_from_lines, periods_of
from salescope.sources import tables

# ---------------------------------------------------------------------------
# Builders over facts
# ---------------------------------------------------------------------------


def history_revenue(facts: DataFrame, periods: Periods, key: Column | str = "product_line",
                    name: str = "product_line", lag: int = 2, groups: Sequence[str] = ()) -> DataFrame:
    """Summed revenue per key over months up to M-lag."""
    key_col = F.col(key) if isinstance(key, str) else key
    return (facts.filter(periods.history(lag=lag))
            .groupBy(*groups, key_col.alias(name))
            .agg(F.sum("revenue").cast(MONEY).alias("revenue")))


def rank_history_lines(facts: DataFrame, periods: Periods, k: int = 3,
                       lag: int = 2, groups: Sequence[str] = ()) -> DataFrame:
    """(slot, product_line, revenue): the k lines with most history revenue."""
    ranked = best_rows(history_revenue(facts, periods, lag=lag, groups=groups), "product_line", "revenue", k, groups)
    return ranked.select(*groups, "slot", "product_line", "revenue")


def slot_trend(facts: DataFrame, periods: Periods, k: int, months: int = 12,
               lag: int = 2, groups: Sequence[str] = ()) -> DataFrame:
    """Trailing monthly revenue of the k top history lines, one column per slot.

    A month is present when it holds a row of a ranked line (plain equality,
    so a NULL line matches nothing); cells without revenue are 0.
    """
    ranked = rank_history_lines(facts, periods, k, lag, groups).drop("revenue")
    window = facts.filter(periods.since(months - 1))
    matched = join_ranked(window, ranked, ["product_line"], groups)
    wide = pivot_slots(matched, [*groups, "month_start"], "slot", "revenue", k, "p", fill_zero=True)
    return wide.select(*groups, "month_start", month_label("month_start").alias("month_label"),
                       *[f"p{i}" for i in range(1, k + 1)])


def scorecard(facts: DataFrame, periods: Periods, k: int = 3, groups: Sequence[str] = ()) -> DataFrame:
    """This month's top-k lines with six rounded monthly totals and two
    percent comparisons computed from the unrounded sums."""
    current = facts.filter(periods.since(0))
    by_line = current.groupBy(*groups, "product_line").agg(F.sum("revenue").alias("revenue"))
    ranked = best_rows(by_line, "product_line", "revenue", k, groups).select(*groups, "product_line")
    recent = join_ranked(facts.filter(periods.since(5)), ranked, ["product_line"], groups)
    anchor_idx = month_index(date_lit(periods.anchor_month))
    recent = recent.withColumn("ago", anchor_idx - month_index("month_start"))
    names = ["cm", "pm1", "pm2", "pm3", "pm4", "pm5"]
    sums = sum_by_offset(recent, [*groups, "product_line"], "ago", "revenue", range(6), names)
    c3m = F.col("cm") + F.col("pm1") + F.col("pm2")
    p3m = F.col("pm3") + F.col("pm4") + F.col("pm5")
    rounded = [F.round(F.col(n), 0).cast(WHOLE_MONEY).alias(n)
               for n in ["pm5", "pm4", "pm3", "pm2", "pm1", "cm"]]
    return sums.select(
        *groups, "product_line", *rounded,
        percent_label(percent_change_half_up_2("cm", "pm1")).alias("cm_vs_pm"),
        percent_label(percent_change_half_up_2(c3m, p3m)).alias("c3m_vs_p3m"),
    )


def best_line(facts: DataFrame, periods: Periods, lag: int = 2) -> DataFrame:
    """The single top history line (one row, or none without history)."""
    return rank_history_lines(facts, periods, 1, lag).select("product_line")


def best_line_regions(facts: DataFrame, periods: Periods, region: Column, lag: int = 2,
                      groups: Sequence[str] = ()) -> DataFrame:
    """History revenue by region of the best history line, from one pass:
    history is aggregated by (line, region) once, each line's total is a
    window sum over its regions, and the best line is the one ranked first
    by that total (ties by name, NULL last). A NULL best line matches no row,
    so it has no regions."""
    by_line_region = (facts.filter(periods.history(lag=lag))
                      .groupBy(*groups, "product_line", region.alias("region"))
                      .agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    with_total = by_line_region.withColumn(
        "line_revenue", F.sum("revenue").over(Window.partitionBy(*groups, "product_line")))
    order = Window.partitionBy(*groups).orderBy(F.col("line_revenue").desc_nulls_last(), F.col("product_line").asc_nulls_last())
    ranked = with_total.withColumn("line_rank", F.dense_rank().over(order))
    return ranked.filter((F.col("line_rank") == 1) & F.col("product_line").isNotNull()) \
        .select(*groups, "product_line", "region", "revenue")


def region_ranking(facts: DataFrame, periods: Periods, region: Column, k: int = 2,
                   lag: int = 2) -> DataFrame:
    """(slot, region, revenue): the best line's top-k history regions."""
    regions = best_line_regions(facts, periods, region, lag)
    return best_rows(regions, "region", "revenue", k).select("slot", "region", "revenue")


def region_trend(facts: DataFrame, periods: Periods, k: int = 2, months: int = 12, lag: int = 2,
                 region: Column | None = None, groups: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Trailing monthly revenue of the best line in its top-k regions, keyed by
    territory unless ``region`` says otherwise; empty cells stay NULL. Returns
    (trend, regions)."""
    region = region_by_territory() if region is None else region
    regions_of_best = best_line_regions(facts, periods, region, lag, groups)
    regions = best_rows(regions_of_best, "region", "revenue", k, groups)
    ranked = regions.select(*groups, "product_line", "region", "slot")
    window = join_ranked(facts.filter(periods.since(months - 1)).withColumn("region", region),
                         ranked, ["product_line", "region"], groups)
    wide = pivot_slots(window, [*groups, "month_start"], "slot", "revenue", k, "r", fill_zero=False)
    trend = wide.select(*groups, "month_start", month_label("month_start").alias("month_label"),
                        *[f"r{i}" for i in range(1, k + 1)])
    return trend, regions.select(*groups, "slot", "region", "revenue")


def latest_cards(facts: DataFrame, periods: Periods, k: int = 3, ranked: DataFrame | None = None,
                 trend: DataFrame | None = None, groups: Sequence[str] = ()) -> DataFrame:
    """Each top line's revenue in the last month of its trend, with a label.
    ``ranked`` and ``trend`` may be passed in when already built."""
    ranked = rank_history_lines(facts, periods, k, groups=groups) if ranked is None else ranked
    trend = slot_trend(facts, periods, k, groups=groups) if trend is None else trend
    values = unpivot_slots(latest_rows(trend, "month_start", 1, groups), groups, "p", k, value="revenue")
    cards = join_ranked(values, ranked.select(*groups, "slot", "product_line"), ["slot"], groups)
    return cards.select(*groups, "slot", "product_line", F.col("revenue").cast(MONEY).alias("revenue"),
                        thousands_label("revenue").alias("revenue_label"))


def headline_change(trend: DataFrame, k: int = 3, groups: Sequence[str] = ()) -> DataFrame:
    """Change of the combined top-k revenue between the trend's last two rows
    (which need not be adjacent months); no row with fewer than two."""
    total = sum((F.col(f"p{i}") for i in range(1, k + 1)), F.lit(0))
    last_two = latest_rows(trend.select(*groups, "month_start", total.cast(MONEY).alias("total")),
                           "month_start", 2, groups)
    pair = last_two.groupBy(*groups).agg(
        F.max("month_start").alias("month_start"),
        F.max_by("total", "month_start").alias("total"),
        F.min_by("total", "month_start").alias("previous_total"),
        F.count(F.lit(1)).alias("n"),
    ).filter(F.col("n") == 2)
    change = percent_change_half_even("total", "previous_total")
    return pair.select(*groups, "month_start", "total", "previous_total", change.try_cast("int").alias("change_pct"),
                       signed_percent_label(change).alias("change_label"))


def mix_share(mix: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Whole-percent share of each ranked row within the ranked rows' total."""
    total = F.sum("revenue").over(Window.partitionBy(*groups))
    return mix.withColumn("share_pct", share_half_even("revenue", total))


def best_month(trend: DataFrame, regions: DataFrame, k: int = 2, groups: Sequence[str] = ()) -> DataFrame:
    """Peak month of each regional series after filling empty cells with 0;
    the earliest month wins a tie. Names come from the ranking that produced
    the series."""
    long = unpivot_slots(trend, [*groups, "month_start", "month_label"], "r", k, value="revenue") \
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY))
    named = join_ranked(long, regions.select(*groups, "slot", "region"), ["slot"], groups)
    peak = argmax_earliest(named, [*groups, "slot"], "revenue", "month_start", carry=["month_label", "region"])
    return peak.select(*groups, "slot", "region", "month_label", F.col("revenue").cast(MONEY).alias("revenue"),
                       thousands_label("revenue").alias("revenue_label"))


def chart_series(trend: DataFrame, prefix: str, k: int, series_prefix: str = "P",
                 names: DataFrame | None = None, groups: Sequence[str] = ()) -> DataFrame:
    """A wide trend as chart data: ordered categories and named series. A series
    takes its slot's name in ``names`` (slot, name), or else prefix and number."""
    position = F.row_number().over(Window.partitionBy(*groups).orderBy("month_start"))
    numbered = trend.withColumn("category_pos", position)
    points = F.array(*[F.struct(F.lit(i).alias("series_pos"),
                                F.lit(f"{series_prefix}{i}").alias("series"),
                                F.col(f"{prefix}{i}").alias("value"))
                       for i in range(1, k + 1)])
    chart = numbered.select(*groups, "category_pos", F.col("month_label").alias("category"), F.inline(points))
    if names is None:
        return chart
    named = names.select(*groups, F.col("slot").alias("series_pos"), F.col("name"))
    if groups:
        chart = join_null_safe(chart, named, [*groups, "series_pos"], "left")
    else:
        chart = chart.join(F.broadcast(named), "series_pos", "left")
    return chart \
        .withColumn("series", F.coalesce("name", "series")) \
        .select(*groups, "category_pos", "category", "series_pos", "series", "value")


def share_chart(shares: DataFrame, series: str = "products", groups: Sequence[str] = ()) -> DataFrame:
    """Ranked shares as chart data: one series with a category for each line."""
    return shares.select(*groups, F.col("slot").alias("category_pos"), F.col("product_line").alias("category"),
                         F.lit(1).alias("series_pos"), F.lit(series).alias("series"),
                         F.col("share_pct").alias("value"))


SCORECARD_COLUMNS = ["product_line", "pm5", "pm4", "pm3", "pm2", "pm1", "cm", "cm_vs_pm", "c3m_vs_p3m"]


def table_cells(card: DataFrame, columns: list[str] = SCORECARD_COLUMNS,
                order_by: str = "product_line", groups: Sequence[str] = ()) -> DataFrame:
    """A small result as display cells: strings pass through, numbers become
    whole dollars with thousands separators."""
    types = dict(card.dtypes)
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(F.col(order_by).asc_nulls_last()))
    numbered = card.withColumn("row_pos", position)
    cells = []
    for pos, name in enumerate(columns):
        text = F.col(name) if types[name] == "string" else currency_label(name)
        cells.append(F.struct(F.lit(pos).alias("col_pos"), F.lit(name).alias("col_name"),
                              text.alias("text")))
    return numbered.select(*groups, "row_pos", F.inline(F.array(*cells)))


# What fills each field of a card: a column, or a column and the label it is written as.
CardFields = dict[str, str | tuple[str, Callable[[str], Column]]]
PRODUCT_CARD: CardFields = {"name": "product_line", "sales": ("revenue", thousands_label)}
SHARE_CARD: CardFields = {"name": "product_line", "percent": ("share_pct", share_label)}
BEST_MONTH_CARD: CardFields = {"date": "month_label", "sales": ("revenue", thousands_label), "region": "region"}


def card_texts(cards: DataFrame, fields: CardFields = PRODUCT_CARD, groups: Sequence[str] = ()) -> DataFrame:
    """Cards as (slot, field, text), one row for each of ``fields``."""
    def text(source: str | tuple[str, Callable[[str], Column]]) -> Column:
        return F.col(source).cast("string") if isinstance(source, str) else source[1](source[0])

    pairs = F.array(*[F.struct(F.lit(field).alias("field"), text(c).alias("text")) for field, c in fields.items()])
    return cards.select(*groups, "slot", F.inline(pairs))


def region_revenue(facts: DataFrame, region: Column) -> DataFrame:
    """Monthly revenue and line count per region over all lines."""
    return (facts.groupBy("month_start", region.alias("region"))
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                 F.sum("line_count").cast("long").alias("line_count")))


# ---------------------------------------------------------------------------
# Jobs over order_lines
# ---------------------------------------------------------------------------


def deck_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Periods]:
    facts = facts_from_lines(tables.order_lines(spark, data_dir))
    return facts, periods_of(facts)


def anchor_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anchor date and month, the end of history and the start of the
    trailing year, and how many rows fall in the anchor month."""
    lines = tables.order_lines(spark, data_dir)
    p = periods_of(lines)
    rows = lines.filter(p.since(0)).agg(F.count(F.lit(1)).alias("anchor_month_rows"))
    anchor = date_lit(p.anchor_date)
    return rows.select(
        anchor.alias("anchor_date"),
        (F.year(anchor) * 100 + F.month(anchor)).cast("int").alias("anchor_month"),
        p.lit(2).alias("history_end"),
        p.lit(11).alias("trailing_start"),
        F.col("anchor_month_rows").cast("long"),
    )


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three product lines with most revenue up to two months before M."""
    facts, p = deck_inputs(spark, data_dir)
    return rank_history_lines(facts, p, 3).select("slot", "product_line")


def report_top3_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month revenue of the three top history lines."""
    facts, p = deck_inputs(spark, data_dir)
    return slot_trend(facts, p, 3)


def report_top6_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month revenue of the six top history lines."""
    facts, p = deck_inputs(spark, data_dir)
    return slot_trend(facts, p, 6)


def report_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anchor month's top three lines with six monthly totals and the
    month-on-month and three-month comparisons."""
    facts, p = deck_inputs(spark, data_dir)
    return scorecard(facts, p, 3)


def report_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six top history lines with their history revenue."""
    facts, p = deck_inputs(spark, data_dir)
    return rank_history_lines(facts, p, 6)


def report_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best line's trailing monthly revenue in its two top territory-keyed regions."""
    facts, p = deck_inputs(spark, data_dir)
    return region_trend(facts, p)[0]


def report_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best line's two top history regions keyed by country."""
    facts, p = deck_inputs(spark, data_dir)
    return region_ranking(facts, p, region_by_country(), 2).select("slot", "region")


def report_latest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card values: each top line's revenue in the trend's latest month."""
    facts, p = deck_inputs(spark, data_dir)
    return latest_cards(facts, p, 3)


def report_headline_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-percent change of the top three lines between the trend's last two months."""
    facts, p = deck_inputs(spark, data_dir)
    return headline_change(slot_trend(facts, p, 3), 3)


def region_trend_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region trend in long form, each series named as its own ranking names it, next
    to the country-keyed name that the deck's region list gives the same slot."""
    facts, p = deck_inputs(spark, data_dir)
    trend, regions = region_trend(facts, p)
    labels = region_ranking(facts, p, region_by_country(), 2).select("slot", F.col("region").alias("country_label"))
    names = regions.select("slot", "region").join(F.broadcast(labels), "slot", "left")
    return (unpivot_slots(trend, ["month_start", "month_label"], "r", 2, value="revenue")
            .join(F.broadcast(names), "slot")
            .select("month_start", "month_label", "slot", "region", "country_label",
                    F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue")))


def report_mix_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-percent share of each top-six line within the six lines' total."""
    facts, p = deck_inputs(spark, data_dir)
    return mix_share(rank_history_lines(facts, p, 6)).select("slot", "product_line", "share_pct")


def report_best_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak month of each of the best line's two regional series."""
    facts, p = deck_inputs(spark, data_dir)
    trend, regions = region_trend(facts, p)
    return best_month(trend, regions)


def revenue_rank_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history line's revenue with its standard competition rank."""
    facts, p = deck_inputs(spark, data_dir)
    return competition_rank(history_revenue(facts, p), "revenue")


def chart_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-line trend as (category, series, value) chart points."""
    facts, p = deck_inputs(spark, data_dir)
    return chart_series(slot_trend(facts, p, 6), "p", 6)


def scorecard_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard as table cells, money in whole dollars."""
    facts, p = deck_inputs(spark, data_dir)
    return table_cells(scorecard(facts, p, 3))


def card_text_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-card texts as (slot, field, text) pairs."""
    facts, p = deck_inputs(spark, data_dir)
    return card_texts(latest_cards(facts, p, 3))


def region_revenue_territory_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per region, keyed by territory with NA states split out."""
    facts = facts_from_lines(tables.order_lines(spark, data_dir))
    return region_revenue(facts, region_by_territory())


def region_revenue_country_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per region, keyed by country with NA states split out."""
    facts = facts_from_lines(tables.order_lines(spark, data_dir))
    return region_revenue(facts, region_by_country())


def top_products_as_of(lines: DataFrame, as_of: Column, k: int = 3) -> DataFrame:
    """The top-k history lines as the table read at ``as_of`` (rows loaded by then)."""
    visible = lines.filter(F.col("loaded_at") <= as_of)
    facts = facts_from_lines(visible)
    return rank_history_lines(facts, periods_of(facts), k).select("slot", "product_line")


def report_top_products_as_of(spark: SparkSession, data_dir: str,
                              as_of: str | None = None) -> DataFrame:
    """The top-three report as it read at ``as_of`` (a UTC timestamp string);
    by default at the start of the month of the latest load, i.e. the deck of
    the previous month as it was sent."""
    lines = tables.order_lines(spark, data_dir)
    if as_of is None:
        cutoff = lines.agg(F.date_trunc("month", F.max("loaded_at"))).scalar()
    else:
        cutoff = F.to_timestamp(F.lit(as_of))
    return top_products_as_of(lines, cutoff)
