"""The building blocks of the deck reports, each runnable on its own.

Every function takes ``(spark, data_dir)``, applies one operation (a scan,
filter, join, aggregation, window, sort, scalar function or reshaping) to
the whole ``order_lines`` table or to a report built from it, and returns
the result. They document and exercise the pieces the reports are made of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.columns import (MONEY, month_label, month_start,
                                         parse_month_label, region_by_country,
                                         region_by_territory, revenue, year_month)
from salescope.functions.labels import (currency_label, percent_label, signed_percent_label,
                                        thousands_label)
from salescope.functions.rounding import percent_change_half_even, percent_change_half_up_2
from salescope.operators.ranking import attach_slots, semi_join_keys, top_k
from salescope.operators.series import argmax_earliest, row_total, unpivot_slots
from salescope.plans import deck
from salescope.plans.deck import deck_inputs
from salescope.plans.periods import facts_from_lines, periods_of
from salescope.sources import tables
from salescope.sources.load import to_report_schema
from salescope.sources.sql_text import packaged_report_sql, run_report_sql


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.order_lines(spark, data_dir)


# Scans and sources -----------------------------------------------------------

def scan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table in the seven-column report schema."""
    return to_report_schema(_lines(spark, data_dir)).drop("month_start")


def source_sql_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """A packaged report statement run from its file over the ``sales`` view."""
    return run_report_sql(spark, _lines(spark, data_dir), packaged_report_sql("top_history_lines"),
                          args={"k": 3, "lag": 2})


# Projections and filters -------------------------------------------------------

def project_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's revenue (NULL when a factor is NULL)."""
    lines = _lines(spark, data_dir)
    return lines.select("order_number", "order_line_number", "quantity_ordered", "price_each",
                        revenue().alias("revenue"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All report columns kept and the territory-keyed region appended."""
    return scan_sales(spark, data_dir).withColumn("region", region_by_territory())


def _region_counts(spark: SparkSession, data_dir: str, region) -> DataFrame:
    return (_lines(spark, data_dir).groupBy("territory", "country", "state", region.alias("region"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def region_by_territory_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (territory, country, state) with its territory-keyed region."""
    return _region_counts(spark, data_dir, region_by_territory())


def region_by_country_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (territory, country, state) with its country-keyed region."""
    return _region_counts(spark, data_dir, region_by_country())


def filter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all months up to M-2."""
    lines = _lines(spark, data_dir)
    return lines.filter(periods_of(lines).history())


def filter_current_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the anchor month M."""
    lines = _lines(spark, data_dir)
    return lines.filter(periods_of(lines).since(0))


def filter_trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the twelve months M-11..M."""
    lines = _lines(spark, data_dir)
    return lines.filter(periods_of(lines).since(11))


def filter_scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of the best history line, named by a scalar subquery."""
    lines = _lines(spark, data_dir)
    facts, p = facts_from_lines(lines), periods_of(lines)
    best = deck.best_line(facts, p).scalar()
    return lines.filter((F.col("product_line") == best) & p.history())


def cte_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region trend written as a chain of CTEs, one of which shadows
    ``sales`` while the earlier ones still read the base table."""
    return run_report_sql(spark, _lines(spark, data_dir), packaged_report_sql("region_trend"))


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region trend with empty cells filled with 0."""
    facts, p = deck_inputs(spark, data_dir)
    return deck.region_trend(facts, p)[0].fillna(0)


# Joins -----------------------------------------------------------------------

def join_cross_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the table's anchor date attached (a scalar subquery, so
    no join is needed)."""
    lines = _lines(spark, data_dir)
    anchor = lines.agg(F.max("order_date")).scalar()
    return lines.select("order_number", "order_line_number", "order_date",
                        anchor.alias("anchor_date"))


def join_semi_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose product line is one of the three top history lines."""
    lines = _lines(spark, data_dir)
    facts, p = facts_from_lines(lines), periods_of(lines)
    keys = deck.rank_history_lines(facts, p, 3).select("product_line")
    return semi_join_keys(lines, keys, "product_line")


def join_rank_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-year rows of the top six lines with the slot of their line."""
    facts, p = deck_inputs(spark, data_dir)
    ranked = deck.rank_history_lines(facts, p, 6)
    return attach_slots(facts.filter(p.since(11)), ranked, "product_line")


# Aggregations ----------------------------------------------------------------

def agg_anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest order date of the unfiltered table."""
    return _lines(spark, data_dir).agg(F.max("order_date").alias("anchor_date"))


def agg_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product line."""
    facts = facts_from_lines(_lines(spark, data_dir))
    return facts.groupBy("product_line").agg(F.sum("revenue").cast(MONEY).alias("revenue"))


def agg_sum_by_expr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per computed key: the month label."""
    facts = facts_from_lines(_lines(spark, data_dir))
    return facts.groupBy(month_label("month_start").alias("month_label")) \
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))


def agg_pivot_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row per trailing month and a column per history rank (top three)."""
    facts, p = deck_inputs(spark, data_dir)
    return deck.slot_trend(facts, p, 3)


def agg_pivot_by_month_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of every line in each of the months M-5..M, unrounded."""
    facts, p = deck_inputs(spark, data_dir)
    recent = facts.filter(p.since(5))
    names = ["pm5", "pm4", "pm3", "pm2", "pm1", "cm"]
    cells = [F.coalesce(F.sum(F.when(F.col("month_start") == p.lit(5 - i), F.col("revenue"))), F.lit(0))
             .cast(MONEY).alias(n) for i, n in enumerate(names)]
    return recent.groupBy("product_line").agg(*cells)


def agg_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct product lines as stored."""
    return _lines(spark, data_dir).select("product_line").distinct()


def agg_row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-three trend row with the total across its series."""
    facts, p = deck_inputs(spark, data_dir)
    trend = deck.slot_trend(facts, p, 3)
    return trend.withColumn("total", row_total(["p1", "p2", "p3"]).cast(MONEY))


def agg_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak month of each top-three trend series (earliest on a tie)."""
    facts, p = deck_inputs(spark, data_dir)
    long = unpivot_slots(deck.slot_trend(facts, p, 3), ["month_start"], "p", 3, value="revenue")
    return argmax_earliest(long, ["slot"], "revenue", "month_start")


# Windows -----------------------------------------------------------------------

def window_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition rank of every history line by revenue."""
    from salescope.plans.deck import revenue_rank_with_ties
    return revenue_rank_with_ties(spark, data_dir)


def window_previous_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-three trend month's total beside the previous row's total."""
    trend = agg_row_total(spark, data_dir)
    return trend.select("month_start", "total",
                        F.lag("total").over(Window.orderBy("month_start")).alias("previous_total"))


def window_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-six line's percent of the six lines' revenue, unrounded."""
    facts, p = deck_inputs(spark, data_dir)
    mix = deck.rank_history_lines(facts, p, 6)
    total = F.sum("revenue").over(Window.partitionBy())
    return mix.withColumn("share", F.try_divide(F.col("revenue").cast("double") * 100,
                                                total.cast("double")))


# Sorts and limits ----------------------------------------------------------------

def top_k_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three lines with most revenue over the whole table."""
    return top_k(agg_sum_by_key(spark, data_dir), "product_line", "revenue", 3)


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month labels ordered by the month they name, not by their text."""
    labels = agg_sum_by_expr(spark, data_dir).filter(F.col("month_label").isNotNull())
    month = parse_month_label("month_label")
    return labels.withColumn("month_start", month) \
        .withColumn("position", F.row_number().over(Window.orderBy(month)))


def sort_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard numbered by its first column, the product line."""
    facts, p = deck_inputs(spark, data_dir)
    card = deck.scorecard(facts, p, 3)
    return card.withColumn("position", F.row_number().over(Window.orderBy(card.columns[0])))


def take_last_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last row of the top-three trend."""
    facts, p = deck_inputs(spark, data_dir)
    return deck.slot_trend(facts, p, 3).orderBy(F.desc("month_start")).limit(1)


# Scalar functions ---------------------------------------------------------------

def _monthly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = facts_from_lines(_lines(spark, data_dir))
    return facts.groupBy("month_start", "product_line").agg(F.sum("revenue").cast(MONEY).alias("revenue"))


def fn_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month present with its integer YYYYMM key."""
    lines = _lines(spark, data_dir)
    return lines.groupBy(month_start("order_date").alias("month_start")) \
        .agg(F.count(F.lit(1)).alias("line_count")) \
        .withColumn("year_month", year_month("month_start"))


def fn_subtract_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anchor date moved back 1 to 5 and 11 months (clamped to month end)."""
    anchor = agg_anchor_date(spark, data_dir)
    back = F.explode(F.array(*[F.lit(n) for n in (1, 2, 3, 4, 5, 11)]))
    return anchor.select("anchor_date", back.alias("months")) \
        .withColumn("shifted", F.add_months("anchor_date", -F.col("months")))


def fn_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month present with its display label."""
    return fn_year_month(spark, data_dir).withColumn("month_label", month_label("month_start"))


def fn_parse_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month labels parsed back to the first day of their month."""
    return fn_month_label(spark, data_dir).withColumn("parsed", parse_month_label("month_label"))


def fn_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """``country-state`` for every location (NULL when either part is NULL)."""
    return _lines(spark, data_dir).select("country", "state").distinct() \
        .withColumn("joined", F.concat("country", F.lit("-"), "state"))


def fn_case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """A conditional value with and without an ELSE branch per territory."""
    t = F.col("territory")
    return _lines(spark, data_dir).select("territory").distinct().select(
        "territory",
        F.when(t == "NA", "North America").otherwise("Rest of world").alias("with_else"),
        F.when(t == "NA", "North America").alias("without_else"))


def fn_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per line with NULL sums defaulted to 0."""
    return _monthly_lines(spark, data_dir).withColumn(
        "revenue_or_zero", F.coalesce("revenue", F.lit(0)).cast(MONEY))


def fn_round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per line rounded to 0 and 2 places, halves away from zero."""
    m = _monthly_lines(spark, data_dir)
    return m.select("month_start", "product_line", "revenue",
                    F.round("revenue", 0).alias("whole"), F.round("revenue", 2).alias("cents"))


def fn_round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per line rounded to a whole number, halves to even."""
    m = _monthly_lines(spark, data_dir)
    return m.withColumn("whole", F.bround("revenue", 0).cast("long"))


def _scorecard_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg_pivot_by_month_offset(spark, data_dir)


def fn_percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month percent change of every line: rounded half up to two
    places (0 for a zero base) and half to even to a whole number (NULL)."""
    s = _scorecard_sums(spark, data_dir)
    return s.select("product_line", "cm", "pm1",
                    percent_change_half_up_2("cm", "pm1").alias("change_2dp"),
                    percent_change_half_even("cm", "pm1").try_cast("int").alias("change_whole"))


def fn_percent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-place change as text with a percent sign."""
    return fn_percent_change(spark, data_dir).withColumn("label", percent_label("change_2dp"))


def fn_signed_percent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole change as headline text (``+ 2%`` or `` -18%``)."""
    return fn_percent_change(spark, data_dir).withColumn("label", signed_percent_label("change_whole"))


def fn_thousands_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per line as whole numbers with thousands separators."""
    return _monthly_lines(spark, data_dir).withColumn("label", thousands_label("revenue"))


def fn_currency_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per line as dollars, whole and to the cent."""
    m = _monthly_lines(spark, data_dir)
    return m.withColumn("whole_dollars", currency_label("revenue", 0)) \
        .withColumn("dollars_cents", currency_label("revenue", 2))


# Reshaping -----------------------------------------------------------------------

def shape_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region trend as chart points, series named by the ranked regions."""
    facts, p = deck_inputs(spark, data_dir)
    trend, regions = deck.region_trend(facts, p)
    return deck.chart_series(trend, "r", 2, names=regions.select("slot", F.col("region").alias("name")))


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data of all slides, with their charts, tables and cards, as text cells
    (slide, element, row_pos, field, text), computed from one stored monthly rollup, so
    that the order lines are read once."""
    from salescope.plans.deck_run import deck_datasets
    from salescope.plans.rollup import stored_facts
    facts = stored_facts(_lines(spark, data_dir))
    p = periods_of(facts)
    slides = {"report_top_products": 2, "report_top3_trend": 2, "report_latest_cards": 2,
              "report_headline_change": 2, "report_scorecard": 3, "scorecard_table_cells": 3,
              "report_product_mix": 4, "report_mix_share": 4, "report_top6_trend": 4,
              "chart_series_long": 4, "report_region_trend": 5, "report_top_regions": 5,
              "report_best_month": 5, "card_text_set": 2, "top3_chart": 2, "mix_chart": 4,
              "mix_card_texts": 4, "region_chart": 5, "best_month_card_texts": 5}
    parts = []
    for name, df in deck_datasets(facts, p, shapes=True).items():
        order = [F.col(c).asc_nulls_last() for c in df.columns]
        numbered = df.withColumn("row_pos", F.row_number().over(Window.orderBy(*order)))
        cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("text"))
                          for c in df.columns])
        parts.append(numbered.select(F.lit(slides[name]).alias("slide"), F.lit(name).alias("element"),
                                     "row_pos", F.inline(cells)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
