"""Analyses around the deck: per-territory and per-country rankings, every
line's series, rolling and calendar comparisons, cubes, customers and
orders. Every job takes ``(spark, data_dir)`` and reads whole tables.

Shared rules: revenue is ``quantity_ordered x price_each`` (NULL adds
nothing), keys compare exactly as stored and NULL is a key of its own, M is
the month of the latest order date of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.columns import (MONEY, WHOLE_MONEY, month_index,
                                         month_label, month_start, region_by_territory,
                                         revenue)
from salescope.functions.labels import percent_label, signed_percent_label, thousands_label
from salescope.functions.rounding import (percent_change_half_even,
                                          percent_change_half_up_2)
from salescope.operators.grid import explode_months, zero_filled
from salescope.operators.joins import join_null_safe
from salescope.operators.ranking import top_k_per_group
from salescope.operators.series import argmax_earliest
from salescope.plans.deck import deck_inputs, mix_share, rank_history_lines
from salescope.plans.periods import Periods, facts_from_lines, periods_of
from salescope.sources import tables


def _money_sum(c: str | Column = "revenue") -> Column:
    return F.sum(c).cast(MONEY)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _pct(new: Column, old: Column) -> Column:
    """(new - old) x 100 / old as a double, NULL for a zero base."""
    return F.when(old != 0, (new - old).cast("double") * 100.0 / old.cast("double"))


# ---------------------------------------------------------------------------
# Series per line and month
# ---------------------------------------------------------------------------


def monthly_by_line(facts: DataFrame) -> DataFrame:
    return facts.groupBy("month_start", "product_line").agg(_money_sum().alias("revenue"))


def monthly_revenue_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, quantity and line count of every line in every month (long form)."""
    lines = tables.order_lines(spark, data_dir)
    return (lines.groupBy(month_start("order_date").alias("month_start"), "product_line")
            .agg(F.sum(revenue()).cast(MONEY).alias("revenue"),
                 F.sum("quantity_ordered").cast("long").alias("quantity"),
                 F.count(F.lit(1)).alias("line_count")))


def peak_month(facts: DataFrame, p: Periods, key: Column, name: str,
               months: int = 12) -> DataFrame:
    """Per key with a row in the trailing window, the window month with the
    greatest revenue (missing months count as 0; earliest month on a tie)."""
    window = facts.filter(p.since(months - 1))
    monthly = window.groupBy(key.alias(name), "month_start").agg(F.sum("revenue").alias("revenue"))
    keys = monthly.select(name).distinct()
    grid = explode_months(keys, p.lit(months - 1), p.lit(0))
    filled = zero_filled(monthly, grid, [name], "month_start", "revenue", MONEY)
    best = argmax_earliest(filled, [name], "revenue", "month_start")
    return best.select(name, F.col("month_start").alias("peak_month"),
                       month_label("month_start").alias("month_label"),
                       F.col("revenue").cast(MONEY).alias("revenue"))


def peak_month_every_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's peak month of the trailing year and that month's revenue."""
    facts, p = deck_inputs(spark, data_dir)
    return peak_month(facts, p, F.col("product_line"), "product_line")


def best_month_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every territory-keyed region's peak month of the trailing year, all lines."""
    facts, p = deck_inputs(spark, data_dir)
    peaks = peak_month(facts, p, region_by_territory(), "region")
    return peaks.withColumn("revenue_label", thousands_label("revenue"))


def scorecard_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month and three-month comparisons of every line, unrounded."""
    facts, p = deck_inputs(spark, data_dir)
    recent = (facts.filter(p.since(5)).groupBy("territory", "product_line", "month_start")
              .agg(F.sum("revenue").alias("revenue"))
              .withColumn("ago", month_index(p.lit(0)) - month_index("month_start")))

    def between(lo: int, hi: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("ago").between(lo, hi), F.col("revenue"))),
                          F.lit(0)).cast(MONEY)

    sums = recent.groupBy("product_line").agg(
        between(0, 0).alias("cm"), between(1, 1).alias("pm"),
        between(0, 2).alias("c3m"), between(3, 5).alias("p3m"))
    return sums.select("product_line", "cm", "pm", "c3m", "p3m",
                       _pct(F.col("cm"), F.col("pm")).alias("cm_vs_pm_pct"),
                       _pct(F.col("c3m"), F.col("p3m")).alias("c3m_vs_p3m_pct"))


def _dated_monthly(facts: DataFrame) -> DataFrame:
    """Monthly revenue per line over rows with an order date, 0 for no revenue."""
    return (facts.filter(F.col("order_date").isNotNull())
            .groupBy("product_line", "month_start")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")))


def rolling_12_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's monthly revenue from its first month through M, gaps
    filled with 0, and the trailing twelve-month total ending with each month."""
    facts, p = deck_inputs(spark, data_dir)
    monthly = _dated_monthly(facts)
    firsts = monthly.groupBy("product_line").agg(F.min("month_start").alias("first_month"))
    grid = explode_months(firsts, F.col("first_month"), p.lit(0)).drop("first_month")
    filled = zero_filled(monthly, grid, ["product_line"], "month_start", "revenue", MONEY)
    w = Window.partitionBy("product_line").orderBy("month_start").rowsBetween(-11, 0)
    return filled.withColumn("revenue_12m", F.sum("revenue").over(w).cast(MONEY))


def year_over_year_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's monthly revenue against the same month a year earlier."""
    facts = facts_from_lines(tables.order_lines(spark, data_dir))
    monthly = _dated_monthly(facts).withColumn("_m", month_index("month_start"))
    w = Window.partitionBy("product_line").orderBy("_m").rangeBetween(-12, -12)
    prior = F.coalesce(F.sum("revenue").over(w), F.lit(0)).cast(MONEY)
    out = monthly.withColumn("prior_revenue", prior)
    return out.select("product_line", "month_start", "revenue", "prior_revenue",
                      _pct(F.col("revenue"), F.col("prior_revenue")).alias("yoy_pct"))


def year_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative calendar-year-to-date revenue of every line at each month with sales."""
    facts = facts_from_lines(tables.order_lines(spark, data_dir))
    monthly = _dated_monthly(facts)
    w = (Window.partitionBy("product_line", F.year("month_start")).orderBy("month_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("ytd_revenue", F.sum("revenue").over(w).cast(MONEY))


def share_of_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's revenue over the whole table and its percent of all revenue."""
    facts = facts_from_lines(tables.order_lines(spark, data_dir))
    by_line = facts.groupBy("product_line").agg(_money_sum().alias("revenue"))
    total = by_line.agg(F.sum("revenue")).scalar()
    share = F.when(total != 0, F.col("revenue").cast("double") * 100.0 / total.cast("double"))
    return by_line.withColumn("share_pct", share)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue for every combination of line, territory and month with all
    subtotals. The finest grain is aggregated first, so the cube expands
    the small aggregate and not the fact rows."""
    facts = facts_from_lines(tables.order_lines(spark, data_dir))
    dims = ["product_line", "territory", "month_start"]
    finest = facts.groupBy(*dims).agg(F.sum("revenue").alias("revenue"),
                                      F.count(F.lit(1)).alias("line_count"))
    cube = (finest.cube(*dims)
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.sum("revenue").cast(MONEY).alias("revenue"),
                 F.sum("line_count").cast("long").alias("line_count"))
            .filter(F.col("level") != 7))
    grand = finest.agg(
        F.lit(7).alias("level"),
        F.lit(None).cast("string").alias("product_line"),
        F.lit(None).cast("string").alias("territory"),
        F.lit(None).cast("date").alias("month_start"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("line_count"), F.lit(0)).cast("long").alias("line_count"))
    return cube.select("level", *dims, "revenue", "line_count").unionByName(grand)


# ---------------------------------------------------------------------------
# Rankings within groups
# ---------------------------------------------------------------------------


def _history_by(facts: DataFrame, p: Periods, keys: list[Column | str]) -> DataFrame:
    return facts.filter(p.history()).groupBy(*keys).agg(_money_sum().alias("revenue"))


def top_products_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three top history lines within each territory (M is global)."""
    facts, p = deck_inputs(spark, data_dir)
    by = _history_by(facts, p, ["territory", "product_line"])
    top = top_k_per_group(by, ["territory"], "product_line", "revenue", 3)
    return top.select("territory", "slot", "product_line", "revenue")


def mix_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's six top history lines with their share of the six-line total."""
    facts, p = deck_inputs(spark, data_dir)
    by = _history_by(facts, p, ["country", "product_line"])
    top = top_k_per_group(by, ["country"], "product_line", "revenue", 6)
    return mix_share(top, ("country",)).select("country", "slot", "product_line", "revenue", "share_pct")


def top_regions_every_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's two top history regions (territory key, NA states split)."""
    facts, p = deck_inputs(spark, data_dir)
    by = _history_by(facts, p, ["product_line", region_by_territory().alias("region")])
    top = top_k_per_group(by, ["product_line"], "region", "revenue", 2)
    return top.select("product_line", "slot", "region", "revenue")


def scorecard_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard within each territory: its top three lines of month M."""
    facts, p = deck_inputs(spark, data_dir)
    current = facts.filter(p.since(0)).groupBy("territory", "product_line") \
        .agg(F.sum("revenue").alias("revenue"))
    ranked = (top_k_per_group(current, ["territory"], "product_line", "revenue", 3)
              .filter(F.col("product_line").isNotNull())
              .select("territory", "product_line"))
    recent = (facts.filter(p.since(5)).groupBy("territory", "product_line", "month_start")
              .agg(F.sum("revenue").alias("revenue"))
              .withColumn("ago", month_index(p.lit(0)) - month_index("month_start")))
    recent = join_null_safe(recent, ranked, ["territory"], "left_semi", plain=["product_line"])
    names = ["cm", "pm1", "pm2", "pm3", "pm4", "pm5"]
    sums = recent.groupBy("territory", "product_line").agg(
        *[F.coalesce(F.sum(F.when(F.col("ago") == i, F.col("revenue"))), F.lit(0)).cast(MONEY).alias(n)
          for i, n in enumerate(names)])
    c3m = F.col("cm") + F.col("pm1") + F.col("pm2")
    p3m = F.col("pm3") + F.col("pm4") + F.col("pm5")
    return sums.select(
        "territory", "product_line",
        *[F.round(n, 0).cast(WHOLE_MONEY).alias(n) for n in ["pm5", "pm4", "pm3", "pm2", "pm1", "cm"]],
        percent_label(percent_change_half_up_2("cm", "pm1")).alias("cm_vs_pm"),
        percent_label(percent_change_half_up_2(c3m, p3m)).alias("c3m_vs_p3m"))


def headline_change_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline change of each territory's three top history lines
    between its last two trend months."""
    facts, p = deck_inputs(spark, data_dir)
    by = _history_by(facts, p, ["territory", "product_line"])
    ranked = top_k_per_group(by, ["territory"], "product_line", "revenue", 3) \
        .select("territory", "product_line")
    window = facts.filter(p.since(11)).groupBy("territory", "product_line", "month_start") \
        .agg(F.sum("revenue").alias("revenue"))
    matched = join_null_safe(window, ranked, ["territory"], "left_semi", plain=["product_line"])
    monthly = matched.groupBy("territory", "month_start").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("total"))
    w = Window.partitionBy("territory").orderBy(F.desc("month_start"))
    last_two = monthly.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    pair = last_two.groupBy("territory").agg(
        F.max("month_start").alias("month_start"),
        F.max_by("total", "month_start").alias("total"),
        F.min_by("total", "month_start").alias("previous_total"),
        F.count(F.lit(1)).alias("n")).filter(F.col("n") == 2)
    change = percent_change_half_even("total", "previous_total")
    return pair.select("territory", "month_start", "total", "previous_total",
                       change.try_cast("int").alias("change_pct"),
                       signed_percent_label(change).alias("change_label"))


def line_gap_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-year months in which a top-six history line has no order line."""
    facts, p = deck_inputs(spark, data_dir)
    ranked = rank_history_lines(facts, p, 6).select("slot", "product_line")
    grid = explode_months(ranked, p.lit(11), p.lit(0))
    present = (facts.filter(p.since(11))
               .join(F.broadcast(ranked.select("product_line")), "product_line", "left_semi")
               .select("product_line", "month_start").distinct())
    gaps = grid.join(present, ["product_line", "month_start"], "left_anti")
    return gaps.select("slot", "product_line", "month_start",
                       month_label("month_start").alias("month_label"))


def top_codes_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five product codes with most history revenue within each typed line."""
    lines = tables.order_lines(spark, data_dir)
    p = periods_of(lines)
    by = (lines.filter(p.history())
          .groupBy("product_line", "product_code")
          .agg(F.sum(revenue()).cast(MONEY).alias("revenue"),
               F.count(F.lit(1)).alias("line_count")))
    top = top_k_per_group(by, ["product_line"], "product_code", "revenue", 5)
    return top.select("product_line", "slot", "product_code", "revenue", "line_count")


def top_customers_per_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with most revenue within each territory, all months."""
    lines = tables.order_lines(spark, data_dir).filter(F.col("customer_id").isNotNull())
    per_order = lines.groupBy("territory", "customer_id", "order_number") \
        .agg(F.sum(revenue()).alias("revenue"))
    per_customer = per_order.groupBy("territory", "customer_id").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders"))
    top = top_k_per_group(per_customer, ["territory"], "customer_id", "revenue", 10)
    return top.select("territory", "slot", "customer_id", "revenue", "orders")


# ---------------------------------------------------------------------------
# Customers and orders
# ---------------------------------------------------------------------------


def distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers and orders, and lines, per month and territory."""
    lines = tables.order_lines(spark, data_dir).filter(F.col("order_date").isNotNull())
    return (lines.groupBy(month_start("order_date").alias("month_start"), "territory")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("order_number").alias("orders"),
                 F.count(F.lit(1)).alias("lines")))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month and territory with a
    HyperLogLog++ sketch (relative standard deviation ``rsd``); sketches
    merge map-side, so no customer id is shuffled."""
    lines = tables.order_lines(spark, data_dir).filter(F.col("order_date").isNotNull())
    return (lines.groupBy(month_start("order_date").alias("month_start"), "territory")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers_estimate")))


def average_order_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per month with the mean and largest order value."""
    lines = tables.order_lines(spark, data_dir).filter(F.col("order_date").isNotNull())
    orders = lines.groupBy(month_start("order_date").alias("month_start"), "order_number") \
        .agg(F.sum(revenue()).alias("value"))
    return orders.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("value").cast("double").alias("avg_order_value"),
        F.max("value").cast(MONEY).alias("max_order_value"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first order and how many order again
    in each later month."""
    lines = tables.order_lines(spark, data_dir) \
        .filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = lines.select("customer_id", month_start("order_date").alias("month_start")).distinct()
    w = Window.partitionBy("customer_id")
    active = active.withColumn("cohort_month", F.min("month_start").over(w)) \
        .withColumn("months_since",
                    (month_index("month_start") - month_index("cohort_month")).cast("int"))
    counts = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.filter(F.col("months_since") == 0) \
        .select("cohort_month", F.col("active").alias("cohort_size"))
    out = counts.join(sizes, "cohort_month")
    return out.select("cohort_month", "months_since", "cohort_size", "active",
                      (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"))


def price_realisation_vs_msrp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling revenue against list value by catalogue line and month."""
    lines = tables.order_lines(spark, data_dir).filter(
        F.col("quantity_ordered").isNotNull() & F.col("price_each").isNotNull()
        & F.col("order_date").isNotNull())
    sold = lines.groupBy("product_code", month_start("order_date").alias("month_start")).agg(
        F.sum(revenue()).cast(MONEY).alias("revenue"), F.sum("quantity_ordered").alias("quantity"))
    catalog = tables.product_catalog(spark, data_dir).select("product_code", "product_line", "msrp")
    out = sold.join(catalog, "product_code").groupBy("product_line", "month_start").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum(F.col("quantity") * F.col("msrp")).cast(MONEY).alias("list_value"))
    return out.withColumn("realisation", _ratio(F.col("revenue"), F.col("list_value")))


def top_products_backfill(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The top-k history ranking as the deck of every past anchor month would
    have shown it. Each line's running revenue is computed once over a
    gap-free month grid and looked up at A-2 with an equi-join, instead of
    re-aggregating history for every anchor."""
    facts = facts_from_lines(tables.order_lines(spark, data_dir)) \
        .filter(F.col("order_date").isNotNull())
    monthly = facts.groupBy("product_line", "month_start").agg(F.sum("revenue").alias("revenue"))
    anchors = facts.select(F.col("month_start").alias("anchor_month")).distinct()
    last_end = F.add_months(anchors.agg(F.max("anchor_month")).scalar(), -2)
    firsts = monthly.groupBy("product_line").agg(F.min("month_start").alias("first_month"))
    grid = explode_months(firsts, F.col("first_month"), last_end).select("product_line", "month_start")
    gridded = monthly.unionByName(grid.withColumn("revenue", F.lit(None).cast(MONEY)),
                                  allowMissingColumns=False) \
        .groupBy("product_line", "month_start").agg(F.sum("revenue").alias("revenue"))
    w = (Window.partitionBy("product_line").orderBy("month_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = gridded.withColumn("revenue", F.sum("revenue").over(w).cast(MONEY))
    lookups = anchors.withColumn("month_start", F.add_months("anchor_month", -2))
    history = running.join(lookups, "month_start")
    top = top_k_per_group(history, ["anchor_month"], "product_line", "revenue", k)
    return top.select("anchor_month", "slot", "product_line", "revenue")
