"""Distribution summaries, customer segments, forecasts and anomaly flags.

These are whole-table scans that reduce to compact per-group summaries on
the executors: quantile sketches, counts, and least-squares sums. Nothing
per customer or per row reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.columns import MONEY, month_index, month_label, revenue
from salescope.operators.grid import explode_months, zero_filled
from salescope.plans.periods import facts_from_lines, periods_of
from salescope.sources import tables


def approx_line_revenue_quantiles(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per
    product line. Spark's quantile sketch returns values from the data with
    a rank error of at most n / ``accuracy``."""
    lines = tables.order_lines(spark, data_dir)
    rev = lines.select("product_line", revenue().alias("revenue")) \
        .filter(F.col("revenue").isNotNull())
    qs = rev.groupBy("product_line").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return qs.select("product_line", "n",
                     *[F.col("_q")[i].cast("decimal(23,2)").alias(name)
                       for i, name in enumerate(["p50", "p90", "p99"])])


def approx_heavy_product_codes(spark: SparkSession, data_dir: str,
                               threshold_pct: float = 1.0) -> DataFrame:
    """Product codes carrying at least ``threshold_pct`` percent of all order
    lines. Counting per code is a single pass with map-side combining, and
    the shuffle carries one partial count per code and task, so the shares
    are exact (well inside the allowed error)."""
    lines = tables.order_lines(spark, data_dir)
    counts = lines.groupBy("product_code").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    share = F.col("lines").cast("double") * 100.0 / total.cast("double")
    return counts.select("product_code", share.alias("share_estimate")) \
        .filter(F.col("share_estimate") >= F.lit(threshold_pct))


def _score(value: Column, cuts: Column, higher_is_better: bool) -> Column:
    """1..5 from four quantile cut points."""
    above = sum((F.when(value > cuts[i], 1).otherwise(0) for i in range(4)), F.lit(0))
    return (above + 1) if higher_is_better else (5 - above)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every customer, scored 1..5
    against the customer base's quintiles, and a named segment.

    Recency is measured in days from the table's latest order date, not the
    clock. Quintile cut points come from mergeable quantile sketches.
    """
    lines = tables.order_lines(spark, data_dir)
    anchor = periods_of(lines).anchor_date
    lines = lines.filter(F.col("customer_id").isNotNull())
    customers = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("frequency"),
        F.coalesce(F.sum(revenue()), F.lit(0)).cast(MONEY).alias("monetary"))
    customers = customers.withColumn(
        "recency_days", F.datediff(F.lit(anchor).cast("date"), F.col("last_order_date")))
    probs = [0.2, 0.4, 0.6, 0.8]
    # Twelve cut points in all, computed in one pass over the per-customer
    # totals and used as literals, so the totals are aggregated only once more.
    cuts = customers.agg(
        F.percentile_approx("recency_days", probs, 10_000).alias("r"),
        F.percentile_approx("frequency", probs, 10_000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, 10_000).alias("m")).first()
    r_cuts, f_cuts, m_cuts = (F.array(*[F.lit(v).cast("double") for v in (cuts[c] or [None] * 4)])
                              for c in ("r", "f", "m"))
    scored = customers.select(
        "customer_id", "last_order_date", "recency_days", "frequency", "monetary",
        F.coalesce(_score(F.col("recency_days"), r_cuts, False), F.lit(1)).alias("r_score"),
        _score(F.col("frequency"), f_cuts, True).alias("f_score"),
        _score(F.col("monetary").cast("double"), m_cuts, True).alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
               .when((r >= 3) & (f >= 3), "loyal")
               .when((r >= 4) & (f <= 2), "new or promising")
               .when((r <= 2) & (f >= 3), "at risk")
               .when((r <= 2) & (f <= 2), "hibernating")
               .otherwise("needs attention"))
    return scored.withColumn("segment", segment)


def _monthly_history(facts: DataFrame, last: Column) -> DataFrame:
    """Every line's monthly revenue from its first month up to ``last``, with 0
    for months without a sale."""
    monthly = facts.groupBy("product_line", "month_start").agg(F.sum("revenue").alias("revenue"))
    firsts = monthly.groupBy("product_line").agg(F.min("month_start").alias("first_month"))
    grid = explode_months(firsts, F.col("first_month"), last).drop("first_month")
    return zero_filled(monthly, grid, ["product_line"], "month_start", "revenue", MONEY)


def revenue_forecast_by_line(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Each line's revenue for the ``horizon`` months after the anchor month, from
    a least-squares linear trend over all complete months since its first sale.

    Every line gets its forecast: one that no longer sells has months of 0, and
    one first sold in the anchor month repeats that month. The fit is five sums
    per line, so it is one aggregation.
    """
    facts = facts_from_lines(tables.order_lines(spark, data_dir)).filter(F.col("order_date").isNotNull())
    p = periods_of(facts)
    filled = _monthly_history(facts, p.lit(0))
    w = Window.partitionBy("product_line")
    filled = filled.withColumn("_first", F.min("month_start").over(w))
    fitted = filled.filter((F.col("month_start") < p.lit(0)) | (F.col("_first") == p.lit(0)))
    # Months before the anchor month are negative, so the trend is read off at 1, 2, 3.
    x = (month_index("month_start") - month_index(p.lit(0))).cast("double")
    y = F.col("revenue").cast("double")
    fit = fitted.groupBy("product_line").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"))
    n, sx, sy, sxy, sxx = (F.col(c) for c in ("n", "sx", "sy", "sxy", "sxx"))
    denom = n * sxx - sx * sx
    slope = F.when(denom != 0, (n * sxy - sx * sy) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (sy - F.col("slope") * sx) / n)
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    forecast = F.col("intercept") + F.col("slope") * F.col("step")
    month = F.add_months(p.lit(0), F.col("step"))
    return ahead.select("product_line", month.alias("month_start"),
                        month_label(month).alias("month_label"),
                        F.round(forecast, 2).cast(MONEY).alias("forecast_revenue"),
                        F.col("slope").alias("monthly_trend"),
                        F.col("n").cast("int").alias("fitted_months"))


def monthly_revenue_anomalies(spark: SparkSession, data_dir: str, baseline_months: int = 12,
                              min_baseline: int = 6, z_limit: float = 3.0) -> DataFrame:
    """Product-line months whose revenue lies more than ``z_limit`` standard
    deviations from the line's previous ``baseline_months`` months (zero-filled).

    The anchor month, which a deck shows, is scored too; ``partial`` marks it, as
    orders may still be missing. After a flat baseline any change is flagged,
    with a NULL score. Only flagged months are returned.
    """
    facts = facts_from_lines(tables.order_lines(spark, data_dir)) \
        .filter(F.col("order_date").isNotNull())
    p = periods_of(facts)
    filled = _monthly_history(facts, p.lit(0))
    w = Window.partitionBy("product_line").orderBy("month_start").rowsBetween(-baseline_months, -1)
    y = F.col("revenue").cast("double")
    scored = filled.select(
        "product_line", "month_start", "revenue",
        F.count(y).over(w).alias("baseline_months"),
        F.avg(y).over(w).alias("baseline_mean"),
        F.stddev_samp(y).over(w).alias("baseline_std"))
    gap = F.col("revenue").cast("double") - F.col("baseline_mean")
    scored = scored.withColumn("z_score", F.when(F.col("baseline_std") > 0, gap / F.col("baseline_std")))
    unusual = F.when(F.col("baseline_std") > 0, F.abs("z_score") > z_limit).otherwise(F.abs(gap) >= 0.01)
    flagged = scored.filter((F.col("baseline_months") >= min_baseline) & unusual)
    return flagged.withColumn("direction", F.when(gap > 0, "high").otherwise("low")) \
        .withColumn("month_label", month_label("month_start")) \
        .withColumn("partial", F.col("month_start") == p.lit(0))
