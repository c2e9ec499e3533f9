"""Where the headline change came from: the narrowest groups that carry it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.columns import MONEY, date_lit, revenue
from salescope.operators.joins import join_null_safe
from salescope.operators.ranking import latest_rows
from salescope.plans.deck import rank_history_lines, slot_trend
from salescope.plans.periods import facts_from_lines, periods_of, shift_month
from salescope.plans.quality import write_table
from salescope.session import run_folder
from salescope.sources import tables

# What a group can fix. Bit i of ``fixed`` stands for column i.
SEGMENT_COLUMNS = ["product_line", "product_code", "customer_id", "territory", "country", "state"]
ALL_FIXED = (1 << len(SEGMENT_COLUMNS)) - 1


def _fixing(rows: DataFrame, choices: Column, *values: str) -> DataFrame:
    """Each row once for every one of ``choices``, with the columns it leaves open NULL."""
    return rows.withColumn("fixed", F.explode(choices)).select("fixed", *[
        F.when(F.col("fixed").bitwiseAND(1 << i) != 0, F.col(c)).alias(c) for i, c in enumerate(SEGMENT_COLUMNS)], *values)


def _within(columns: Column) -> Column:
    """All non-empty choices among the given columns."""
    return F.filter(F.sequence(F.lit(1), F.lit(ALL_FIXED)), lambda m: m.bitwiseAND(columns) == m)


def headline_months(lines: DataFrame) -> tuple[list[str], list]:
    """The lines behind the headline, and the last two rows (month_start, total) of their
    trend, the later first. Both come from one scan that leaves a row a line and month."""
    monthly = facts_from_lines(lines).groupBy("month_start", "product_line").agg(F.sum("revenue").alias("revenue"))
    monthly = write_table(monthly, run_folder(lines.sparkSession, "headline_months"))
    facts = monthly.withColumn("order_date", F.col("month_start"))
    periods = periods_of(facts)
    names = [r.product_line for r in rank_history_lines(facts, periods).collect() if r.product_line is not None]
    trend = slot_trend(facts, periods, 3).select("month_start", (F.col("p1") + F.col("p2") + F.col("p3")).alias("total"))
    return names, sorted(latest_rows(trend, "month_start", 2).select("month_start", "total").collect(), reverse=True)


def change_segments(lines: DataFrame, least_share: float = 0.1) -> DataFrame:
    """(fixed_columns, ``SEGMENT_COLUMNS``, change, share) of each group of order lines that
    makes up at least ``least_share`` (above 0) of the headline change, unless a
    group that fixes the same values and more does so too.

    A group fixes one value, NULL being one, in some of the columns; the others are NULL
    in its row. Without a headline, or if it did not change, there are no rows.

    A group cannot rise by more than the rising cells of any single value that it fixes.
    So values whose cells do not rise enough are found first, and each cell is then counted
    only in groups of its other values: few, as hardly any customer or product code
    carries such a share. Nothing is left out by this.
    """
    spark = lines.sparkSession
    names, months = headline_months(lines)
    whole = months[0].total - months[1].total if len(months) == 2 else 0
    sign, limit = (-1 if whole < 0 else 1), F.lit(Decimal(str(least_share)) * abs(whole))
    later, earlier = (m.month_start for m in months) if len(months) == 2 else (None, None)

    def within(month) -> Column:
        return (F.col("order_date") >= date_lit(month)) & (F.col("order_date") < date_lit(month and shift_month(month, 1)))

    counted = lines.filter((within(later) | within(earlier)) & F.col("product_line").isin(names) & F.lit(whole != 0))
    signed = F.when((F.col("order_date") >= date_lit(later)) == F.lit(sign > 0), revenue()).otherwise(-revenue())
    folder = run_folder(spark, "headline_segments")
    cells = write_table(counted.groupBy(*SEGMENT_COLUMNS).agg(
        F.coalesce(F.sum(signed), F.lit(0)).cast(MONEY).alias("gain")), f"{folder}/cells")

    single = F.array(*[F.lit(1 << i) for i in range(len(SEGMENT_COLUMNS))])
    rising = write_table(_fixing(cells.filter("gain > 0"), single, "gain").groupBy("fixed", *SEGMENT_COLUMNS)
                         .agg(F.sum("gain").cast(MONEY).alias("rise")).filter(F.col("rise") >= limit), f"{folder}/rising")
    for i, c in enumerate(SEGMENT_COLUMNS):
        values = rising.filter(F.col("fixed") == 1 << i).select(c, F.lit(1 << i).alias(f"bit{i}"))
        cells = join_null_safe(cells, values, [c], "left")
    bits = sum((F.coalesce(f"bit{i}", F.lit(0)) for i in range(len(SEGMENT_COLUMNS))), F.lit(0))
    matter = write_table(_fixing(cells, _within(bits), "gain").groupBy("fixed", *SEGMENT_COLUMNS)
                         .agg(F.sum("gain").cast(MONEY).alias("gain")).filter(F.col("gain") >= limit), f"{folder}/matter")

    # A group that a narrower one covers comes again, without a gain of its own.
    covered = _fixing(matter.withColumnRenamed("fixed", "narrow"), F.array_remove(_within(F.col("narrow")), F.col("narrow")))
    narrowest = (matter.unionByName(covered, allowMissingColumns=True).groupBy("fixed", *SEGMENT_COLUMNS)
                 .agg(F.max("gain").alias("gain"), F.max(F.col("gain").isNull()).alias("covered")).filter("not covered"))
    change = (F.col("gain") * sign).cast(MONEY)
    return narrowest.select(
        F.concat_ws(",", *[F.when(F.col("fixed").bitwiseAND(1 << i) != 0, F.lit(c)) for i, c in enumerate(SEGMENT_COLUMNS)])
        .alias("fixed_columns"), *SEGMENT_COLUMNS, change.alias("change"),
        F.try_divide(change.cast("double"), F.lit(float(whole))).alias("share"))


def headline_change_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowest groups of products, customers and places behind the headline change."""
    return change_segments(tables.order_lines(spark, data_dir))
