"""Why revenue changed: each product line's change split into effects that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.columns import MONEY, revenue
from salescope.plans.periods import periods_of
from salescope.sources import tables

# Decimal places that quotients keep until they are added up.
PLACES = 12


def change_drivers(lines: DataFrame) -> DataFrame:
    """(product_line, change, days_effect, volume_effect, price_effect, range_effect).

    ``change`` is the latest month's revenue minus the month before. The latest month
    may not be over: ``days_effect`` takes out the earlier month's revenue on days that
    the latest has not reached. On the days left, codes sold in both months add what
    their change in units was worth at the old average price (``volume_effect``) and
    what the new price changed (``price_effect``); ``range_effect`` is the change of all
    other codes, new or dropped ones above all. Before rounding to cents the effects add
    up to the change. Rows without a date, quantity or price take no part. Lines and codes
    compare as stored; NULL is one of each.
    """
    p = periods_of(lines)
    last_day = p.anchor_date.day if p.anchor_date else 0
    latest = F.col("order_date") >= p.lit(0)
    reached = F.dayofmonth("order_date") <= last_day

    def total(value, rows):
        return F.coalesce(F.sum(F.when(rows, value)), F.lit(0))

    earnings, units = revenue(), F.col("quantity_ordered").cast("long")
    codes = (lines.filter(p.since(1)).dropna(subset=["quantity_ordered", "price_each"])
             .groupBy("product_line", "product_code").agg(
                 total(earnings, latest).alias("r1"), total(units, latest).alias("q1"),
                 total(earnings, ~latest & reached).alias("r0"), total(units, ~latest & reached).alias("q0"),
                 total(earnings, ~latest & ~reached).alias("unreached")))
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    more_units = (F.col("q1") - F.col("q0")).cast("decimal(12,0)") * F.col("r0").cast("decimal(16,2)")
    volume = F.when(both, more_units / F.col("q0").cast("decimal(12,0)")).otherwise(0).cast(f"decimal(32,{PLACES})")
    change = F.col("r1") - F.col("r0")
    effects = codes.select("product_line", (change - F.col("unreached")).alias("change"),
                           (-F.col("unreached")).alias("days"), volume.alias("volume"),
                           F.when(both, change - volume).otherwise(0).alias("price"),
                           F.when(both, 0).otherwise(change).alias("range"))

    def cents(name: str):
        # Quotients such as 1/3 leave traces in the last places; they must not tip a half.
        return F.round(F.round(F.sum(name), PLACES - 4), 2).cast(MONEY)

    return effects.groupBy("product_line").agg(
        cents("change").alias("change"), *[cents(e).alias(f"{e}_effect") for e in ("days", "volume", "price", "range")])


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product line's change against the previous month by missing days, volume,
    price and new or dropped products."""
    return change_drivers(tables.order_lines(spark, data_dir))
