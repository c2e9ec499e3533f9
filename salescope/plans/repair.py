"""Making up for what the order lines lack: values missing on single lines, and
revenue of recent months that has yet to be loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.columns import MONEY, date_lit, month_index, month_start, revenue, utc_date
from salescope.plans.periods import periods_of
from salescope.plans.quality import write_table
from salescope.session import run_folder
from salescope.sources import tables

# What all lines of one order share.
ORDER_FIELDS = ["order_date", "customer_id", "territory", "country", "state", "city"]


def _most_held(pairs: Column) -> Column:
    """Of (line, value) pairs, the value with most lines; on a tie the smallest."""
    values = F.array_distinct(F.transform(pairs, lambda p: p["value"]))
    votes = F.transform(values, lambda v: F.struct(
        (-F.size(F.filter(pairs, lambda p: p["value"] == v))).alias("votes"), v.alias("value")))
    return F.array_min(votes)["value"]


def repair_missing_fields(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """``lines`` with missing values filled, and ``filled``, how many a row got.

    An order has one date, customer and destination: where a line lacks one, it takes the
    value that most lines of its order hold, each line counted once however often it is
    stored. A missing product line is the catalogue's for exactly this product code.
    Stored values never change, and what no line of an order holds stays NULL.
    """
    lacking = F.exists(F.array(*[F.col(c).isNull() for c in ORDER_FIELDS]), lambda x: x)
    needy = lines.filter(lacking).select("order_number").distinct()
    held = lines.join(needy, "order_number", "left_semi").groupBy("order_number").agg(*[
        F.collect_set(F.when(F.col(c).isNotNull(), F.struct("order_line_number", F.col(c).alias("value")))).alias(c)
        for c in ORDER_FIELDS])
    orders = held.select("order_number", *[_most_held(F.col(c)).alias(f"order_{c}") for c in ORDER_FIELDS])
    named = catalog.select("product_code", F.col("product_line").alias("catalog_line"))
    sources = {c: f"order_{c}" for c in ORDER_FIELDS} | {"product_line": "catalog_line"}
    joined = lines.join(orders, "order_number", "left").join(named, "product_code", "left")
    filled = sum(((F.col(c).isNull() & F.col(s).isNotNull()).cast("int") for c, s in sources.items()), F.lit(0))
    return joined.select(*[F.coalesce(c, sources[c]).alias(c) if c in sources else F.col(c) for c in lines.columns],
                         filled.alias("filled"))


def missing_field_repair(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The order lines with missing fields filled from their order and the catalogue,
    written as a table that reports can read."""
    repaired = repair_missing_fields(tables.order_lines(spark, data_dir), tables.product_catalog(spark, data_dir))
    return write_table(repaired, tables.table_path(output or run_folder(spark, "repaired_lines"), "order_lines"))


def late_estimate(lines: DataFrame, until: Column) -> DataFrame:
    """(product_line, month_start, loaded_revenue, expected_revenue) of every month
    before ``until``, the first day of a month, as the table stood then.

    Orders keep arriving for months. How much a month still grows from its k-th month on
    is read from all months that are at least that old, over all lines; the expected
    revenue is what is loaded times the growth still ahead.
    """
    start = until.cast("timestamp")
    rows = lines.filter((F.col("order_date") < until) & (F.col("loaded_at") < start))
    delay = F.greatest(month_index(utc_date("loaded_at")) - month_index("order_date"), F.lit(0))
    cells = rows.groupBy("product_line", month_start("order_date").alias("month_start"), delay.alias("delay")).agg(
        F.coalesce(F.sum(revenue()), F.lit(0)).cast(MONEY).alias("revenue"))
    cells = cells.withColumn("age", month_index(until) - 1 - month_index("month_start"))
    known, before = (F.sum(F.when(F.col("delay") <= F.col("k") - less, F.col("revenue"))) for less in (0, 1))
    growth = (cells.groupBy("age", "delay").agg(F.sum("revenue").alias("revenue")).filter("age > 0")
              .withColumn("k", F.explode(F.sequence(F.lit(1), "age"))).groupBy("k")
              .agg(F.coalesce(F.try_divide(known.cast("double"), before.cast("double")), F.lit(1.0)).alias("growth"))
              .agg(F.sort_array(F.collect_list(F.struct("k", "growth"))).alias("steps")).scalar())
    ahead = F.aggregate(F.slice(F.col("steps"), F.col("age") + 1, F.size("steps")), F.lit(1.0), lambda x, s: x * s["growth"])
    return (cells.groupBy("product_line", "month_start", "age").agg(F.sum("revenue").cast(MONEY).alias("loaded_revenue"))
            .withColumn("steps", growth)
            .select("product_line", "month_start", "loaded_revenue",
                    (F.col("loaded_revenue").cast("double") * ahead).alias("expected_revenue")))


def late_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month before the latest will be worth once its late lines are loaded."""
    lines = tables.order_lines(spark, data_dir)
    return late_estimate(lines, date_lit(periods_of(lines).month(0)))
