"""The monthly rollup: revenue and line counts by month, product line,
territory, country and state. Every deck report can be answered from it, so
a deck run reads the large table once.

A stored rollup is refreshed month by month, together with a watermark, the greatest
``loaded_at`` folded in, so that no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import MONEY, month_start, revenue, year_month
from salescope.plans.periods import facts_from_rollup
from salescope.session import run_folder
from salescope.sources import tables
from salescope.sources.exports import accepted_lines, parse_exports
from salescope.sources.merged import MergedTable

ROLLUP_KEYS = ["month_start", "product_line", "territory", "country", "state"]
ROLLUP_COLUMNS = [*ROLLUP_KEYS, "revenue", "line_count"]
ROLLUP_SCHEMA = T.StructType([
    T.StructField("product_line", T.StringType()), T.StructField("territory", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("revenue", T.DecimalType(33, 2)), T.StructField("line_count", T.LongType()),
    T.StructField("month_start", T.DateType()),
])


def build_rollup(lines: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Group order lines (repeats included) by the five rollup keys and any further
    ``groups``; NULL is a key value of its own and all-NULL revenue stays NULL."""
    keys = dict.fromkeys(["product_line", "territory", "country", "state", *groups])
    return lines.groupBy(month_start("order_date").alias("month_start"), *keys).agg(
        F.sum(revenue()).cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("line_count"))


def stored_facts(lines: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Report facts from the monthly rollup of ``lines``, which is written once: many
    reports can read it, and the order lines are read a single time."""
    spark = lines.sparkSession
    rollup = build_rollup(lines, groups)
    path = run_folder(spark, "monthly_facts")
    rollup.write.parquet(path)
    return facts_from_rollup(tables.read_back(spark, path, rollup.schema), groups)


def merge_rollups(*parts: DataFrame) -> DataFrame:
    """Add rollups group by group (sums of sums keep the NULL rules)."""
    union = parts[0].select(*ROLLUP_COLUMNS)
    for p in parts[1:]:
        union = union.unionByName(p.select(*ROLLUP_COLUMNS))
    return union.groupBy(*ROLLUP_KEYS).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("line_count").cast("long").alias("line_count"))


def monthly_rollup_build(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the rollup over all order lines and write it partitioned by month."""
    rollup = build_rollup(tables.order_lines(spark, data_dir))
    target = output or f"{run_folder(spark, 'monthly_rollup')}/rollup"
    rollup.repartition("month_start").write.mode("overwrite").partitionBy("month_start").parquet(target)
    return tables.read_back(spark, target, rollup.schema).select(*ROLLUP_COLUMNS)


def rollup_store(spark: SparkSession, store: str) -> MergedTable:
    """The stored rollup, parted by month; rows without a date are part 0."""
    return MergedTable(spark, store, ROLLUP_SCHEMA, F.coalesce(year_month("month_start"), F.lit(0)))


def refresh_rollup(lines: DataFrame, store: str) -> DataFrame:
    """Fold the lines loaded after the stored watermark into the stored rollup;
    returns the refreshed rollup.

    Only rows with ``loaded_at`` above the watermark are read (the bound is a literal,
    so Parquet skips older row groups), and only the months they belong to are written
    again. The watermark is committed together with them.
    """
    table = rollup_store(lines.sparkSession, store)
    batch, mark = table.last()
    new = lines if mark is None else lines.filter(F.col("loaded_at") > F.lit(mark))
    latest = new.agg(F.max("loaded_at")).first()[0]
    if latest is not None:
        fresh = build_rollup(new.filter(F.col("loaded_at") <= F.lit(latest)))
        table.merge(fresh, batch + 1, merge_rollups, latest)
    return table.read().select(*ROLLUP_COLUMNS)


def combined_rollup(lines: DataFrame, exports_raw: DataFrame) -> DataFrame:
    """The rollup over stored order lines plus the accepted export lines."""
    ingested = accepted_lines(parse_exports(exports_raw))
    cols = ["order_date", "product_line", "quantity_ordered", "price_each",
            "territory", "country", "state"]
    return build_rollup(lines.select(*cols).unionByName(ingested.select(*cols)))


def combined_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup over order lines and lines ingested from export files."""
    return combined_rollup(tables.order_lines(spark, data_dir),
                           tables.order_line_exports(spark, data_dir))
