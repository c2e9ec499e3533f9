"""Every state each order line has had, so reports can be rebuilt as of any moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.plans.quality import REVISED_FIELDS, write_table
from salescope.session import run_folder
from salescope.sources import tables
from salescope.sources.tables import LINE_KEY

STATE_FIELDS = ["order_date", "customer_id", "product_code", "product_line", "quantity_ordered", "price_each",
                "territory", "country", "state", "status"]


def line_history(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """(line key, valid_from, valid_to, ``STATE_FIELDS``): one row for each unbroken
    period in which a line read the same.

    At any moment a line's state is its row loaded last by then, with the latest value
    that revisions up to then give each revised field. There is none before the first
    load or once a revision has deleted the line. Rows loaded at the same moment are
    settled by the greatest values, column by column, NULL lowest. ``valid_to`` is NULL
    while a state holds. Repeated rows change nothing.

    All that happened to a line is gathered once, copies being dropped before the shuffle;
    the windows then pass over its moments in order.
    """
    loads = lines.select(*LINE_KEY, F.col("loaded_at").alias("moment"), F.struct(*STATE_FIELDS).alias("base"))
    revised = revisions.select(*LINE_KEY, F.col("revised_at").alias("moment"),
                               F.struct("revision_id", "op", *REVISED_FIELDS).alias("revision"))
    # Grouping by the line alone leaves its rows where the steps below need them.
    happened = (loads.unionByName(revised, allowMissingColumns=True).groupBy(*LINE_KEY)
                .agg(F.collect_set(F.struct("moment", "base", "revision")).alias("rows"))
                .select(*LINE_KEY, F.inline("rows")))
    moments = happened.groupBy(*LINE_KEY, "moment").agg(
        F.max("base").alias("base"), F.max(F.col("revision.op") == "delete").alias("deleted"),
        *[F.max_by(f"revision.{c}", F.when(F.col(f"revision.{c}").isNotNull(), F.col("revision.revision_id")))
          .alias(f"new_{c}") for c in REVISED_FIELDS])

    in_order = Window.partitionBy(*LINE_KEY).orderBy("moment")
    # Rows of one moment are peers in this frame; a load and a revision then count together.
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = moments.select(
        *LINE_KEY, "moment", F.last("base", ignorenulls=True).over(so_far).alias("base"),
        F.coalesce(F.max("deleted").over(so_far), F.lit(False)).alias("deleted"),
        *[F.last(f"new_{c}", ignorenulls=True).over(so_far).alias(f"new_{c}") for c in REVISED_FIELDS])
    values = [F.coalesce(f"new_{c}", f"base.{c}").alias(c) if c in REVISED_FIELDS else F.col(f"base.{c}")
              for c in STATE_FIELDS]
    states = known.select(*LINE_KEY, "moment",
                          F.when(F.col("base").isNotNull() & ~F.col("deleted"), F.struct(*values)).alias("now"))
    changes = (states.withColumn("before", F.lag("now").over(in_order))
               .filter(~F.col("now").eqNullSafe(F.col("before"))))
    return (changes.withColumn("valid_to", F.lead("moment").over(in_order)).filter("now is not null")
            .select(*LINE_KEY, F.col("moment").alias("valid_from"), "valid_to", "now.*"))


def lines_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The order lines as they read at ``moment``, one row for each line."""
    at = F.lit(moment)
    return (history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .drop("valid_from", "valid_to"))


def order_line_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The history of all order lines, written as a table from which
    :func:`lines_as_of` reads the state at any moment."""
    history = line_history(tables.order_lines(spark, data_dir), tables.order_revisions(spark, data_dir))
    return write_table(history, output or f"{run_folder(spark, 'order_line_history')}/table")
