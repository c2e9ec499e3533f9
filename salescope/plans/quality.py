"""Data hygiene of the order-line table: repeated rows, re-sent versions,
catalogue conflicts, spelling variants, late loads and revisions.

A *line* is the key (order_number, order_line_number). The table keeps every
load, so a line can be stored several times: exact repeats (replayed loads)
and differing versions (corrections, re-sent later). These jobs measure and
resolve that, and merge the revision feed into each line's current state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import MONEY, month_start, revenue, utc_date
from salescope.functions.text import normal_form
from salescope.session import run_folder
from salescope.sources import tables
from salescope.sources.merged import DEALT_BY, MergedLines
from salescope.sources.tables import LINE_KEY

DAY_MICROS = 86_400_000_000


def distinct_versions(lines: DataFrame) -> DataFrame:
    """Each line's distinct stored rows. Rows are hash-partitioned by the line
    key first; that partitioning already satisfies the whole-row distinct and
    every per-line window after it, so the table is shuffled once."""
    return lines.repartition(*LINE_KEY).distinct()


def latest_versions(lines: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """One row per line: its most recently loaded distinct row, with
    ``versions``, the number of distinct rows the line has. Distinct rows that
    tie on the latest load time are broken by a hash of the row, so the
    choice is stable across runs. ``dealt_by`` names columns that follow from the
    line key and that rows are already partitioned by; they are then not shuffled."""
    cols = [c for c in lines.columns if c not in dealt_by]
    d = lines.distinct() if dealt_by else distinct_versions(lines)
    w = Window.partitionBy(*dealt_by, *LINE_KEY)
    order = w.orderBy(F.col("loaded_at").desc_nulls_last(), F.xxhash64(*cols).desc())
    ranked = d.withColumn("versions", F.count(F.lit(1)).over(w)) \
        .withColumn("_rn", F.row_number().over(order))
    return ranked.filter(F.col("_rn") == 1).select(*lines.columns, "versions")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing what is there) and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def order_lines_latest_version(spark: SparkSession, data_dir: str,
                               output: str | None = None) -> DataFrame:
    """One clean row per order line, written as a table for downstream reports."""
    out = latest_versions(tables.order_lines(spark, data_dir))
    target = output or f"{run_folder(spark, 'order_lines_latest_version')}/table"
    return write_table(out, target)


def unknown_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes on order lines that the catalogue does not hold (NULL included)."""
    codes = tables.order_lines(spark, data_dir).groupBy("product_code").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(revenue()).cast(MONEY).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    return codes.join(tables.product_catalog(spark, data_dir).select("product_code"), "product_code", "left_anti")


def catalog_line_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose typed product line differs from the catalogue's, and
    whether the difference is only spelling (case, blanks, composition)."""
    typed = tables.order_lines(spark, data_dir).groupBy(
        "product_code", F.col("product_line").alias("typed_line")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(revenue()).cast(MONEY).alias("revenue"))
    catalog = tables.product_catalog(spark, data_dir) \
        .select("product_code", F.col("product_line").alias("catalog_line"))
    groups = (typed.join(catalog, "product_code")
              .filter(F.col("typed_line").isNull() | (F.col("typed_line") != F.col("catalog_line")))
              .select("product_code", "catalog_line", "typed_line", "line_count", "revenue"))
    variant = F.coalesce(normal_form("typed_line", True) == normal_form("catalog_line", True), F.lit(False))
    return groups.withColumn("variant_only", variant)


def product_line_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored spellings of product lines grouped by their normal form."""
    lines = tables.order_lines(spark, data_dir).filter(F.col("product_line").isNotNull())
    by = lines.groupBy(F.col("product_line").alias("variant")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(revenue()).cast(MONEY).alias("revenue"))
    by = by.withColumn("normal_form", normal_form("variant"))
    w = Window.partitionBy("normal_form")
    return by.withColumn("variants", F.count(F.lit(1)).over(w)) \
        .select("normal_form", "variant", "line_count", "revenue", "variants")


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats per load month and the revenue their extra copies add."""
    lines = tables.order_lines(spark, data_dir)
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    extra = revenue() * (F.col("copies") - 1)
    return copies.groupBy(F.trunc(utc_date("loaded_at"), "month").alias("load_month")).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("extra_rows"),
        F.coalesce(F.sum(extra), F.lit(0)).cast(MONEY).alias("extra_revenue"))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stored in more than one differing version, with the load times
    and how quantity and price moved between the first and last version."""
    d = distinct_versions(tables.order_lines(spark, data_dir))
    w = Window.partitionBy(*LINE_KEY)
    d = (d.withColumn("versions", F.count(F.lit(1)).over(w))
         .withColumn("first_loaded_at", F.min("loaded_at").over(w))
         .withColumn("last_loaded_at", F.max("loaded_at").over(w)))
    at_first = F.col("loaded_at") == F.col("first_loaded_at")
    at_last = F.col("loaded_at") == F.col("last_loaded_at")
    d = (d.withColumn("_n_first", F.sum(F.when(at_first, 1).otherwise(0)).over(w))
         .withColumn("_n_last", F.sum(F.when(at_last, 1).otherwise(0)).over(w)))
    only_first = at_first & (F.col("_n_first") == 1)
    only_last = at_last & (F.col("_n_last") == 1)
    multi = d.filter(F.col("versions") >= 2)
    return multi.groupBy(*LINE_KEY).agg(
        F.max("versions").alias("versions"),
        F.max("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.max(F.when(only_first, F.col("quantity_ordered"))).alias("first_quantity"),
        F.max(F.when(only_last, F.col("quantity_ordered"))).alias("last_quantity"),
        F.max(F.when(only_first, F.col("price_each"))).alias("first_price"),
        F.max(F.when(only_last, F.col("price_each"))).alias("last_price"))


def late_arrival_profile(spark: SparkSession, data_dir: str, limit_days: int = 30) -> DataFrame:
    """Per order month, the lines and revenue loaded more than ``limit_days``
    after midnight UTC of their order date."""
    lines = tables.order_lines(spark, data_dir).filter(F.col("order_date").isNotNull())
    late = is_late("order_date", "loaded_at", limit_days)
    rev = revenue()
    return lines.groupBy(month_start("order_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.sum(rev).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum(F.when(late, rev)), F.lit(0)).cast(MONEY).alias("late_revenue"),
        F.max(F.datediff(utc_date("loaded_at"), F.col("order_date"))).cast("int").alias("max_delay_days"))


def is_late(order_date: str, loaded_at: str, limit_days: int):
    """True when the load is more than ``limit_days`` after midnight UTC at the
    start of the order date; exact integer arithmetic on microseconds."""
    deadline = (F.unix_date(F.col(order_date)).cast("long") + F.lit(limit_days)) * F.lit(DAY_MICROS)
    return F.unix_micros(F.col(loaded_at)) > deadline


# ---------------------------------------------------------------------------
# Revisions
# ---------------------------------------------------------------------------

REVISED_FIELDS = ["status", "quantity_ordered", "price_each"]


def revision_state(revisions: DataFrame) -> DataFrame:
    """Per line: whether any revision deletes it, the latest non-NULL value of
    each revised field (by revised_at, then revision_id) and the latest
    revision time. The aggregate is order-independent, so batches of
    revisions can be folded in any order."""
    order = F.struct("revised_at", "revision_id")
    latest = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"new_{c}")
              for c in REVISED_FIELDS]
    return revisions.groupBy(*LINE_KEY).agg(
        F.max(F.when(F.col("op") == "delete", True).otherwise(False)).alias("deleted"),
        *latest,
        F.max("revised_at").alias("last_revised_at"))


def apply_revisions(base: DataFrame, state: DataFrame) -> DataFrame:
    """Current state of each line: revision values over base values, lines
    with a delete removed, revisions of unknown lines ignored."""
    cols = [c for c in base.columns if c != "versions"]
    joined = base.join(state, LINE_KEY, "left")
    kept = joined.filter(~F.coalesce(F.col("deleted"), F.lit(False)))
    out = [F.coalesce(F.col(f"new_{c}"), F.col(c)).alias(c) if c in REVISED_FIELDS else F.col(c)
           for c in cols]
    return kept.select(*out, "last_revised_at")


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    base = latest_versions(tables.order_lines(spark, data_dir))
    return apply_revisions(base, revision_state(tables.order_revisions(spark, data_dir)))


def upsert_revisions(lines: DataFrame, revisions: DataFrame, store: str, buckets: int = 64) -> DataFrame:
    """Bring the stored current-state table at ``store`` up to date; returns its rows.

    The first run builds the table. Later runs take the order lines loaded since, and
    the lines whose revisions have changed, and merge both into the buckets that hold
    them; all other buckets keep their files, and a run without news writes nothing.
    Deleted lines stay in the table, marked, but are not returned. Revisions of lines
    that the table does not hold are skipped; ``store_skipped`` says how many there are.
    """
    spark = lines.sparkSession
    known = revision_state(revisions)
    # Tells whether a line's revisions, taken together, are those merged before.
    known = known.withColumn("merged", F.xxhash64(*known.columns)) \
        .join(revisions.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("revisions")), LINE_KEY)
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in lines.schema),
                           T.StructField("last_revised_at", T.TimestampType()), T.StructField("merged", T.LongType()),
                           T.StructField("removed", T.BooleanType())])
    table = MergedLines(spark, store, schema, buckets)
    batch, mark = table.last()
    new = lines if mark is None else lines.filter(F.col("loaded_at") > F.lit(mark))
    latest = new.agg(F.max("loaded_at")).first()[0]
    base = latest_versions(new).drop("versions").withColumn("loaded", F.lit(True))

    def revised(rows: DataFrame) -> DataFrame:
        """Rows joined with the state of their revisions, in the table's columns."""
        values = {c: F.coalesce(f"new_{c}", c) for c in REVISED_FIELDS}
        return rows.select(*[values.get(c, F.col(c)).alias(c) for c in lines.columns], "last_revised_at", "merged",
                           F.coalesce("deleted", F.lit(False)).alias("removed"),
                           *[c for c in DEALT_BY if c in rows.columns])

    if batch < 0:
        first = latest_versions(table.dealt(new), DEALT_BY).drop("versions")
        table.write(revised(first.join(table.dealt(known), [*DEALT_BY, *LINE_KEY], "left")), 0)
        table.commit(0, latest)
    else:
        held = table.read().select(*LINE_KEY, F.col("merged").alias("before"))
        news = (held.join(known.select(*LINE_KEY, "merged"), LINE_KEY)
                .filter(~F.col("merged").eqNullSafe(F.col("before"))).select(*LINE_KEY)
                .union(base.select(*LINE_KEY)).distinct())
        changes = news.join(base, LINE_KEY, "left").join(known, LINE_KEY, "left").checkpoint()

        def merge(rows: DataFrame, changes: DataFrame) -> DataFrame:
            others = rows.join(changes, LINE_KEY, "left_anti")
            old = rows.join(changes.filter("loaded is null").select(*LINE_KEY, *known.drop(*LINE_KEY).columns)
                            .withColumnRenamed("last_revised_at", "revised").withColumnRenamed("merged", "now"), LINE_KEY)
            old = old.withColumn("last_revised_at", F.col("revised")).withColumn("merged", F.col("now"))
            return others.unionByName(revised(old)).unionByName(revised(changes.filter("loaded")))

        if not changes.isEmpty():
            table.merge(changes, batch + 1, merge, latest or mark)
    rows = table.read()
    known.join(rows.select(*LINE_KEY), LINE_KEY, "left_anti") \
        .agg(F.coalesce(F.sum("revisions"), F.lit(0)).alias("skipped_revisions")) \
        .write.mode("overwrite").parquet(f"{store}_skipped")
    return rows.filter(~F.col("removed")).drop("removed", "merged")


def revision_upsert(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each order line's current state after all revisions, merged into a stored table."""
    return upsert_revisions(tables.order_lines(spark, data_dir), tables.order_revisions(spark, data_dir),
                            output or f"{run_folder(spark, 'revision_upsert')}/table")


def current_status_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by order status after applying all revisions."""
    current = current_lines(spark, data_dir).filter(F.col("order_date").isNotNull())
    return current.groupBy(month_start("order_date").alias("month_start"), "status").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(revenue()).cast(MONEY).alias("revenue"))


def revision_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions naming a line the table does not hold, and whether at least
    the order is known."""
    lines = tables.order_lines(spark, data_dir)
    revisions = tables.order_revisions(spark, data_dir)
    orphans = revisions.join(lines.select(*LINE_KEY), LINE_KEY, "left_anti")
    orders = lines.select("order_number").distinct().withColumn("order_known", F.lit(True))
    flagged = orphans.join(orders, "order_number", "left")
    return flagged.select("revision_id", "order_number", "order_line_number", "op", "revised_at",
                          F.coalesce("order_known", F.lit(False)).alias("order_known"))
