"""Streaming versions of the incremental jobs.

Sources are folders where Parquet files land (order lines in load order,
export files, revisions). Each job runs an ``availableNow`` query: it
processes what has landed in batches of ``files_per_batch`` files, commits
its progress to ``<state>/checkpoint`` and stops; the next call resumes
there. Aggregations keep their state in the state store (RocksDB) with no
watermark, because late rows must still count no matter how late they come;
the keys are small (month x line, day x territory x customer, ...).

Each job returns its current result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import MONEY, month_start, revenue
from salescope.operators.ranking import top_k
from salescope.plans.quality import REVISED_FIELDS, is_late, revision_state
from salescope.sources.exports import accepted_lines, parse_exports, quarantined_lines, unseen
from salescope.sources.merged import KeyedLines, MergedTable
from salescope.sources.tables import LINE_KEY, ORDER_LINE_SCHEMA, read_if_stored
from salescope.streaming.changelog import (changelog_sink, current_table, read_log,
                                           run_to_completion, use_rocksdb_state, write_batch)


def landing_stream(spark: SparkSession, landing: str, files_per_batch: int = 1,
                   schema=None) -> DataFrame:
    """A stream of the Parquet files landing in ``landing``, oldest first."""
    if schema is None:
        schema = spark.read.parquet(landing).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _order_lines(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    return landing_stream(spark, landing, files_per_batch, ORDER_LINE_SCHEMA)


# ---------------------------------------------------------------------------
# Monthly revenue per line
# ---------------------------------------------------------------------------

MONTHLY_SCHEMA = "month_start date, product_line string, revenue decimal(33,2), quantity bigint, line_count bigint"


def stream_monthly_revenue(spark: SparkSession, landing: str, state: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Monthly revenue, quantity and line count per product line, kept
    current as order lines land; late rows still add to their order month."""
    use_rocksdb_state(spark)
    lines = _order_lines(spark, landing, files_per_batch)
    agg = lines.groupBy(month_start("order_date").alias("month_start"), "product_line").agg(
        F.sum(revenue()).cast(MONEY).alias("revenue"),
        F.sum("quantity_ordered").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("line_count"))
    keys, values = ["month_start", "product_line"], ["revenue", "quantity", "line_count"]
    run_to_completion(agg, changelog_sink(f"{state}/changes", keys=keys, values=values),
                      f"{state}/checkpoint")
    return current_table(spark, f"{state}/changes", keys, values, MONTHLY_SCHEMA)


ON_TIME_SCHEMA = ("month_start date, product_line string, revenue decimal(33,2), late_rows bigint, "
                  "late_revenue decimal(33,2)")


def stream_on_time_rollup(spark: SparkSession, landing: str, state: str, limit_days: int = 30,
                          files_per_batch: int = 1) -> DataFrame:
    """Monthly revenue per line from rows loaded within ``limit_days`` of
    their order date; later rows are counted apart and kept in
    ``<state>/late_rows``. Lateness depends only on each row's two dates."""
    use_rocksdb_state(spark)
    lines = _order_lines(spark, landing, files_per_batch).filter(F.col("order_date").isNotNull())
    marked = lines.withColumn("_late", is_late("order_date", "loaded_at", limit_days)) \
        .withColumn("_rev", revenue())
    late = F.col("_late")
    agg = marked.groupBy(month_start("order_date").alias("month_start"), "product_line").agg(
        F.coalesce(F.sum(F.when(~late, F.col("_rev"))), F.lit(0)).cast(MONEY).alias("revenue"),
        F.sum(late.cast("long")).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("_rev"))), F.lit(0)).cast(MONEY).alias("late_revenue"))
    late_rows = marked.filter(late).drop("_late", "_rev")
    run_to_completion(late_rows, changelog_sink(f"{state}/late_rows"), f"{state}/checkpoint_late",
                      output_mode="append")
    keys, values = ["month_start", "product_line"], ["revenue", "late_rows", "late_revenue"]
    run_to_completion(agg, changelog_sink(f"{state}/changes", keys=keys, values=values),
                      f"{state}/checkpoint")
    return current_table(spark, f"{state}/changes", keys, values, ON_TIME_SCHEMA)


# ---------------------------------------------------------------------------
# Daily territory revenue and customers
# ---------------------------------------------------------------------------

DAILY_KEYS = ["order_date", "territory", "customer_id"]


def stream_daily_territory_revenue(spark: SparkSession, landing: str, state: str,
                                   files_per_batch: int = 1) -> DataFrame:
    """Daily revenue, lines and distinct customers per territory. State is
    kept per (day, territory, customer), so distinct customers stay exact
    and no day is ever closed."""
    use_rocksdb_state(spark)
    lines = _order_lines(spark, landing, files_per_batch).filter(F.col("order_date").isNotNull())
    agg = lines.groupBy(*DAILY_KEYS).agg(F.sum(revenue()).cast(MONEY).alias("revenue"),
                                         F.count(F.lit(1)).alias("lines"))
    run_to_completion(agg, changelog_sink(f"{state}/changes", keys=DAILY_KEYS, values=["revenue", "lines"]),
                      f"{state}/checkpoint")
    cells = current_table(spark, f"{state}/changes", DAILY_KEYS, ["revenue", "lines"],
                          "order_date date, territory string, customer_id bigint, "
                          "revenue decimal(33,2), lines bigint")
    return cells.groupBy("order_date", "territory").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("lines").cast("long").alias("lines"),
        F.count("customer_id").alias("customers"))


# ---------------------------------------------------------------------------
# Leaders of the latest month
# ---------------------------------------------------------------------------

LEADER_SCHEMA = "slot int, product_line string, revenue decimal(33,2)"


def month_leaders(monthly: DataFrame, k: int = 3) -> DataFrame:
    """The top-k lines of the latest month in a (month_start, product_line,
    revenue) table."""
    latest = monthly.agg(F.max("month_start")).scalar()
    current = monthly.filter(F.col("month_start") == latest)
    return top_k(current, "product_line", "revenue", k).select(
        "slot", "product_line", F.col("revenue").cast(MONEY).alias("revenue"))


def stream_anchor_month_leaders(spark: SparkSession, landing: str, state: str,
                                files_per_batch: int = 1) -> DataFrame:
    """The three top lines of the latest month, refreshed after every batch
    into ``<state>/leaders``; a later month takes over as soon as it appears."""
    use_rocksdb_state(spark)
    lines = _order_lines(spark, landing, files_per_batch)
    agg = lines.groupBy(month_start("order_date").alias("month_start"), "product_line").agg(
        F.sum(revenue()).cast(MONEY).alias("revenue"))
    changes = f"{state}/changes"
    schema = "month_start date, product_line string, revenue decimal(33,2)"

    def refresh(_df: DataFrame, _batch_id: int) -> None:
        monthly = current_table(spark, changes, ["month_start", "product_line"], ["revenue"], schema)
        month_leaders(monthly).write.mode("overwrite").parquet(f"{state}/leaders")

    run_to_completion(agg, changelog_sink(changes, also=refresh, keys=["month_start", "product_line"],
                                          values=["revenue"]), f"{state}/checkpoint")
    monthly = current_table(spark, changes, ["month_start", "product_line"], ["revenue"], schema)
    return month_leaders(monthly)


# ---------------------------------------------------------------------------
# Customer totals
# ---------------------------------------------------------------------------


CUSTOMER_SCHEMA = "customer_id bigint, revenue decimal(33,2), orders bigint, lines bigint, last_order_date date"
# Orders are remembered in blocks of neighbouring numbers, so new orders meet few of them.
ORDER_BLOCK = 1 << 20


def add_customer_totals(rows: DataFrame, more: DataFrame) -> DataFrame:
    """Customer totals with further ones added."""
    return rows.unionByName(more).groupBy("customer_id").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("orders").cast("long").alias("orders"),
        F.sum("lines").cast("long").alias("lines"), F.max("last_order_date").alias("last_order_date"))


def customer_table(spark: SparkSession, state: str, buckets: int = 64) -> MergedTable:
    """The stored customer table, parted by a hash of the customer."""
    schema = spark.createDataFrame([], CUSTOMER_SCHEMA).schema
    return MergedTable(spark, f"{state}/customers", schema, F.pmod(F.xxhash64("customer_id"), F.lit(buckets)))


def stream_customer_totals(spark: SparkSession, landing: str, state: str,
                           files_per_batch: int = 1, buckets: int = 64) -> DataFrame:
    """Running revenue, orders, lines and last order date per customer, in the table
    ``<state>/customers``, which every batch brings up to date.

    Orders met before are kept in ``<state>/orders``, so an order counts once however
    many batches its lines arrive in. A batch adds to the customers it names only, and
    one that is replayed after a stop starts from the tables as they were before it. A
    late row with an older date never lowers the last order date."""
    table = customer_table(spark, state, buckets)
    orders_path = f"{state}/orders"

    def update(batch: DataFrame, batch_id: int) -> None:
        orders = batch.groupBy("customer_id", "order_number").agg(
            F.sum(revenue()).cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("lines"),
            F.max("order_date").alias("last_order_date"))
        orders = orders.withColumn("block", F.expr(f"order_number div {ORDER_BLOCK}")).checkpoint()
        known = read_if_stored(spark, orders_path)
        if known is None:
            orders = orders.withColumn("met", F.lit(None).cast("boolean"))
        else:
            blocks = [r[0] for r in orders.select("block").distinct().collect()]
            earlier = known.where((F.col("batch_id") < batch_id) & F.col("block").isin(blocks)) \
                .select("customer_id", "order_number", F.lit(True).alias("met"))
            # Both sides grow with the orders, so neither is sent whole to every task.
            orders = orders.join(earlier.hint("merge"), ["customer_id", "order_number"], "left").checkpoint()
        new = F.col("met").isNull()
        orders.where(new).select("customer_id", "order_number", "block", F.lit(batch_id).alias("batch_id")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id", "block").parquet(orders_path)
        totals = orders.groupBy("customer_id").agg(
            F.sum("revenue").cast(MONEY).alias("revenue"), F.count(F.when(new, F.col("order_number"))).alias("orders"),
            F.sum("lines").cast("long").alias("lines"), F.max("last_order_date").alias("last_order_date"))
        table.merge(totals, batch_id, add_customer_totals)

    lines = _order_lines(spark, landing, files_per_batch).filter(F.col("customer_id").isNotNull())
    run_to_completion(lines, update, f"{state}/checkpoint", output_mode="append")
    return table.read()


# ---------------------------------------------------------------------------
# Export files
# ---------------------------------------------------------------------------

ACCEPTED_SCHEMA = ("order_number bigint, order_line_number int, order_date date, customer_id bigint, "
                   "product_code string, product_line string, quantity_ordered int, "
                   "price_each decimal(12,2), territory string, country string, state string, "
                   "status string")


def stream_export_ingest(spark: SparkSession, landing: str, state: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Parse export files as they land: rejected lines go to
    ``<state>/quarantine`` with file, line and reason; accepted lines not
    already accepted in an earlier batch go to ``<state>/accepted``. The file
    source records every file it has read in the checkpoint, so a file is
    processed once; a replayed batch rewrites only its own output. A file that
    lands again under another name adds nothing to either table."""
    raw = landing_stream(spark, landing, files_per_batch)
    accepted_path, quarantine_path = f"{state}/accepted", f"{state}/quarantine"

    def put_new(rows: DataFrame, batch_id: int, path: str) -> None:
        stored = read_if_stored(spark, path)
        earlier = None if stored is None else stored.filter(F.col("batch_id") < batch_id)
        write_batch(unseen(rows, earlier).checkpoint(), batch_id, path)

    def sink(df: DataFrame, batch_id: int) -> None:
        parsed = parse_exports(df)
        put_new(accepted_lines(parsed), batch_id, accepted_path)
        put_new(quarantined_lines(parsed).distinct(), batch_id, quarantine_path)

    run_to_completion(raw, sink, f"{state}/checkpoint", output_mode="append")
    return read_log(spark, accepted_path, ACCEPTED_SCHEMA)


# ---------------------------------------------------------------------------
# Revisions
# ---------------------------------------------------------------------------

REVISION_SCHEMA = ("revision_id bigint, order_number bigint, order_line_number int, op string, "
                   "status string, quantity_ordered int, price_each decimal(12,2), revised_at timestamp")


def current_lines(table: KeyedLines, revised: DataFrame) -> DataFrame:
    """The current-state table: revised lines in place of the stored ones, without deleted lines."""
    others = table.read().join(table.aligned(revised.select(*LINE_KEY)), LINE_KEY, "left_anti")
    return others.withColumn("last_revised_at", F.lit(None).cast("timestamp")) \
        .unionByName(revised.filter(~F.col("removed")).drop("removed"))


def stream_revision_upsert(spark: SparkSession, order_lines: DataFrame, landing: str, state: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Fold revisions into each line's revision state as they land and merge
    the touched lines into the current-state table ``<state>/current`` after
    every batch. The state keeps, per field, the value with the greatest
    (revised_at, revision_id), so a revision arriving after a later one never
    overwrites it and batch boundaries do not matter.

    The table has two parts: ``lines``, written once, and ``revised``, where each
    batch writes the current rows of the lines it touches. These replace the rows
    stored before, so a batch costs what it changes, not what the table holds.
    Applying a line's full revision state is idempotent, so a batch replayed after
    a failure leaves the same table. Deleted lines are marked as removed in
    ``revised`` and are not returned."""
    use_rocksdb_state(spark)
    table = KeyedLines(spark, f"{state}/current/lines", order_lines.schema)
    if not table.exists():
        table.build(order_lines)
    lines, path = table.read(), f"{state}/current/revised"
    new = {c: F.coalesce(f"new_{c}", c).alias(c) for c in REVISED_FIELDS}
    columns = [*[new.get(c, F.col(c)) for c in lines.columns], F.col("last_revised_at"), F.col("deleted").alias("removed")]
    values = [*[c for c in lines.columns if c not in LINE_KEY], "last_revised_at", "removed"]
    write = changelog_sink(path, keys=LINE_KEY, values=values)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write(lines.join(table.aligned(batch), LINE_KEY).select(*columns), batch_id)

    revisions = landing_stream(spark, landing, files_per_batch)
    run_to_completion(revision_state(revisions), merge, f"{state}/checkpoint")
    schema = T.StructType([*lines.schema, T.StructField("last_revised_at", T.TimestampType()),
                           T.StructField("removed", T.BooleanType())])
    return current_lines(table, current_table(spark, path, LINE_KEY, values, schema))
