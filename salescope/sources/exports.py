"""Raw text export files: parsing, quarantine and idempotent ingestion.

Each row of ``order_line_exports`` is one line of a CSV export with every
field still text. Parsing is built from Spark expressions (trim, regular
expressions, ``try_`` casts), so it runs inside generated code on the
executors. A line is accepted when its numbers are integers, its date is a
real calendar date in one of the known layouts and its price has at most two
decimals; otherwise it is quarantined with the first reason found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.session import run_folder
from salescope.sources import tables

PARSED_COLUMNS = ["order_number", "order_line_number", "order_date", "customer_id",
                  "product_code", "product_line", "quantity_ordered", "price_each",
                  "territory", "country", "state", "status"]
TEXT_FIELDS = ["order_number", "order_line_number", "order_date", "customer_id", "product_code",
               "product_line", "quantity_ordered", "price_each", "territory", "country",
               "state", "status"]

INTEGER = r"^[+-]?[0-9]+$"
PRICE = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
# Accepted date layouts: ISO, US month/day/year (optionally with a time that is
# dropped) and European day.month.year.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
EU_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"


def _clean(c: str) -> Column:
    """Trim surrounding blanks; empty text becomes NULL."""
    t = F.trim(F.col(c))
    return F.when(t != "", t)


def _integer(c: Column, kind: str) -> Column:
    return F.when(c.rlike(INTEGER), c.try_cast(kind))


def _date(c: Column) -> Column:
    return (F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
            .when(c.rlike(US_DATE), F.try_to_date(c, "M/d/yyyy"))
            .when(c.rlike(US_DATE_TIME), F.to_date(F.try_to_timestamp(c, F.lit("M/d/yyyy H:mm"))))
            .when(c.rlike(EU_DATE), F.try_to_date(c, "dd.MM.yyyy")))


def _price(c: Column) -> Column:
    plain = F.regexp_replace(c, ",", "")
    return F.when(plain.rlike(PRICE), plain.try_cast("decimal(12,2)"))


def parse_exports(raw: DataFrame) -> DataFrame:
    """Typed fields, an ``accepted`` flag and a ``reason`` for rejected lines,
    next to ``export_file``, ``line_no`` and ``exported_at``."""
    text = raw.select("export_file", "line_no", "exported_at",
                      *[_clean(c).alias(f"_{c}") for c in TEXT_FIELDS])
    parsed = text.select(
        "export_file", "line_no", "exported_at",
        *[F.col(f"_{c}").alias(f"raw_{c}") for c in ["order_number", "order_line_number",
                                                     "customer_id", "quantity_ordered",
                                                     "order_date", "price_each"]],
        _integer(F.col("_order_number"), "bigint").alias("order_number"),
        _integer(F.col("_order_line_number"), "int").alias("order_line_number"),
        _date(F.col("_order_date")).alias("order_date"),
        _integer(F.col("_customer_id"), "bigint").alias("customer_id"),
        F.col("_product_code").alias("product_code"),
        F.col("_product_line").alias("product_line"),
        _integer(F.col("_quantity_ordered"), "int").alias("quantity_ordered"),
        _price(F.col("_price_each")).alias("price_each"),
        F.col("_territory").alias("territory"),
        F.col("_country").alias("country"),
        F.col("_state").alias("state"),
        F.col("_status").alias("status"),
    )
    reason = (F.when(F.col("order_number").isNull(), "order_number is not an integer")
              .when(F.col("order_line_number").isNull(), "order_line_number is not an integer")
              .when(F.col("quantity_ordered").isNull(), "quantity_ordered is not an integer")
              .when(F.col("raw_customer_id").isNotNull() & F.col("customer_id").isNull(),
                    "customer_id is not an integer")
              .when(F.col("order_date").isNull(), "order_date is not a valid date")
              .when(F.col("price_each").isNull(), "price_each is not a two-decimal number"))
    return parsed.withColumn("reason", reason) \
        .withColumn("accepted", F.col("reason").isNull())


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Distinct accepted lines (equal parsed fields count once)."""
    return parsed.filter("accepted").select(*PARSED_COLUMNS).distinct()


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("accepted")).select(
        "export_file", "line_no", "exported_at", "reason",
        *[f"raw_{c}" for c in ["order_number", "order_line_number", "customer_id",
                               "quantity_ordered", "order_date", "price_each"]])


def put_run(df: DataFrame, path: str, run: int) -> None:
    """Write ``df`` as the only output of ``run`` at ``path``, replacing an earlier try."""
    df.withColumn("run", F.lit(run)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path)


def unseen(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``rows`` without those equal in every column to one of ``earlier``."""
    if earlier is None:
        return rows
    earlier = earlier.select(*rows.columns)
    return rows.join(earlier, [rows[c].eqNullSafe(earlier[c]) for c in rows.columns], "left_anti")


def _last_run(table: DataFrame | None) -> int:
    return (table.agg(F.max("run")).first()[0] or 0) if table is not None else 0


def ingest_exports(raw: DataFrame, store: str, order_lines_table: str | None = None) -> DataFrame:
    """Append the accepted lines of export files not yet ingested to
    ``store/accepted`` and, in the order-line layout, to ``order_lines_table``
    (``store/order_lines`` unless named), and the rejects to ``store/quarantine``.
    In the order-line table ``loaded_at`` is the export time; ``city`` and
    ``order_comment`` are NULL.

    A run first lists the files it takes in ``store/taken`` and last marks them in
    ``store/done``. Everything it writes goes under its number, so a run that
    stopped is done again from its own list, whatever files came since, and
    replaces its partial output. Then a new run takes the files that none has
    taken. Lines equal to an accepted line already stored are not added again.
    Returns the accepted lines now stored.
    """
    spark = raw.sparkSession
    order_lines_table = order_lines_table or f"{store}/order_lines"
    while True:
        taken = tables.read_if_stored(spark, f"{store}/taken")
        run = _last_run(taken)
        if run > _last_run(tables.read_if_stored(spark, f"{store}/done")):
            _ingest_run(raw, taken.where(F.col("run") == run).select("export_file"), store, order_lines_table, run)
            continue
        put_run(unseen(raw.select("export_file").distinct(), taken), f"{store}/taken", run + 1)
        if _last_run(tables.read_if_stored(spark, f"{store}/taken")) == run:
            break
    stored = tables.read_if_stored(spark, f"{store}/accepted")
    return accepted_lines(parse_exports(raw.limit(0))) if stored is None else stored.select(*PARSED_COLUMNS)


def _ingest_run(raw: DataFrame, files: DataFrame, store: str, order_lines_table: str, run: int) -> None:
    """Write all outputs of one run over ``files``."""
    parsed = parse_exports(raw.join(files, raw["export_file"].eqNullSafe(files["export_file"]), "left_semi"))
    stored = tables.read_if_stored(raw.sparkSession, f"{store}/accepted")
    earlier = None if stored is None else stored.where(F.col("run") < run)
    # Materialise before writing next to the table it was compared with.
    new = unseen(accepted_lines(parsed), earlier).checkpoint()
    put_run(new, f"{store}/accepted", run)
    put_run(quarantined_lines(parsed).distinct(), f"{store}/quarantine", run)
    put_run(as_order_lines(new, parsed), order_lines_table, run)
    put_run(files, f"{store}/done", run)


def as_order_lines(accepted: DataFrame, parsed: DataFrame) -> DataFrame:
    """Accepted lines in the order-line layout, stamped with the earliest
    export time of an equal parsed line."""
    first_seen = parsed.filter("accepted").groupBy(*PARSED_COLUMNS) \
        .agg(F.min("exported_at").alias("loaded_at"))
    keyed = accepted.join(first_seen, [accepted[c].eqNullSafe(first_seen[c]) for c in PARSED_COLUMNS], "left")
    return keyed.select(*[accepted[c] for c in PARSED_COLUMNS],
                        F.lit(None).cast("string").alias("city"),
                        F.lit(None).cast("string").alias("order_comment"),
                        first_seen["loaded_at"])


def export_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Parse the export files into typed order lines, quarantine the rest,
    and keep re-sent lines once."""
    store = store or run_folder(spark, "export_ingest")
    return ingest_exports(tables.order_line_exports(spark, data_dir), store)


def reconcile_files(raw: DataFrame) -> DataFrame:
    """Per export file: lines, accepted, rejected, repeats of an earlier
    accepted line (by export time, file, line) and the first export time."""
    parsed = parse_exports(raw)
    # Rejected lines are no repeats of each other; a key of their own spreads them.
    own = F.when(~F.col("accepted"), F.xxhash64("export_file", "line_no"))
    w = Window.partitionBy("accepted", own, *PARSED_COLUMNS).orderBy("exported_at", "export_file", "line_no")
    marked = parsed.withColumn(
        "repeat", F.when(F.col("accepted"), F.row_number().over(w) > 1).otherwise(False))
    return marked.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("accepted").cast("long")).alias("accepted"),
        F.sum((~F.col("accepted")).cast("long")).alias("rejected"),
        F.sum(F.col("repeat").cast("long")).alias("repeats"),
        F.min("exported_at").alias("first_exported_at"))


def export_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation counts for every export file."""
    return reconcile_files(tables.order_line_exports(spark, data_dir))
