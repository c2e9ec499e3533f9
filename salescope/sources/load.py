"""Loading order lines into the declared report schema.

The schema is checked before anything is written: every declared column must
exist and hold its declared type (or one that widens to it without loss).
Spark's file commit protocol publishes the output only when the whole job
succeeds, so a failed load leaves no partial table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import month_start
from salescope.session import run_folder
from salescope.sources import tables
from salescope.sources.tables import REPORT_COLUMNS


class SchemaMismatch(ValueError):
    """A required column is missing or cannot be read as its declared type."""


def _widens_to(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(declared, T.IntegerType):
        return isinstance(actual, (T.ByteType, T.ShortType))
    if isinstance(declared, T.DecimalType) and isinstance(actual, T.DecimalType):
        return (actual.scale <= declared.scale
                and actual.precision - actual.scale <= declared.precision - declared.scale)
    if isinstance(declared, T.StringType):
        return isinstance(actual, (T.StringType, T.VarcharType, T.CharType))
    return False


def check_report_schema(df: DataFrame) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` carries the seven report columns."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, declared in REPORT_COLUMNS:
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not _widens_to(fields[name], declared):
            problems.append(f"{name} is {fields[name].simpleString()}, expected {declared.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def to_report_schema(df: DataFrame) -> DataFrame:
    """The seven report columns in their declared types, plus ``month_start``.
    Values are unchanged: no trimming, case folding or NULL markers."""
    check_report_schema(df)
    cols = [F.col(n).cast(t).alias(n) for n, t in REPORT_COLUMNS]
    return df.select(*cols, month_start("order_date").alias("month_start"))


def load_order_lines(df: DataFrame, target: str) -> DataFrame:
    """Check, convert and write order lines as a table partitioned by
    ``month_start``; returns the table read back. Rows are gathered by month, so
    that a month has few files, and a large month is split over several tasks."""
    out = to_report_schema(df)
    out.hint("rebalance", "month_start").write.mode("overwrite").partitionBy("month_start").parquet(target)
    spark = df.sparkSession
    return tables.read_back(spark, target, out.schema).select(*[n for n, _ in REPORT_COLUMNS], "month_start")


def order_lines_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the order-line table into the month-partitioned report table."""
    target = target or f"{run_folder(spark, 'order_lines_load')}/order_lines"
    return load_order_lines(tables.order_lines(spark, data_dir), target)
