"""Reading the order-line tables.

Tables are Parquet files (or folders) named ``<name>.parquet`` below a data
folder. Only the columns a job selects are read: Spark prunes the rest at the
scan and pushes comparisons on bare columns down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The seven columns the deck reports read, with their declared types.
REPORT_COLUMNS = [
    ("order_date", T.DateType()),
    ("product_line", T.StringType()),
    ("quantity_ordered", T.IntegerType()),
    ("price_each", T.DecimalType(12, 2)),
    ("territory", T.StringType()),
    ("country", T.StringType()),
    ("state", T.StringType()),
]
REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REPORT_COLUMNS])

# The full order-line table as the order system stores it.
ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("order_number", T.LongType(), True),
    T.StructField("order_line_number", T.IntegerType(), True),
    T.StructField("order_date", T.DateType(), True),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("product_code", T.StringType(), True),
    T.StructField("product_line", T.StringType(), True),
    T.StructField("quantity_ordered", T.IntegerType(), True),
    T.StructField("price_each", T.DecimalType(12, 2), True),
    T.StructField("territory", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("order_comment", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])
ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields]
LINE_KEY = ["order_number", "order_line_number"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def order_line_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_line_exports")


def order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_revisions")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table just written, read with the schema it was written with, so an
    empty (partition-less) table still reads back with all its columns."""
    return spark.read.schema(schema).parquet(path)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if no rows were ever written there. Any
    other failure to read is raised: it must not look like an empty table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
