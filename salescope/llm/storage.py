"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.session import run_folder


def read_columns(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read again.

    Later steps neither repeat the work nor depend on any one executor, and
    Spark plans their joins by the table's real size.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
