"""Month grids: every calendar month of a span for each key.

Series that must count missing months as 0 (peaks, rolling sums, gaps) union
a zero row for every (key, month) with the real monthly sums and aggregate
once; grouping treats NULL keys as equal, so a NULL key is a series too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_span(start: Column, stop: Column) -> Column:
    """The first days of all months from ``start`` to ``stop`` inclusive
    (empty when ``start`` is after ``stop``)."""
    return F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))) \
        .otherwise(F.array().cast("array<date>"))


def explode_months(keys: DataFrame, start: Column, stop: Column,
                   name: str = "month_start") -> DataFrame:
    """One row per key row and month of ``start..stop``."""
    return keys.withColumn(name, F.explode(month_span(start, stop)))


def zero_filled(monthly: DataFrame, grid: DataFrame, keys: Sequence[str], month: str,
                value: str, value_type: str) -> DataFrame:
    """Monthly values with every grid month present (0 where there was none)."""
    zeros = grid.select(*keys, month, F.lit(0).cast(value_type).alias(value))
    both = monthly.select(*keys, month, F.col(value).cast(value_type).alias(value)).unionByName(zeros)
    return both.groupBy(*keys, month).agg(
        F.coalesce(F.sum(value), F.lit(0)).cast(value_type).alias(value))
