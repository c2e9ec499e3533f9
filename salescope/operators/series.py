"""Monthly series operators: pivots by slot or month offset, argmax, unpivot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import MONEY, col


def pivot_slots(df: DataFrame, index: Sequence[str], slot: str, value: str, k: int,
                prefix: str, fill_zero: bool, value_type: str = MONEY) -> DataFrame:
    """One row per index value, one column ``<prefix><i>`` per slot 1..k holding
    the sum of ``value`` for that slot. Written as conditional sums with the
    slot list known up front, so no job is spent discovering pivot values.
    Empty cells are 0 with ``fill_zero``, else NULL."""
    cells = []
    for i in range(1, k + 1):
        total = F.sum(F.when(F.col(slot) == i, F.col(value)))
        if fill_zero:
            total = F.coalesce(total, F.lit(0))
        cells.append(total.cast(value_type).alias(f"{prefix}{i}"))
    return df.groupBy(*index).agg(*cells)


def sum_by_offset(df: DataFrame, keys: Sequence[str], offset: str, value: str,
                  offsets: Sequence[int], names: Sequence[str],
                  value_type: str = MONEY) -> DataFrame:
    """Conditional sums of ``value`` for each month offset, 0 where empty."""
    cells = [F.coalesce(F.sum(F.when(F.col(offset) == o, F.col(value))), F.lit(0))
             .cast(value_type).alias(n) for o, n in zip(offsets, names)]
    return df.groupBy(*keys).agg(*cells)


def unpivot_slots(df: DataFrame, ids: Sequence[str], prefix: str, k: int,
                  slot: str = "slot", value: str = "value") -> DataFrame:
    """Wide ``<prefix>1..k`` columns to long ``(ids..., slot, value)`` rows."""
    pairs = F.array(*[F.struct(F.lit(i).alias(slot), F.col(f"{prefix}{i}").alias(value))
                      for i in range(1, k + 1)])
    return (df.select(*ids, F.inline(pairs)))


def argmax_earliest(df: DataFrame, groups: Sequence[str], value: str, when: str,
                    carry: Sequence[str] = ()) -> DataFrame:
    """Per group, the row with the largest ``value``; the smallest ``when`` wins
    a tie. One aggregate (``min_by`` on a struct), so each group is reduced
    map-side before the shuffle."""
    payload = F.struct(*[F.col(c) for c in [when, value, *carry]])
    order = F.struct((-F.col(value)).alias("neg"), F.col(when).alias("at"))
    best = df.groupBy(*groups).agg(F.min_by(payload, order).alias("_best"))
    return best.select(*groups, *[F.col(f"_best.{c}").alias(c) for c in [when, value, *carry]])


def row_total(columns: Sequence[str]) -> Column:
    """Sum across the series columns of one row (NULL cells count as 0)."""
    total = F.lit(0)
    for c in columns:
        total = total + F.coalesce(col(c), F.lit(0))
    return total
