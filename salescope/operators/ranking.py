"""Top-k rankings with a total, deterministic order.

Groups are ranked by their measure, largest first with NULL measures last,
then by their key ascending with NULL keys last, so ties never make the
result depend on partitioning. Slots are 1-based ``row_number`` positions.

``top_k`` plans as a distributed take-ordered (each partition keeps its best
k rows before anything moves). ``top_k_per_group`` is a ``row_number`` window
filtered to k, which Spark turns into a partial group limit before the
shuffle and a final one after it, so even a group holding a third of all rows
ships at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(measure: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, keys: str | Sequence[str], measure: str, k: int,
          slot: str = "slot") -> DataFrame:
    """The k rows with the largest ``measure`` plus their 1-based ``slot``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = ranking_order(measure, keys)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(slot, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, groups: Sequence[str], keys: str | Sequence[str],
                    measure: str, k: int, slot: str = "slot") -> DataFrame:
    """Within each group, the k rows with the largest ``measure`` and their slot."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*groups).orderBy(*ranking_order(measure, keys))
    return df.withColumn(slot, F.row_number().over(w)).filter(F.col(slot) <= k)


def best_rows(df: DataFrame, keys: str | Sequence[str], measure: str, k: int,
              groups: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest ``measure``, over the whole table or in each group."""
    return top_k_per_group(df, groups, keys, measure, k) if groups else top_k(df, keys, measure, k)


def latest_rows(df: DataFrame, when: str, k: int, groups: Sequence[str] = ()) -> DataFrame:
    """The k rows with the greatest ``when``, over the whole table or in each group."""
    if not groups:
        return df.orderBy(F.desc(when)).limit(k)
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc(when)))
    return df.withColumn("_place", place).filter(F.col("_place") <= k).drop("_place")


def competition_rank(df: DataFrame, measure: str, groups: Sequence[str] = (),
                     name: str = "rank") -> DataFrame:
    """Standard competition rank (1, 2, 2, 4) by ``measure`` descending; NULL
    measures share the last rank. Meant for aggregated rows (one per key)."""
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w))


def semi_join_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in a small ranked list (plain equality, so a
    NULL key matches nothing). The list has at most k rows and is broadcast."""
    return df.join(F.broadcast(keys), on, "left_semi").select(*df.columns)


def attach_slots(df: DataFrame, ranked: DataFrame, on: str, slot: str = "slot") -> DataFrame:
    """Match rows to the ranked key holding each slot with one broadcast join."""
    return df.join(F.broadcast(ranked.select(on, slot)), on, "inner")
