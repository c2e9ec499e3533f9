"""Join helpers: joins in which NULL keys match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner", plain: Sequence[str] = ()) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (a NULL key is a group of its
    own), plus ``plain`` keys compared with ordinary equality (NULL matches
    nothing). Key columns appear once, taken from the left side."""
    renamed = right
    for k in [*keys, *plain]:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    for k in plain:
        c = left[k] == renamed[f"__r_{k}"]
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in [*keys, *plain]])


def join_ranked(df: DataFrame, ranked: DataFrame, on: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` matched to a ranked list on ``on`` (a NULL there matches
    nothing). Without ``groups`` the list has k rows and is broadcast. With them it
    has k rows a group, and rows match within their group, NULL being one."""
    if groups:
        return join_null_safe(df, ranked, groups, plain=on)
    return df.join(F.broadcast(ranked), list(on))
