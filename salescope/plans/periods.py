"""The anchor month and the three reporting periods, and the fact view the
reports read.

Every report is anchored on M, the calendar month of the latest order date in
the whole table; periods come from the data, never the clock:

* history  -- all months up to M-2 (rankings)
* current  -- month M (the scorecard's ranking)
* trailing -- the twelve months M-11..M (trend values)

The anchor is one scalar, so it is computed first with a one-column
aggregate and then used as a literal. Literal month bounds on the bare
``order_date`` column reach the Parquet reader as pushed filters (and prune
partitions of a month-partitioned table), which matters most for the
scorecard, which only needs the last six months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import date_lit, month_start, revenue

FACT_COLUMNS = ["order_date", "month_start", "product_line", "territory", "country",
                "state", "revenue", "line_count"]


def first_of_month(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, 1)


def shift_month(d: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after ``d``'s month."""
    idx = d.year * 12 + (d.month - 1) + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


@dataclass(frozen=True)
class Periods:
    """The anchor and the month boundaries derived from it."""

    anchor_date: dt.date | None

    @property
    def anchor_month(self) -> dt.date | None:
        return first_of_month(self.anchor_date) if self.anchor_date else None

    def month(self, back: int) -> dt.date | None:
        """First day of month M-back (negative ``back`` looks forward)."""
        return shift_month(self.anchor_date, -back) if self.anchor_date else None

    def lit(self, back: int) -> Column:
        return date_lit(self.month(back))

    def history(self, date_col: str = "order_date", lag: int = 2) -> Column:
        """Months up to M-lag: ``date < first day of M-lag+1``."""
        return F.col(date_col) < self.lit(lag - 1)

    def since(self, back: int, date_col: str = "order_date") -> Column:
        """Months M-back..M: ``date >= first day of M-back``."""
        return F.col(date_col) >= self.lit(back)


def periods_of(df: DataFrame, date_col: str = "order_date") -> Periods:
    """Read the anchor: the greatest non-NULL date of the whole table."""
    latest = df.agg(F.max(date_col).alias("anchor")).first()
    return Periods(latest["anchor"] if latest else None)


def facts_from_lines(lines: DataFrame) -> DataFrame:
    """Order lines as report facts: one row per stored line (repeats count)."""
    return lines.select(
        "order_date",
        month_start("order_date").alias("month_start"),
        "product_line", "territory", "country", "state",
        revenue().alias("revenue"),
        F.lit(1).cast("long").alias("line_count"),
    )


def facts_from_rollup(rollup: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """A monthly rollup as report facts: the month stands in for the date,
    which is equivalent because every report only compares whole months.
    ``groups`` are further columns of the rollup to keep."""
    return rollup.select(
        *[g for g in groups if g not in FACT_COLUMNS],
        F.col("month_start").alias("order_date"), "month_start",
        "product_line", "territory", "country", "state",
        "revenue", F.col("line_count").cast("long").alias("line_count"),
    )
