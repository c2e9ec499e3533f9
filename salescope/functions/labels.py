"""Display labels for charts, cards and tables, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.columns import col


def thousands_label(x: str | Column) -> Column:
    """Whole number, halves to even, with ',' thousands separators: ``1,200``."""
    return F.format_number(F.bround(col(x), 0), 0)


def currency_label(x: str | Column, decimals: int = 0) -> Column:
    """``$`` then the amount with thousands separators; a minus sign follows the
    ``$`` (``$-1,200``)."""
    return F.concat(F.lit("$"), F.format_number(F.bround(col(x), decimals), decimals))


def percent_label(x: str | Column) -> Column:
    """A two-place decimal followed by ``%``: ``-12.50%``."""
    return F.concat(col(x).cast("decimal(38,2)").cast("string"), F.lit("%"))


def share_label(p: str | Column) -> Column:
    """A whole percentage followed by ``%``: ``35%``."""
    return F.concat(col(p).cast("string"), F.lit("%"))


def signed_percent_label(p: str | Column) -> Column:
    """``+ 2%`` for a change of zero or more, `` -18%`` (leading space) below."""
    p = col(p)
    return (F.when(p >= 0, F.concat(F.lit("+ "), p.cast("string"), F.lit("%")))
            .when(p < 0, F.concat(F.lit(" "), p.cast("string"), F.lit("%"))))
