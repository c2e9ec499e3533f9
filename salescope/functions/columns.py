"""Column expressions shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money types. A row's revenue is int x decimal(12,2) = decimal(23,2); summed
# revenue is decimal(33,2), the type every report returns.
MONEY = "decimal(33,2)"
WHOLE_MONEY = "decimal(33,0)"
PRICE = "decimal(12,2)"

# The territory value that marks North America, where states are split out.
NORTH_AMERICA = "NA"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue(quantity: str | Column = "quantity_ordered",
            price: str | Column = "price_each") -> Column:
    """Revenue of one order line, exact decimal; NULL if either factor is NULL."""
    return col(quantity) * col(price)


def month_start(date: str | Column = "order_date") -> Column:
    """First day of the date's calendar month."""
    return F.trunc(col(date), "month")


def month_label(date: str | Column = "month_start") -> Column:
    """Display label of a month such as ``May-2024``."""
    return F.date_format(col(date), "MMM-yyyy")


def parse_month_label(label: str | Column) -> Column:
    """A ``May-2024`` label back to the first day of its month (NULL if malformed)."""
    return F.try_to_date(F.concat(F.lit("01-"), col(label)), "dd-MMM-yyyy")


def year_month(date: str | Column) -> Column:
    """Integer ``YYYYMM`` key of a date."""
    return F.year(col(date)) * 100 + F.month(col(date))


def month_index(date: str | Column) -> Column:
    """Months since year 0; consecutive months differ by exactly one."""
    return F.year(col(date)) * 12 + F.month(col(date)) - 1


def region_by_territory(territory: str | Column = "territory",
                        country: str | Column = "country",
                        state: str | Column = "state") -> Column:
    """``country-state`` inside North America, otherwise the territory.

    Concatenation propagates NULL, so a North American row without a state
    has a NULL region.
    """
    return (F.when(col(territory) == F.lit(NORTH_AMERICA),
                   F.concat(col(country), F.lit("-"), col(state)))
            .otherwise(col(territory)))


def region_by_country(territory: str | Column = "territory",
                      country: str | Column = "country",
                      state: str | Column = "state") -> Column:
    """``country-state`` inside North America, otherwise the country."""
    return (F.when(col(territory) == F.lit(NORTH_AMERICA),
                   F.concat(col(country), F.lit("-"), col(state)))
            .otherwise(col(country)))


def date_lit(value: dt.date | None) -> Column:
    """A date literal; ``None`` gives a typed NULL that matches nothing."""
    if value is None:
        return F.lit(None).cast("date")
    return F.lit(value)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)
