"""Small hand-built order-line tables with known results.

All rows are made up for the tests. An empty field is NULL; 'NA' is a real
territory (North America), never a missing value.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.tables import ORDER_LINE_SCHEMA

# (order_date, product_line, quantity, price, territory, country, state)
SALES_MIN = [
    ("2023-05-31", "Cars", 10, "100.00", "EMEA", "France", None),
    ("2023-06-01", "Cars", 5, "100.00", "EMEA", "Spain", None),
    ("2023-12-15", "Cars", 12, "100.00", "NA", "USA", "CA"),
    ("2023-12-20", "Bikes", 8, "50.00", "APAC", "Japan", None),
    ("2024-01-10", "Planes", 3, "200.00", "NA", "USA", "NY"),
    ("2024-02-29", "Bikes", 9, "50.00", "EMEA", "France", None),
    ("2024-03-05", "Ships", 1, "225.00", "NA", "Canada", "BC"),
    ("2024-03-06", "Trains", 1, "105.00", "APAC", "Japan", None),
    ("2024-03-07", "Trucks", 1, "20.00", "EMEA", "Spain", None),
    ("2024-03-08", "Boats", 1, "10.00", "EMEA", "Spain", None),
    ("2024-03-31", "Cars", 5, "100.00", "EMEA", "France", None),
    ("2024-04-01", "Cars", 8, "100.00", "NA", "USA", "CA"),
    ("2024-05-10", "Cars", 7, "100.00", "NA", "USA", "CA"),
    ("2024-05-20", "Bikes", 2, "60.00", "APAC", "Japan", None),
    ("2024-05-31", "Ships", 101, "50.50", "NA", "Canada", "BC"),
]


def order_line_rows(rows) -> list[tuple]:
    """Seven-column rows widened to the full order-line schema."""
    out = []
    for i, (d, line, q, p, terr, country, state) in enumerate(rows):
        day = dt.date.fromisoformat(d) if d else None
        loaded = dt.datetime.combine(day, dt.time(12)) if day else dt.datetime(2024, 6, 1)
        out.append((1000 + i, 1, day, 1, f"P{i:02d}-0001", line, q,
                    Decimal(p) if p is not None else None, terr, country, state, "city",
                    "Shipped", None, loaded))
    return out


def write_lines(spark: SparkSession, rows, folder: str) -> str:
    """Write rows as ``order_lines.parquet`` in ``folder``; returns the folder."""
    df = spark.createDataFrame(order_line_rows(rows), ORDER_LINE_SCHEMA)
    df.write.mode("overwrite").parquet(os.path.join(folder, "order_lines.parquet"))
    return folder


def lines_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(order_line_rows(rows), ORDER_LINE_SCHEMA)


def replace(rows, index, **changes):
    """A copy of ``rows`` with fields of row ``index`` changed."""
    names = ["order_date", "product_line", "quantity", "price", "territory", "country", "state"]
    out = [list(r) for r in rows]
    for k, v in changes.items():
        out[index][names.index(k)] = v
    return [tuple(r) for r in out]
