"""Export parsing against an independent Python reading of the same rules,
line by line over a whole export table, and the as-of report's laws."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from salescope.plans import deck
from salescope.sources import tables
from salescope.sources.exports import parse_exports

INT = re.compile(r"[+-]?[0-9]+")
PRICE = re.compile(r"[+-]?[0-9]+(\.[0-9]{1,2})?")


def clean(v):
    if v is None:
        return None
    v = v.strip(" ")
    return v or None


def as_int(v, bits):
    if v is None or not INT.fullmatch(v):
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def as_date(v):
    if v is None:
        return None
    layouts = [(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
               (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}", "%m/%d/%Y %H:%M"),
               (r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", "%d.%m.%Y")]
    for pattern, fmt in layouts:
        if re.fullmatch(pattern, v):
            try:
                return dt.datetime.strptime(v, fmt).date()
            except ValueError:
                return None
    return None


def as_price(v):
    if v is None:
        return None
    plain = v.replace(",", "")
    if not PRICE.fullmatch(plain):
        return None
    try:
        d = Decimal(plain)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 10 else None


def python_accepts(r) -> bool:
    number, line, qty = as_int(clean(r["order_number"]), 64), as_int(clean(r["order_line_number"]), 32), \
        as_int(clean(r["quantity_ordered"]), 32)
    customer_text = clean(r["customer_id"])
    customer_ok = customer_text is None or as_int(customer_text, 64) is not None
    return (None not in (number, line, qty) and customer_ok and as_date(clean(r["order_date"])) is not None
            and as_price(clean(r["price_each"])) is not None)


def test_parsing_matches_python_rules(spark, data_root):
    raw = tables.order_line_exports(spark, os.path.join(data_root, "sf0.01"))
    expected = {(r["export_file"], r["line_no"]): python_accepts(r) for r in raw.collect()}
    parsed = parse_exports(raw).select("export_file", "line_no", "accepted", "order_date", "price_each",
                                       "raw_order_date", "raw_price_each").collect()
    got = {(r[0], r[1]): r[2] for r in parsed}
    assert got == expected
    for r in parsed:
        if r["accepted"]:
            assert r["order_date"] == as_date(r["raw_order_date"])
            assert r["price_each"] == as_price(r["raw_price_each"])


def test_as_of_report_laws(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    latest = tables.order_lines(spark, d).agg(F.max("loaded_at")).first()[0]
    late = (latest + dt.timedelta(days=1)).strftime("%Y-%m-%d %H:%M:%S")
    now = sorted(tuple(r) for r in deck.report_top_products_as_of(spark, d, as_of=late).collect())
    assert now == sorted(tuple(r) for r in deck.report_top_products(spark, d).collect())
    cutoff = "2023-06-30 00:00:00"
    before = sorted(tuple(r) for r in deck.report_top_products_as_of(spark, d, as_of=cutoff).collect())
    lines = tables.order_lines(spark, d).filter(F.col("loaded_at") <= F.to_timestamp(F.lit(cutoff)))
    assert before == sorted(tuple(r) for r in deck.top_products_as_of(lines, F.current_timestamp()).collect())
