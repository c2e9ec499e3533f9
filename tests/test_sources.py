"""Loading, JDBC password rules, SQL text and export parsing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import SALES_MIN, lines_df
from salescope.sources import exports, load, sql_text


def test_load_checks_schema_and_partitions(spark, scratch_dir):
    df = lines_df(spark, SALES_MIN)
    out = load.load_order_lines(df, f"{scratch_dir}/table")
    assert out.count() == len(SALES_MIN)
    assert any(p.startswith("month_start=") for p in os.listdir(f"{scratch_dir}/table"))
    bad = df.withColumn("quantity_ordered", F.col("quantity_ordered").cast("string"))
    with pytest.raises(load.SchemaMismatch):
        load.load_order_lines(bad, f"{scratch_dir}/bad")
    assert not os.path.exists(f"{scratch_dir}/bad")
    with pytest.raises(load.SchemaMismatch):
        load.load_order_lines(df.drop("state"), f"{scratch_dir}/missing")


def test_sql_text(spark, scratch_dir):
    df = lines_df(spark, SALES_MIN)
    got = sql_text.run_report_sql(spark, df, sql_text.packaged_report_sql("top_history_lines"),
                                  args={"k": 3, "lag": 2})
    assert [r["product_line"] for r in got.orderBy("slot").collect()] == ["Cars", "Bikes", "Planes"]
    path = f"{scratch_dir}/q.sql"
    with open(path, "w") as fh:
        fh.write("SELECT count(*) AS n FROM sales;\n")
    assert sql_text.run_report_sql(spark, df, path, is_path=True).first()["n"] == len(SALES_MIN)
    with pytest.raises(ValueError):
        sql_text.run_report_sql(spark, df, "SELECT 1; SELECT 2")


EXPORT_COLUMNS = ("export_file string, line_no bigint, order_number string, order_line_number string, "
                  "order_date string, customer_id string, product_code string, product_line string, "
                  "quantity_ordered string, price_each string, territory string, country string, "
                  "state string, status string, exported_at timestamp")


def _export(line_no, number="7001", line="1", date="2024-03-04", customer="12", qty="5",
            price="10.00", product_line="Cars", file="f1.csv"):
    return (file, line_no, number, line, date, customer, "P01-0001", product_line, qty, price,
            "NA", "USA", "CA", "Shipped", dt.datetime(2024, 3, 5, 1, 0, line_no))


def test_export_parsing(spark, scratch_dir):
    # Made-up export lines, some deliberately malformed.
    raw = spark.createDataFrame([
        _export(1), _export(2, date="3/4/2024", qty=" 5"), _export(3, date="3/4/2024 14:30"),
        _export(4, date="04.03.2024"), _export(5, price="1,234.50"), _export(6, qty="twelve"),
        _export(7, date="2024-02-30"), _export(8, price="1.005"), _export(9, number=" "),
        _export(10, customer="N/A"), _export(11, customer=""), _export(12, product_line="  Cars "),
    ], EXPORT_COLUMNS)
    parsed = {r["line_no"]: r for r in exports.parse_exports(raw).collect()}
    assert [k for k, r in sorted(parsed.items()) if not r["accepted"]] == [6, 7, 8, 9, 10]
    assert parsed[2]["order_date"] == parsed[3]["order_date"] == parsed[4]["order_date"] == dt.date(2024, 3, 4)
    assert parsed[5]["price_each"] == Decimal("1234.50")
    assert parsed[11]["customer_id"] is None and parsed[12]["product_line"] == "Cars"
    accepted = exports.accepted_lines(exports.parse_exports(raw)).count()
    assert accepted == 3  # lines 1-4 and 12 are equal after parsing; 5 and 11 differ
    store = f"{scratch_dir}/store"
    first = exports.ingest_exports(raw, store).count()
    again = exports.ingest_exports(raw, store).count()
    assert first == again == accepted
    more = spark.createDataFrame([_export(1, file="f2.csv"), _export(2, number="7002", file="f2.csv")],
                                 EXPORT_COLUMNS)
    assert exports.ingest_exports(raw.unionByName(more), store).count() == accepted + 1
    recon = {r["export_file"]: r for r in exports.reconcile_files(raw.unionByName(more)).collect()}
    assert recon["f1.csv"]["rejected"] == 5 and recon["f2.csv"]["repeats"] == 1


def test_ingest_appends_order_lines_once(spark, scratch_dir):
    # Made-up export lines.
    raw = spark.createDataFrame([_export(1), _export(2, number="7002"), _export(3, qty="x")], EXPORT_COLUMNS)
    store, target = f"{scratch_dir}/store", f"{scratch_dir}/order_lines"
    exports.ingest_exports(raw, store, target)
    exports.ingest_exports(raw, store, target)
    appended = spark.read.parquet(target)
    assert appended.count() == 2
    assert appended.filter("loaded_at is null").count() == 0


def test_cte_chain_equals_region_trend(spark, data_root):
    from compare import diff
    from salescope.plans import blocks, deck
    d = os.path.join(data_root, "odd")
    got = [tuple(r) for r in blocks.cte_chain(spark, d).collect()]
    assert not diff(got, [tuple(r) for r in deck.report_region_trend(spark, d).collect()])


def test_single_statement_ignores_comments_and_literals():
    assert sql_text.single_statement("SELECT ';' AS x -- a; b\n;") == "SELECT ';' AS x -- a; b"
    with pytest.raises(ValueError):
        sql_text.single_statement("SELECT 1; /* c */ SELECT 2")
