"""Jobs that stop between two writes and are started again lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salescope.plans import quality, rollup
from salescope.sources import exports, tables
from salescope.sources.merged import MergedLines, MergedTable
from salescope.streaming import jobs
from fixtures import SALES_MIN, lines_df
from test_revision_rules import REVISION_SCHEMA, T0, base_rows
from test_streams import land


class Stopped(Exception):
    pass


EXPORT_SCHEMA = ("export_file string, line_no bigint, order_number string, order_line_number string, "
                 "order_date string, customer_id string, product_code string, product_line string, "
                 "quantity_ordered string, price_each string, territory string, country string, "
                 "state string, status string, exported_at timestamp")


def export_line(file, line, order, quantity="1"):
    # Made-up export lines; a quantity that is no number is rejected.
    return (file, line, order, "1", "2024-04-02", "5", "P01-0001", "Cars", quantity, "10.00", "NA", "USA",
            "CA", "Shipped", dt.datetime(2024, 4, 2, 12))


@pytest.mark.parametrize("writes", range(5))
def test_ingestion_stopped_after_any_write(spark, scratch_dir, monkeypatch, writes):
    first = [export_line("m", 1, "1"), export_line("m", 2, "2"), export_line("m", 3, "3", "twelve")]
    later = [export_line("a", 1, "4"), export_line("a", 2, "2"), export_line(None, None, "5", "none")]
    put, done = exports.put_run, []

    def stop(df, path, run):
        if len(done) == writes:
            raise Stopped
        put(df, path, run)
        done.append(path)

    monkeypatch.setattr(exports, "put_run", stop)
    with pytest.raises(Stopped):
        exports.ingest_exports(spark.createDataFrame(first, EXPORT_SCHEMA), scratch_dir)
    monkeypatch.setattr(exports, "put_run", put)
    for _ in range(2):
        got = exports.ingest_exports(spark.createDataFrame(first + later, EXPORT_SCHEMA), scratch_dir)
    assert sorted(r["order_number"] for r in got.collect()) == [1, 2, 4]
    stored = spark.read.parquet(f"{scratch_dir}/order_lines")
    assert sorted(r["order_number"] for r in stored.collect()) == [1, 2, 4]
    assert set(tables.ORDER_LINE_COLUMNS) <= set(stored.columns)
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine").select("export_file", "line_no").collect()
    assert sorted(map(tuple, rejected), key=str) == [("m", 3), (None, None)]


def test_files_landed_again_are_quarantined_once(spark, scratch_dir):
    lines = spark.createDataFrame([export_line("m", 1, "1"), export_line("m", 2, "2", "twelve")], EXPORT_SCHEMA)
    for _ in range(2):
        land(lines, "line_no", f"{scratch_dir}/landing", 1)
        got = jobs.stream_export_ingest(spark, f"{scratch_dir}/landing", f"{scratch_dir}/state")
    assert got.count() == 1
    assert spark.read.parquet(f"{scratch_dir}/state/quarantine").count() == 1


def test_merge_stopped_before_its_commit(spark, scratch_dir, monkeypatch):
    lines = spark.createDataFrame(base_rows(), tables.ORDER_LINE_SCHEMA)
    table = MergedLines(spark, scratch_dir, lines.schema, 4)
    table.write(lines, -1)
    assert not table.exists() and table.read().count() == 0
    table.commit(-1)
    changes = lines.select(*tables.LINE_KEY).where("order_number = 2").distinct()

    def twice(rows, changed):
        joined = rows.join(changed.withColumn("hit", F.lit(1)), tables.LINE_KEY, "left")
        return joined.withColumn("quantity_ordered", F.col("quantity_ordered") * (1 + F.coalesce("hit", F.lit(0)))
                                 ).select(*rows.columns)

    def quantities():
        return sorted(r["quantity_ordered"] for r in table.read().collect())

    with monkeypatch.context() as patch:
        patch.setattr(table, "commit", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            table.merge(changes, 0, twice)
    assert quantities() == [1, 2, 3, 4]
    for _ in range(2):
        table.merge(changes, 0, twice)
        assert quantities() == [1, 2, 4, 6]


def part_files(table: MergedTable) -> dict[int, set[str]]:
    """The files that hold each part of a stored table."""
    files: dict[int, set[str]] = {}
    for name in table.read().inputFiles():
        files.setdefault(int(name.split("part=")[1].split("/")[0]), set()).add(name)
    return files


def test_a_refresh_rewrites_touched_months_only_and_survives_a_stop(spark, scratch_dir, monkeypatch):
    lines = lines_df(spark, SALES_MIN + [(None, "Cars", 1, "9.00", "NA", "USA", "CA")])
    early = lines.where("loaded_at < '2024-05-15'")
    rollup.refresh_rollup(early, scratch_dir)
    table = rollup.rollup_store(spark, scratch_dir)
    before = part_files(table)

    def rows(df):
        return sorted((tuple(r) for r in df.select(*rollup.ROLLUP_COLUMNS).collect()), key=repr)

    with monkeypatch.context() as patch:
        patch.setattr(MergedTable, "commit", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            rollup.refresh_rollup(lines, scratch_dir)
    assert part_files(table) == before and rows(table.read()) == rows(rollup.build_rollup(early))
    for _ in range(2):
        assert rows(rollup.refresh_rollup(lines, scratch_dir)) == rows(rollup.build_rollup(lines))
    after = part_files(table)
    assert {part for part in after if after[part] != before.get(part)} == {202405, 0}


def test_customer_table_between_batches_and_after_a_stop(spark, scratch_dir, monkeypatch):
    # Made-up orders: the second file has a further line of the first order, and an older date.
    columns = tables.ORDER_LINE_COLUMNS
    first, second = (lines_df(spark, rows) for rows in (
        [("2024-05-01", "Cars", 2, "5.00", None, None, None), ("2024-05-02", "Cars", None, "1.00", None, None, None)],
        [("2024-04-01", "Cars", 1, "7.00", None, None, None)]))
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    first.select(columns).coalesce(1).write.mode("append").parquet(landing)

    def totals():
        return [(r.customer_id, str(r.revenue), r.orders, r.lines, str(r.last_order_date))
                for r in jobs.customer_table(spark, state).read().collect()]

    jobs.stream_customer_totals(spark, landing, state)
    assert totals() == [(1, "10.00", 2, 2, "2024-05-02")]
    second.select(columns).coalesce(1).write.mode("append").parquet(landing)
    with monkeypatch.context() as patch:
        patch.setattr(MergedTable, "commit", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Exception, match="Stopped"):
            jobs.stream_customer_totals(spark, landing, state)
    assert totals() == [(1, "10.00", 2, 2, "2024-05-02")]
    for _ in range(2):
        jobs.stream_customer_totals(spark, landing, state)
        assert totals() == [(1, "17.00", 2, 3, "2024-05-02")]


def test_revisions_of_unknown_lines_change_nothing(spark, scratch_dir):
    lines = spark.createDataFrame(base_rows(), tables.ORDER_LINE_SCHEMA)
    revision = (1, 9, 1, "delete", None, None, None, T0)
    land(spark.createDataFrame([revision], REVISION_SCHEMA), "revision_id", f"{scratch_dir}/landing", 1)
    got = jobs.stream_revision_upsert(spark, lines, f"{scratch_dir}/landing", f"{scratch_dir}/state")
    assert got.count() == 3


def test_only_a_missing_table_counts_as_empty(spark, scratch_dir):
    assert tables.read_if_stored(spark, f"{scratch_dir}/none") is None
    damaged = pathlib.Path(scratch_dir, "part-0.parquet")
    damaged.write_bytes(b"deliberately damaged for this test")
    with pytest.raises((PySparkException, Py4JJavaError)):
        tables.read_if_stored(spark, scratch_dir)


def test_revisions_are_merged_in_place(spark, scratch_dir):
    lines = spark.createDataFrame(base_rows(), tables.ORDER_LINE_SCHEMA)
    hour = dt.timedelta(hours=1)
    # Made-up revisions; the last one comes late, after a later one has been merged.
    revisions = [(1, 1, 1, "update", "Disputed", None, None, T0 + 2 * hour), (2, 9, 1, "delete", None, None, None, T0),
                 (3, 3, 1, "delete", None, None, None, T0), (4, 1, 1, "update", "On Hold", 8, None, T0 + hour)]
    store = f"{scratch_dir}/table"
    table = MergedLines(spark, store, lines.schema)

    def run(lines, number):
        got = quality.upsert_revisions(lines, spark.createDataFrame(revisions[:number], REVISION_SCHEMA), store)
        return sorted((r.order_number, r.quantity_ordered, r.status) for r in got.collect())

    assert run(lines.where("quantity_ordered <> 2"), 2) == [(1, 1, "Disputed"), (2, 3, "Shipped"), (3, 4, "Shipped")]
    assert spark.read.parquet(f"{store}_skipped").first()[0] == 1
    files = part_files(table)
    assert run(lines.where("quantity_ordered <> 2"), 2)[0] == (1, 1, "Disputed") and part_files(table) == files
    assert run(lines.where("quantity_ordered <> 2"), 4) == [(1, 8, "Disputed"), (2, 3, "Shipped")]
    # A later version of line 1 is loaded; its revisions still hold.
    assert run(lines.withColumn("city", F.lit("moved")), 4) == [(1, 8, "Disputed"), (2, 3, "Shipped")]
    moved = table.read().collect()
    assert {r.order_number for r in moved if r.city == "moved"} == {1}
    changed = [part for part, names in part_files(table).items() if names != files[part]]
    assert 0 < len(changed) < len(files)
    whole = quality.apply_revisions(quality.latest_versions(lines), quality.revision_state(
        spark.createDataFrame(revisions, REVISION_SCHEMA)))
    assert [(r.order_number, r.quantity_ordered, r.status) for r in whole.sort("order_number").collect()] == run(lines, 4)
