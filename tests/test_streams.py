"""Streaming jobs end where the batch jobs are, whatever the batch
boundaries, and resume after a stop without losing or repeating rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import diff
from salescope.plans import analytics, quality
from salescope.sources import tables
from salescope.streaming import jobs


def land(df, order_by, folder, files):
    df.repartitionByRange(files, order_by).write.mode("append").parquet(folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


def sample_lines(spark, data_root):
    return tables.order_lines(spark, os.path.join(data_root, "sf0.001"))


def test_monthly_revenue_resumes_after_stop(spark, data_root, scratch_dir):
    lines = sample_lines(spark, data_root)
    cut = lines.agg(F.percentile_approx(F.col("loaded_at").cast("double"), 0.5)).first()[0]
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    land(lines.filter(F.col("loaded_at").cast("double") <= cut), "loaded_at", landing, 3)
    jobs.stream_monthly_revenue(spark, landing, state, 1)
    land(lines.filter(F.col("loaded_at").cast("double") > cut), "loaded_at", landing, 3)
    got = jobs.stream_monthly_revenue(spark, landing, state, 2)
    expected = analytics.monthly_revenue_by_line(spark, os.path.join(data_root, "sf0.001"))
    assert not diff(rows(got), rows(expected))
    again = jobs.stream_monthly_revenue(spark, landing, state, 2)
    assert not diff(rows(again), rows(expected))


def test_customer_and_daily_streams_match_batch(spark, data_root, scratch_dir):
    lines = sample_lines(spark, data_root)
    landing = f"{scratch_dir}/landing"
    land(lines, "loaded_at", landing, 4)
    totals = jobs.stream_customer_totals(spark, landing, f"{scratch_dir}/c", 1)
    rev = F.col("quantity_ordered") * F.col("price_each")
    expected = lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum(rev).cast("decimal(33,2)"), F.count_distinct("order_number"), F.count(F.lit(1)),
        F.max("order_date"))
    assert not diff(rows(totals), rows(expected))
    daily = jobs.stream_daily_territory_revenue(spark, landing, f"{scratch_dir}/d", 3)
    expected = lines.filter(F.col("order_date").isNotNull()).groupBy("order_date", "territory").agg(
        F.sum(rev).cast("decimal(33,2)"), F.count(F.lit(1)), F.count_distinct("customer_id"))
    assert not diff(rows(daily), rows(expected))


def test_customer_totals_send_no_orders_to_every_task(spark, scratch_dir):
    # Made-up lines: every order has lines in both batches, and each customer has some without a number.
    lines = spark.range(6000).select(
        F.when(F.col("id") % 3000 >= 10, F.col("id") % 3000).alias("order_number"), (F.col("id") % 10).alias("customer_id"),
        F.lit(2).alias("quantity_ordered"), F.lit(1.5).cast("decimal(12,2)").alias("price_each"),
        F.timestamp_seconds("id").alias("loaded_at"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in tables.ORDER_LINE_SCHEMA if f.name not in lines.columns]
    landing = f"{scratch_dir}/landing"
    land(lines.select("*", *missing), "loaded_at", landing, 2)
    spark.conf.set("spark.sql.maxBroadcastTableSize", "10000")
    try:
        totals = rows(jobs.stream_customer_totals(spark, landing, f"{scratch_dir}/state", 1))
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted((r[0], float(r[1]), *r[2:]) for r in totals) == [(c, 1800.0, 299, 600, None) for c in range(10)]


def test_leaders_and_on_time_rollup(spark, data_root, scratch_dir):
    lines = sample_lines(spark, data_root)
    landing = f"{scratch_dir}/landing"
    land(lines, "loaded_at", landing, 4)
    leaders = jobs.stream_anchor_month_leaders(spark, landing, f"{scratch_dir}/l", 2)
    assert [r[0] for r in sorted(rows(leaders))] == [1, 2, 3]
    on_time = jobs.stream_on_time_rollup(spark, landing, f"{scratch_dir}/o", 30, 1)
    late_total = sum(r["late_rows"] for r in on_time.collect())
    profile = quality.late_arrival_profile(spark, os.path.join(data_root, "sf0.001"))
    assert late_total == sum(r["late_rows"] for r in profile.collect())
    kept = spark.read.parquet(f"{scratch_dir}/o/late_rows").count()
    assert kept == late_total


def test_revision_stream_matches_batch(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    revisions = tables.order_revisions(spark, d)
    landing = f"{scratch_dir}/landing"
    # Land the revisions newest first, so later changes arrive before earlier ones.
    land(revisions.withColumn("_desc", -F.unix_micros("revised_at")), "_desc", landing, 4)
    got = jobs.stream_revision_upsert(spark, tables.order_lines(spark, d), landing, f"{scratch_dir}/s", 1)
    expected = quality.current_lines(spark, d)
    assert not diff(rows(got), rows(expected))


def test_a_revision_batch_writes_only_the_lines_it_touches(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    lines, revisions = tables.order_lines(spark, d), tables.order_revisions(spark, d)
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    land(revisions, "revised_at", landing, 2)
    got = jobs.stream_revision_upsert(spark, lines, landing, state, 1)
    assert not diff(rows(got), rows(quality.current_lines(spark, d)))
    known = revisions.join(lines, tables.LINE_KEY, "left_semi")
    assert 0 < spark.read.parquet(f"{state}/current/revised").count() <= known.count()
    # The stored lines are read where they lie: only keys and revised rows are shuffled.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("LeftAnti")[1].split("FileScan")[0]


def test_export_stream_matches_batch(spark, data_root, scratch_dir):
    from salescope.sources.exports import accepted_lines, parse_exports
    raw = tables.order_line_exports(spark, os.path.join(data_root, "sf0.001"))
    landing = f"{scratch_dir}/landing"
    land(raw, "exported_at", landing, 4)
    got = jobs.stream_export_ingest(spark, landing, f"{scratch_dir}/s", 1)
    expected = accepted_lines(parse_exports(raw))
    assert not diff(rows(got), rows(expected))


def test_export_stream_resumes_and_keeps_resent_lines_once(spark, data_root, scratch_dir):
    from salescope.sources.exports import accepted_lines, parse_exports
    raw = tables.order_line_exports(spark, os.path.join(data_root, "sf0.001"))
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    cut = raw.agg(F.percentile_approx(F.col("exported_at").cast("double"), 0.5)).first()[0]
    first = raw.filter(F.col("exported_at").cast("double") <= cut)
    land(first, "exported_at", landing, 2)
    jobs.stream_export_ingest(spark, landing, state, 1)
    land(raw.filter(F.col("exported_at").cast("double") > cut), "exported_at", landing, 2)
    land(first, "exported_at", landing, 1)  # the first half is sent again in a new file
    got = jobs.stream_export_ingest(spark, landing, state, 1)
    expected = accepted_lines(parse_exports(raw))
    assert not diff(rows(got), rows(expected))
    quarantined = spark.read.parquet(f"{state}/quarantine")
    assert quarantined.filter(F.col("reason").isNull()).count() == 0


def test_compacted_changelog_reads_the_same(spark, data_root, scratch_dir):
    from salescope.streaming import changelog
    lines = sample_lines(spark, data_root)
    landing = f"{scratch_dir}/landing"
    land(lines, "loaded_at", landing, 6)
    agg = jobs._order_lines(spark, landing, 1).groupBy("product_line").agg(
        F.count(F.lit(1)).alias("line_count"))
    path = f"{scratch_dir}/changes"
    sink = changelog.changelog_sink(path, keys=["product_line"], values=["line_count"], compact_every=2)
    changelog.run_to_completion(agg, sink, f"{scratch_dir}/checkpoint")
    assert spark.read.parquet(f"{path}_snapshots").count() >= 2
    got = changelog.current_table(spark, path, ["product_line"], ["line_count"],
                                  "product_line string, line_count bigint")
    expected = lines.groupBy("product_line").agg(F.count(F.lit(1)))
    assert not diff(rows(got), rows(expected))
