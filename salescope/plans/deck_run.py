"""A whole deck run: every dataset of the four slides, saved under one stamp.

``deck_data_run`` reads the order lines once into the monthly rollup, writes
the rollup to the shared folder (which also cuts the lineage), and answers
every report from that small table. ``report_snapshot_write`` writes the
eleven report datasets under ``ROOT/MMddyy_HHmm/<name>`` and returns a
manifest; writing again with the same run time replaces them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.columns import region_by_country
from salescope.plans import deck
from salescope.plans.periods import Periods, facts_from_rollup, periods_of
from salescope.plans.rollup import build_rollup
from salescope.session import run_folder
from salescope.sources import tables


def deck_datasets(facts: DataFrame, p: Periods, shapes: bool = False) -> dict[str, DataFrame]:
    """The eleven datasets the deck's slides are filled from, in slide order,
    and with ``shapes`` their presentation forms (chart points, table cells,
    card texts). Shared pieces (rankings, trends, scorecard, regional series)
    are built once and reused."""
    ranked3 = deck.rank_history_lines(facts, p, 3)
    ranked6 = deck.rank_history_lines(facts, p, 6)
    trend3 = deck.slot_trend(facts, p, 3)
    trend6 = deck.slot_trend(facts, p, 6)
    card = deck.scorecard(facts, p, 3)
    cards = deck.latest_cards(facts, p, 3, ranked=ranked3, trend=trend3)
    shares = deck.mix_share(ranked6).select("slot", "product_line", "share_pct")
    region_trend, regions = deck.region_trend(facts, p)
    best_month = deck.best_month(region_trend, regions)
    out = {
        "report_top_products": ranked3.select("slot", "product_line"),
        "report_top3_trend": trend3,
        "report_latest_cards": cards,
        "report_headline_change": deck.headline_change(trend3, 3),
        "report_scorecard": card,
        "report_product_mix": ranked6,
        "report_mix_share": shares,
        "report_top6_trend": trend6,
        "report_region_trend": region_trend,
        "report_top_regions": deck.region_ranking(facts, p, region_by_country(), 2).select("slot", "region"),
        "report_best_month": best_month,
    }
    if shapes:
        out.update({
            "chart_series_long": deck.chart_series(trend6, "p", 6),
            "scorecard_table_cells": deck.table_cells(card),
            "card_text_set": deck.card_texts(cards),
            "top3_chart": deck.chart_series(trend3, "p", 3),
            "mix_chart": deck.share_chart(shares),
            "mix_card_texts": deck.card_texts(shares, deck.SHARE_CARD),
            "region_chart": deck.chart_series(region_trend, "r", 2, "R",
                                              regions.select("slot", F.col("region").alias("name"))),
            "best_month_card_texts": deck.card_texts(best_month, deck.BEST_MONTH_CARD),
        })
    return out


def run_stamp(run_time: dt.datetime) -> str:
    """``MMddyy_HHmm`` of the run time, e.g. ``051724_0930``."""
    return run_time.strftime("%m%d%y_%H%M")


def write_datasets(spark: SparkSession, datasets: dict[str, DataFrame], folder: str,
                   parallel: int = 8) -> DataFrame:
    """Write each dataset to ``folder/<name>`` (replacing it) and return the
    manifest (dataset, path, row_count), counted from what was written.

    The datasets are small, so each write is a short job that leaves most
    cores idle; up to ``parallel`` of them are submitted at once from driver
    threads and Spark runs them side by side."""
    def write_one(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
        name, df = item
        path = f"{folder}/{name}"
        df.coalesce(1).write.mode("overwrite").parquet(path)
        return name, path, tables.read_back(spark, path, df.schema).count()

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        manifest = list(pool.map(write_one, datasets.items()))
    return spark.createDataFrame(manifest, "dataset string, path string, row_count bigint")


def _default_run_time(lines: DataFrame) -> dt.datetime:
    """The table's own clock: the latest load time (UTC), never the wall clock."""
    text = lines.agg(F.date_format(F.to_utc_timestamp(F.max("loaded_at"), F.current_timezone()), "yyyy-MM-dd HH:mm")).first()[0]
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M") if text else dt.datetime(1970, 1, 1)


def write_report_snapshot(spark: SparkSession, facts: DataFrame, periods: Periods, root: str,
                          run_time: dt.datetime) -> DataFrame:
    datasets = deck_datasets(facts, periods)
    return write_datasets(spark, datasets, f"{root.rstrip('/')}/{run_stamp(run_time)}")


def report_snapshot_write(spark: SparkSession, data_dir: str, root: str | None = None,
                          run_time: dt.datetime | None = None) -> DataFrame:
    """Write the eleven report datasets under ROOT/STAMP/NAME; return the manifest.

    The reports are answered from a monthly rollup written once to the shared
    folder, so the order lines are read once rather than once per report."""
    lines = tables.order_lines(spark, data_dir)
    root = root or f"{run_folder(spark, 'report_snapshots')}"
    run_time = run_time or _default_run_time(lines)
    facts = stored_rollup_facts(spark, lines, f"{run_folder(spark, 'snapshot_rollup')}/rollup")
    manifest = write_report_snapshot(spark, facts, periods_of(facts), root, run_time)
    facts.unpersist()
    return manifest


def stored_rollup_facts(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the monthly rollup of ``lines`` to ``path`` and read it back as facts."""
    # One file per month: the rollup is small, so a second shuffle of it is cheap
    # and keeps the stored table from splitting into many tiny files.
    rollup = build_rollup(lines)
    rollup.repartition("month_start").write.mode("overwrite").partitionBy("month_start").parquet(path)
    # The stored rollup is small and every dataset reads it, so keep it in
    # executor memory (spilling to disk) for the rest of the run.
    stored = tables.read_back(spark, path, rollup.schema)
    return facts_from_rollup(stored).persist(StorageLevel.MEMORY_AND_DISK)


def deck_data_run(spark: SparkSession, data_dir: str, root: str | None = None,
                  run_time: dt.datetime | None = None) -> DataFrame:
    """Compute every deck dataset from one stored rollup and save them, with
    the rollup, under one run stamp. Returns the manifest."""
    lines = tables.order_lines(spark, data_dir)
    run_time = run_time or _default_run_time(lines)
    folder = f"{(root or run_folder(spark, 'deck_runs')).rstrip('/')}/{run_stamp(run_time)}"
    rollup_path = f"{folder}/monthly_rollup"
    facts = stored_rollup_facts(spark, lines, rollup_path)
    periods = periods_of(facts)
    datasets = deck_datasets(facts, periods, shapes=True)
    manifest = write_datasets(spark, datasets, folder)
    rollup_row = spark.createDataFrame(
        [("monthly_rollup", rollup_path, facts.count())],
        "dataset string, path string, row_count bigint")
    facts.unpersist()
    return rollup_row.unionByName(manifest)
