"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data folder) and returns a table; the next stage
reads it back from Parquet. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.labelled import held_out
from salescope.llm.lines import drop_repeated_lines
from salescope.llm.minhash import near_duplicates
from salescope.llm.mixing import mix_sources
from salescope.llm.packing import pack, vocabulary
from salescope.llm.storage import stored
from salescope.llm.toxicity import drop_toxic
from salescope.sources.tables import read_table


def filter_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go; the rest stay as they are."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"), held_out(5, 0))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that stand earlier in the corpus go; every document stays."""
    return drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates stays."""
    key = ["doc_id", "content"]
    gone = stored(near_duplicates(docs).where("not chosen and doc_id is not null")
                  .groupBy(key).agg(F.count(F.lit(1)).alias("gone")), "gone")
    # Whole rows stay apart from the key, whatever their columns are called.
    rows = docs.select("doc_id", F.xxhash64("text").alias("content"), F.struct("*").alias("whole"))
    # Of repeated rows, one may be the group's chosen row.
    repeated = rows.join(gone, key, "left_semi").groupBy(key).count().join(gone, key).where("count > gone").select(key)
    return (rows.join(gone, key, "left_anti")
            .unionByName(rows.join(repeated, key, "left_semi").dropDuplicates(key)).select("whole.*"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources approach equal shares: documents repeat or go by a Poisson draw."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document gets its place in a training sequence."""
    return pack(docs, vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", filter_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
