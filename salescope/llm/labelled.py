"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.storage import stored

# Bits that say which ids may be labelled: 8 MB at most, however many there are.
FILTER_BITS = 1 << 26


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _labelled(labels: DataFrame, label: str, unseen: Column) -> DataFrame:
    return (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~unseen)
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))


def perhaps_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and few others, found without a
    shuffle of ``docs``. What is sent to the tasks has a fixed greatest size."""
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(FILTER_BITS))
    place = (bit % 64).cast("int")
    marks = ids.groupBy(F.shiftright(bit, 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("_marks"))
    return (docs.withColumn("_word", F.shiftright(bit, 6)).join(F.broadcast(marks), "_word")
            .where(F.getbit("_marks", place) == 1).select(*docs.columns))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, unseen: Column) -> DataFrame:
    """(doc_id, text, label) of all labelled documents but those that ``unseen`` marks.

    Documents without a label, and labels without a document, take no part; most texts
    without a label are left out before the others are shuffled.
    """
    known = stored(_labelled(labels, label, unseen), "labels")
    return perhaps_among(docs.select("doc_id", "text"), known).join(known.hint("merge"), "doc_id")


def training_texts(docs: DataFrame, labels: DataFrame, label: str, size: int,
                   unseen: Column) -> DataFrame:
    """(doc_id, text, label) of at most ``size`` labelled documents.

    Rows are taken in the order of a hash of their id, so the sample does not
    depend on partitioning. ``unseen`` marks rows that are left out. Documents
    without a label, and labels without a document, take no part.
    """
    chosen = (_labelled(labels, label, unseen)
              .orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(size))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
