"""Toxicity by two class-conditional language models.

The labelled documents give the number of toxic and of ordinary documents
that hold each expression of one or two words. Kneser-Ney discounts turn them
into two models that back off to counts shared by both classes, so expressions
too rare to tell the classes apart say nothing. A document's score compares its
log-likelihood a word under the two models.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.labelled import held_out, labelled_texts
from salescope.llm.storage import stored
from salescope.llm.words import PUNCTUATION, Words, slices, split_words, windows
from salescope.sources.tables import read_table

DISCOUNT = 0.75
# An expression in fewer documents is rare: both classes use the shared counts.
RARE = 5
# Only expressions that lean this far to the toxic model count; smaller ratios,
# and the absence of ordinary words, are taken for chance.
LEAST_RATIO = 2.0
# Mean ratio from which the probability curve's scale is logarithmic.
KNEE = 0.01


class Ratios(NamedTuple):
    """Expressions (hashes, ascending) with their log-likelihood ratio, and the
    logistic curve that turns a document's mean ratio into a probability."""

    expressions: np.ndarray
    ratios: np.ndarray
    slope: float
    offset: float


def _expressions(column: pa.Array) -> tuple[Words, list[tuple[np.ndarray, np.ndarray]]]:
    """Words, and for one and two words: expression hashes and their texts."""
    words = split_words(column, lower=True, between=PUNCTUATION)
    out = []
    for length in (1, 2):
        hashes, _, counts = windows(words, length)
        out.append((hashes.view(np.int64), np.repeat(np.arange(len(column)), counts)))
    return words, out


def expression_counts(texts: DataFrame) -> DataFrame:
    """How many toxic and ordinary labelled documents hold each expression. Rare
    expressions, which are most of all, are summed under the expression NULL."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            label = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int32)
            for length, (hashes, text) in enumerate(_expressions(batch.column("text"))[1], 1):
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order], text[order]
                first = np.ones(len(hashes), bool)
                first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first]), pa.array(np.full(first.sum(), length, np.int32)),
                     pa.array(label[text[first]])], ["expression", "length", "toxic"])

    counts = (texts.mapInArrow(distinct, "expression long, length int, toxic int")
              .groupBy("expression", "length")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")))
    common = F.when(F.col("toxic") + F.col("ordinary") >= RARE, F.col("expression"))
    return (counts.groupBy(common.alias("expression"), "length")
            .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def expression_ratios(counts: DataFrame) -> DataFrame:
    """(expression, ratio) of the expressions that tell the classes apart."""
    seen = F.col("toxic") + F.col("ordinary")
    totals = counts.groupBy("length").agg(
        F.sum("toxic").alias("all_toxic"), F.sum("ordinary").alias("all_ordinary"),
        *(F.sum(F.when(F.col("expression").isNotNull(), F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))).otherwise(0.0))
          .alias(f"kept_{c}") for c in ("toxic", "ordinary")))

    def probability(c: str) -> Column:
        share = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"all_{c}")
        backoff = 1 - F.col(f"kept_{c}") / F.col(f"all_{c}")
        return share + backoff * seen / (F.col("all_toxic") + F.col("all_ordinary"))

    return (counts.where("expression is not null").join(F.broadcast(totals), "length")
            .where("all_toxic > 0 and all_ordinary > 0")
            .select("expression", F.log(probability("toxic") / probability("ordinary")).alias("ratio"))
            .where(F.col("ratio") >= LEAST_RATIO))


def mean_ratios(column: pa.Array, model: Ratios) -> np.ndarray:
    """Each text's summed log-likelihood ratio divided by its number of words, on
    a logarithmic scale."""
    words, found = _expressions(column)
    total = np.zeros(len(column))
    if len(model.expressions):
        for hashes, text in found:
            at = np.minimum(np.searchsorted(model.expressions, hashes), len(model.expressions) - 1)
            hit = model.expressions[at] == hashes
            total += np.bincount(text[hit], model.ratios[at[hit]], len(column))
    return np.log1p(total / np.maximum(words.counts, 1) / KNEE)


def probabilities(column: pa.Array, model: Ratios) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.slope * mean_ratios(column, model) + model.offset, -30, 30)))


def _map_texts(docs: DataFrame, column: str, function) -> DataFrame:
    others = [f for f in docs.schema.fields if f.name != "text"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in others] + [pa.array(function(batch.column("text")), pa.float64())],
                [f.name for f in others] + [column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return docs.mapInArrow(apply, f"{schema}, {column} double")


def _logistic(points: DataFrame) -> tuple[float, float]:
    """Slope and offset of a one-dimensional logistic regression of ``label`` on ``mean``,
    by Newton steps with a weak pull of the slope to zero. Spark adds up every step."""
    beta, ridge = np.zeros(2), np.array([1e-2, 1e-6])
    x, y = F.col("mean"), F.col("label")
    for _ in range(50):
        z = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), x * float(beta[0]) + float(beta[1])))
        p = 1 / (1 + F.exp(-z))
        sums = points.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in (
            x * (y - p), y - p, x * x * p * (1 - p), x * p * (1 - p), p * (1 - p)))).first()
        step = np.linalg.solve(np.array([[sums[2], sums[3]], [sums[3], sums[4]]]) + np.diag(ridge),
                               np.array(sums[:2]) - ridge * beta)
        beta += step
        if np.abs(step).max() < 1e-10:
            break
    # Sums differ in their last digits with the order of the rows.
    return round(float(beta[0]), 9), round(float(beta[1]), 9)


def fit(texts: DataFrame) -> Ratios:
    """The models of labelled documents (doc_id, text, label): three quarters of
    them give the counts, the rest the probability curve."""
    part = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(4))
    found = expression_ratios(stored(expression_counts(texts.where(part > 0)), "expressions")).collect()
    found.sort()
    model = Ratios(np.array([r.expression for r in found], np.int64),
                   np.array([r.ratio for r in found], float), 0.0, 0.0)
    points = stored(_map_texts(texts.where(part == 0), "mean", lambda column: mean_ratios(column, model))
                    .select("mean", "label"), "means")
    slope, offset = _logistic(points)
    return model._replace(slope=slope, offset=offset)


def score_toxicity(docs: DataFrame, labels: DataFrame, unseen: Column, threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs``.

    ``score`` is the likelihood that the document is toxic; ``predicted`` is 1
    from ``threshold`` on. All labelled rows are learnt from but those
    that ``unseen`` marks. A text without words (NULL, empty) has a mean ratio of
    0, and without labels all scores are 0.5. Repeated rows give repeated
    results; columns other than doc_id and text are ignored.
    """
    model = fit(labelled_texts(docs, labels, "toxic", unseen))
    return (_map_texts(docs.select("doc_id", "text"), "score", lambda column: probabilities(column, model))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, unseen: Column, threshold: float = 0.5) -> DataFrame:
    """``docs``, all columns, without the rows that :func:`score_toxicity` predicts
    to be toxic; nothing is shuffled."""
    model = fit(labelled_texts(docs, labels, "toxic", unseen))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(probabilities(batch.column("text"), model) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table; ids in the fold kept for
    testing are marked ``held_out`` and never learnt from."""
    unseen = held_out(5, 0)
    return (score_toxicity(read_table(spark, data_dir, "documents"),
                           read_table(spark, data_dir, "labels"), unseen)
            .select("doc_id", unseen.alias("held_out"), "score", "predicted"))
