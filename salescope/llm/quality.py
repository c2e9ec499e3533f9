"""Document quality by a vote of the nearest labelled documents.

Documents become vectors over hashed three-byte terms and repeated words; a
singular value decomposition of a bounded labelled sample turns these into a
few latent dimensions. Every document is then compared with every labelled
vector, and the most similar ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.labelled import held_out, training_texts
from salescope.llm.words import slices, split_words, text_bytes
from salescope.sources.tables import read_table

TERMS = 2048
DIMENSIONS = 32
NEIGHBOURS = 15
SAMPLE = 4000
# A neighbour's vote weighs its cosine to this power.
SHARPNESS = 4


class Neighbours(NamedTuple):
    """Labelled vectors in latent space; their size is bounded by ``SAMPLE``."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_shares(column: pa.Array) -> np.ndarray:
    """One row a text: square roots of the shares of its terms. The last column
    is the share of words that repeat the word before them."""
    data, offsets = text_bytes(column)
    n = len(column)
    text = np.repeat(np.arange(n), np.diff(offsets))
    whole = text[:-2] == text[2:]
    b = data.astype(np.int64)
    term = (b[:-2] * 961 + b[1:-1] * 31 + b[2:]) % TERMS
    counts = np.bincount((text[:-2] * TERMS + term)[whole], minlength=n * TERMS).reshape(n, TERMS)
    words = split_words(column)
    owner = np.repeat(np.arange(n), words.counts)
    again = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[1:][again], minlength=n)
    return np.sqrt(np.column_stack([counts / np.maximum(counts.sum(1, keepdims=True), 1),
                                    repeats / np.maximum(words.counts, 1)])).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def fit(sample: DataFrame) -> Neighbours:
    """Latent vectors of the labelled sample (doc_id, text, label)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shares = term_shares(batch.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.string()), batch.column("label").cast(pa.int32()),
                 pa.array([r.tobytes() for r in shares], pa.binary())], ["doc_id", "label", "shares"])

    got = sample.mapInArrow(rows, "doc_id string, label int, shares binary").collect()
    got.sort(key=lambda r: (r.doc_id, r.shares))
    labels = np.array([r.label for r in got], np.float32)
    shares = np.array([np.frombuffer(r.shares, np.float16) for r in got], np.float32)
    shares = shares.reshape(len(got), TERMS + 1)
    weights = np.log((1 + len(got)) / (1 + (shares > 0).sum(0))).astype(np.float32) + 0.1
    scaled = _unit(shares * weights)
    _, vectors = np.linalg.eigh(scaled.T @ scaled)
    axes = vectors[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    return Neighbours(weights, axes, _unit(scaled @ axes), labels)


def vote(shares: np.ndarray, model: Neighbours) -> np.ndarray:
    """Each document's share of good votes among its nearest labelled vectors."""
    if not len(model.labels):
        return np.full(len(shares), 0.5)
    cosines = _unit(_unit(shares * model.weights) @ model.axes) @ model.vectors.T
    k = min(NEIGHBOURS, len(model.labels))
    nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(float) ** SHARPNESS
    total = weight.sum(1)
    good = (weight * model.labels[nearest]).sum(1)
    return np.where(total > 0, good / np.where(total > 0, total, 1), model.labels.mean())


def score_quality(docs: DataFrame, labels: DataFrame, unseen: Column, threshold: float = 0.7,
                  sample: int = SAMPLE) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs``.

    ``score`` is the likelihood that the document is good; ``predicted`` is 1
    from ``threshold`` on. At most ``sample`` labelled rows are learnt from, none
    that ``unseen`` marks. A text without terms (NULL, empty) gets the sample's
    share of good documents, and without any labels all scores are 0.5. Repeated
    rows give repeated results; columns other than doc_id and text are ignored.
    """
    model = fit(training_texts(docs, labels, "quality", sample, unseen))
    kind = docs.select("doc_id").schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(vote(term_shares(batch.column("text")), model), pa.float64())],
                ["doc_id", "score"])

    scores = docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind['doc_id'].dataType.simpleString()}, score double")
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table; ids in the fold kept for
    testing are marked ``held_out`` and never learnt from."""
    unseen = held_out(4, 2)
    return (score_quality(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "labels"), unseen)
            .select("doc_id", unseen.alias("held_out"), "score", "predicted"))
