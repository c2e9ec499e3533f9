"""Removing passages that occur earlier in the corpus, word for word.

A passage of twenty words holds a whole block of ten words that starts at a
multiple of ten in its document. These blocks are the anchors. Every run of ten
words of every document is probed against them, and around hits the runs of
twenty words are compared, which extends each hit to the longest exact repeat.

Hashes travel packed: a row carries all hashes of some texts that fall into one
bucket, so billions of words do not become billions of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.words import Words, mix, sequence_hashes, slices, split_words, text_bytes, windows
from salescope.sources.tables import read_table

# Characters of text whose hashes one bucket holds.
BUCKET_CHARACTERS = 16_000_000
SLICE = 1 << 20
PACKED = "bucket long, docs binary, sizes binary, origins binary, at binary, hashes binary"


def _planes(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compress well for rising numbers."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _marks(words: Words) -> np.ndarray:
    """A number for each text, which tells apart texts that share a doc_id."""
    return (sequence_hashes(words.hashes, words.first[:-1], words.first[1:]) >> np.uint64(33)).astype(np.int64)


def _send(docs: np.ndarray, words: Words, marks: np.ndarray, at: np.ndarray, hashes: np.ndarray, width: type,
          buckets: int) -> Iterator[pa.RecordBatch]:
    """The hashes of the words at ``at``, one row a bucket, with the documents they
    are from. The bucket takes the upper half of a hash, the row keeps its lower bytes."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    low = mix(hashes).astype(width) if width is np.uint64 else hashes.astype(width)
    owner = np.searchsorted(words.first, at, "right") - 1
    origins = (marks << 32) - words.first[:-1]
    rows = []
    for b, o in zip(found.tolist(), np.split(order, starts[1:])):
        own, sizes = np.unique(owner[o], return_counts=True)
        rows.append((b, _planes(docs[own]), _planes(sizes.astype(np.uint32)), _planes(origins[own]),
                     _planes(at[o].astype(np.uint32)), low[o].tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(zip(*rows))],
            ["bucket", "docs", "sizes", "origins", "at", "hashes"])


def _receive(table: pa.Table, width: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries of a bucket: document, place in it (above its mark), and hash."""
    docs, places, hashes = [], [], []
    for ids, sizes, origins, at, low in zip(*(table.column(c).to_pylist() for c in
                                              ("docs", "sizes", "origins", "at", "hashes"))):
        sizes = _numbers(sizes, np.uint32)
        docs.append(np.repeat(_numbers(ids, np.int64), sizes))
        places.append(_numbers(at, np.uint32) + np.repeat(_numbers(origins, np.int64), sizes))
        hashes.append(np.frombuffer(low, width))
    return np.concatenate(docs), np.concatenate(places), np.concatenate(hashes)


def _by_part(docs: np.ndarray, places: np.ndarray, parts: int) -> pa.Table:
    """Places found in a bucket, one row for each part of the documents."""
    part = (mix(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((places, docs, part))
    found, starts = np.unique(part[order], return_index=True)
    split = np.split(order, starts[1:]) if len(found) else []
    return pa.table({"part": found,
                     "docs": pa.array([_planes(docs[o]) for o in split], pa.binary()),
                     "places": pa.array([_planes(places[o]) for o in split], pa.binary())})


def _by_document(table: pa.Table) -> pa.Table:
    """All places of a part's documents, one row for each document."""
    docs, places = (np.concatenate([_numbers(x, kind) for x in table.column(c).to_pylist()])
                    for c, kind in (("docs", np.int64), ("places", np.int64)))
    order = np.lexsort((places, docs))
    ids, starts = np.unique(docs[order], return_index=True)
    return pa.table({"doc_id": ids, "places": pa.array(
        [_planes(p) for p in np.split(places[order], starts[1:])], pa.binary())})


def _runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal hashes together, and where each group starts."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _hits(table: pa.Table, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Probes that hit an anchor, and hit anchors: places whose hash occurs more
    than once and at least once at a multiple of ``step``."""
    docs, places, hashes = _receive(table, np.uint32)
    order, starts = _runs(hashes)
    sizes = np.diff(np.append(starts, len(order)))
    anchored = np.logical_or.reduceat(places[order] % step == 0, starts)
    hit = order[np.repeat((sizes > 1) & anchored, sizes)]
    return docs[hit], places[hit]


def _repeats(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places whose passage also starts earlier: in a smaller document, or before."""
    docs, places, hashes = _receive(table, np.uint64)
    order = np.lexsort((places, docs, hashes))
    docs, places, hashes = docs[order], places[order], hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    group = np.repeat(starts, np.diff(np.append(starts, len(order))))
    later = (docs != docs[group]) | (places != places[group])
    return docs[later], places[later]


def _covered(words: Words, places: list[bytes | None], length: int) -> np.ndarray:
    """Which words lie in a run of ``length`` words from one of each text's places."""
    change = np.zeros(len(words.hashes) + length + 1, np.int32)
    for first, mark, own in zip(words.first, _marks(words), places):
        if own:
            at = np.unique(_numbers(own, np.int64))
            at = first + (at[at >> 32 == mark] & 0xFFFFFFFF)
            change[at] += 1
            change[at + length] -= 1
    return np.cumsum(change)[:len(words.hashes)] > 0


def _packed(docs: DataFrame, chosen: Callable, width: type, buckets: int) -> DataFrame:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            words = split_words(batch.column("text"))
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            yield from _send(ids, words, *chosen(batch, words), width, buckets)

    return docs.mapInArrow(send, PACKED)


def _places(packed: DataFrame, find: Callable, parts: int) -> DataFrame:
    """(doc_id, places) that ``find`` picks from the buckets. They travel packed for
    many documents at once, as most documents have places in many buckets."""
    return (packed.groupBy("bucket")
            .applyInArrow(lambda t: _by_part(*find(t), parts), "part long, docs binary, places binary")
            .groupBy("part").applyInArrow(_by_document, "doc_id long, places binary"))


def drop_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every row of ``docs``.

    Words are runs of anything but ASCII white space, compared unchanged. A word goes
    if a run of ``length`` words that covers it also starts earlier, in a document
    with a smaller doc_id or further up in its own; runs are judged on the text as
    it came. What is left is joined with single spaces. NULL and empty texts have no
    words. Repeated rows count as one document and lose the same words. Texts that
    share only their doc_id are documents of their own, in an order that their words
    decide; rows without a doc_id keep their text. Other columns are
    ignored.
    """
    step = length // 2
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    named = rows.where("doc_id is not null and text is not null")
    size = named.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_CHARACTERS))

    def every_window(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, at, _ = windows(words, step)
        return np.zeros(len(batch), np.int64), at, hashes

    hits = _places(_packed(named, every_window, np.uint32, buckets), lambda t: _hits(t, step), buckets)

    def around_hits(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, at, _ = windows(words, length)
        hit = np.zeros(len(words.hashes) + 1, np.int64)
        for first, count, own in zip(words.first, words.counts, batch.column("places").to_pylist()):
            if own:
                at_hit = _numbers(own, np.int64)
                hit[first + at_hit[at_hit < count] + 1] = 1
        before = np.cumsum(hit)
        holds = before[at + length - step + 1] > before[at]
        return _marks(words), at[holds], hashes[holds]

    # Both joins have the same left side, so the texts are shuffled once for both.
    repeats = _places(_packed(rows.join(hits, "doc_id", "left"), around_hits, np.uint64, buckets), _repeats, buckets)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            gone = _covered(words, batch.column("places").to_pylist(), length)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            data, offsets = text_bytes(batch.column("text"))
            texts = []
            for t, (a, b) in enumerate(zip(words.first, words.first[1:])):
                own = data[offsets[t]:offsets[t + 1]].tobytes().split()
                texts.append(b" ".join(compress(own, ~gone[a:b]) if removed[t] else own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(removed.astype(np.int64)),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return rows.join(repeats, "doc_id", "left").mapInArrow(
        clean, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeated_passages(spark, data_dir: str) -> DataFrame:
    """Counts and checksums of the whole ``documents`` table without repeated
    passages of twenty words."""
    return (drop_repeated_passages(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")))
