"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Universal hash minima, cut into bands, bring similar documents into common
buckets. Buckets are tied together into candidate clusters, linearly in their
size. Inside a cluster, signatures say which pairs are worth a comparison of
the full shingle sets, and pairs that are connected already are passed over.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.components import components, with_least
from salescope.llm.storage import stored
from salescope.llm.words import mix, shingle_sets, slices, split_words
from salescope.sources.tables import read_table

# Chance that a pair right at the threshold shares no bucket.
MISSED = 1e-4
MOST_HASHES = 512
# Minima kept (one byte each) for estimates, and how many standard deviations
# an estimate may lie below the threshold before the sets are not compared.
SIGNATURE = 128
DEVIATIONS = 5
# A larger cluster is cut into blocks, compared block with block.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 1_000_000


def bands_for(percent: int) -> tuple[int, int]:
    """(bands, rows): the most selective banding within ``MOST_HASHES`` that
    misses a pair at the threshold with chance ``MISSED`` at most."""
    best = (MOST_HASHES, 1)
    for rows in range(1, 33):
        shared = (percent / 100) ** rows
        bands = 1 if shared >= 1 else math.ceil(math.log(MISSED) / math.log1p(-shared))
        if bands * rows <= MOST_HASHES:
            best = (bands, rows)
    return best


def minima(sets: np.ndarray, counts: np.ndarray, hashes: int) -> np.ndarray:
    """One row a set: its smallest value under each of ``hashes`` multiply-add
    hash functions. Sets must not be empty."""
    draw = np.random.default_rng(9)
    factors = draw.integers(0, 1 << 32, hashes, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, hashes, dtype=np.uint32)
    out = np.empty((hashes, len(counts)), np.uint32)
    values, starts = (sets >> np.uint64(32)).astype(np.uint32), np.cumsum(counts) - counts
    space = np.empty_like(values)
    for k in range(hashes if len(counts) else 0):
        np.multiply(values, factors[k], out=space)
        np.add(space, shifts[k], out=space)
        np.minimum.reduceat(space, starts, out=out[k])
    return out.T


def _identified(docs: DataFrame) -> DataFrame:
    """Texts with what tells them apart: their doc_id and a hash of the text."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text")


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: number of shingles, two fingerprints of the set, one bucket
    key a band and the signature. Texts without words have no buckets."""
    bands, rows = bands_for(percent)
    hashes = max(bands * rows, SIGNATURE)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, counts = shingle_sets(split_words(batch.column("text"), lower=True), words)
            full = counts > 0
            ends = np.cumsum(counts)
            prints = []
            for salt in (1, 2):
                sums = np.zeros(len(sets) + 1, np.uint64)
                np.cumsum(mix(sets ^ np.uint64(salt)), out=sums[1:])
                prints.append(pa.array((sums[ends] - sums[ends - counts]).view(np.int64)))
            low = minima(sets, counts[full], hashes)
            keys = np.zeros((len(counts), bands), np.uint64)
            for band in range(bands):
                key = np.full(len(low), band, np.uint64)
                for row in range(rows):
                    key = mix(key * np.uint64(31) + low[:, band * rows + row])
                keys[full, band] = key
            signature = np.zeros((len(counts), SIGNATURE), np.uint8)
            signature[full] = low[:, :SIGNATURE].astype(np.uint8)
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.where(full, bands, 0))]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("content"), pa.array(counts), *prints,
                 pa.ListArray.from_arrays(offsets, pa.array(keys[full].ravel().view(np.int64))),
                 pa.array([s.tobytes() for s in signature], pa.binary())],
                ["doc_id", "content", "n_shingles", "print1", "print2", "buckets", "signature"])

    return _identified(docs).mapInArrow(
        sign, "doc_id long, content long, n_shingles long, print1 long, print2 long, buckets array<long>, signature binary")


def verified_links(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Links that connect the similar documents of two blocks of one cluster
    (columns node, text, signature, block), as a forest."""
    ids = table.column("node").to_numpy()
    blocks = table.column("block").to_numpy()
    signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
    sets: list[np.ndarray] = []
    for part in slices(table.select(["text"]).to_batches()):
        values, counts = shingle_sets(split_words(part.column("text"), lower=True), words)
        sets += np.split(values, np.cumsum(counts)[:-1])
    at_least = percent / 100 - DEVIATIONS * math.sqrt(percent / 100 * (1 - percent / 100) / SIGNATURE)
    group, links = np.arange(len(ids)), []
    crossing = len(np.unique(blocks)) > 1
    for i in range(1, len(ids)):
        estimate = (signature[:i] == signature[i]).mean(1)
        near = (estimate >= at_least) & (group[:i] != group[i])
        if crossing:
            near &= blocks[:i] != blocks[i]
        for j in np.flatnonzero(near)[np.argsort(-estimate[near], kind="stable")]:
            if group[i] == group[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                group[group == group[j]] = group[i]
                links.append((ids[i], ids[j]))
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, content, n_shingles, component_id, kept, chosen) of every row of ``docs``.

    Words are compared with A-Z in lower case; a document's set holds its runs of
    ``words`` words, or its whole sequence if it is shorter. Documents are linked
    if the sets' intersection is at least ``percent`` hundredths of their union.
    ``component_id`` is the smallest doc_id that links lead to, ``kept`` marks rows
    that have it, and ``chosen`` exactly one row of each component. Texts without words (NULL, empty) are linked with nothing
    but repeats of their own row. Different texts that share a doc_id are told
    apart by ``content``, a hash of the text. A row without doc_id is alone in
    component NULL, kept and chosen. Other columns are ignored.

    Equal sets are one class from the start, so copies cost nothing further.
    """
    full = F.col("n_shingles") > 0
    signed = stored(signatures(docs, words, percent).withColumn("row", F.monotonically_increasing_id()).withColumn(
        "node", F.when(full, F.xxhash64("n_shingles", "print1", "print2")).otherwise(F.xxhash64("doc_id", "content"))),
        "signatures")
    known = signed.where("doc_id is not null")
    order = F.struct("doc_id", "content", "row")
    classes = stored(known.groupBy("node").agg(F.min(order).alias("first")), "classes")
    firsts = known.where(full).join(classes.select("first.row"), "row")
    buckets = firsts.select("node", F.explode("buckets").alias("bucket"))
    ties = with_least(buckets, "bucket", "node", classes.count() * bands_for(percent)[0])
    clusters = stored(components(ties.select(F.col("node").alias("a"), F.col("least").alias("b"))), "clusters")

    members = clusters.join(firsts.select("node", "doc_id", "content", "n_shingles", "signature"), "node")
    size = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = (members.join(size, "component")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("node", "doc_id", "content", "signature", "block", "component",
                      F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = (placed.join(_identified(docs), ["doc_id", "content"]).dropDuplicates(["node", "component", "low", "high"])
             .groupBy("component", "low", "high")
             .applyInArrow(lambda table: verified_links(table, words, percent), "a long, b long"))
    grouped = stored(classes.join(components(links), "node", "left")
                     .select("node", "first", F.coalesce("component", "node").alias("component")), "groups")
    least = grouped.groupBy("component").agg(F.min("first").alias("least"))
    named = grouped.join(least, "component").select("node", "least")
    return (signed.select("doc_id", "content", "n_shingles", "row", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node"))
            .join(named, "node", "left")
            .select("doc_id", "content", "n_shingles", F.col("least.doc_id").alias("component_id"),
                    F.col("doc_id").eqNullSafe(F.col("least.doc_id")).alias("kept"),
                    F.coalesce(F.col("row") == F.col("least.row"), F.lit(True)).alias("chosen")))


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near duplicates among the whole ``documents`` table: shingles of three
    words, linked from 85 hundredths on."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85).drop("content")
