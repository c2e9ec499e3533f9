"""Approximate nearest neighbours by cross-polytope hashing.

Fast Hadamard pseudo-rotations turn every unit vector several ways, and each
turned vector belongs to the signed axis nearest to it; the axes name its bucket in
each table. A query probes, in every table, all buckets whose axes lie at most a
certain gap farther than its nearest ones, and what it finds is compared with the
vectors as given. The gap is measured: a bounded sample of queries is compared with
all vectors, and the gap is the one at which the sample finds its true neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.storage import stored
from salescope.llm.vectors import matrix, usable
from salescope.sources.tables import read_table

TABLES = 4
# Vectors that a bucket should hold; with more vectors, more axes name a bucket.
BUCKET = 256
# Larger buckets are compared in blocks of so many vectors and queries.
BLOCK, QUERIES = 4096, 512
# Queries that set the gap, and the share of their neighbours within it.
SAMPLE = 256
RECALL = 0.97
# Room for rounding in squared distances taken from inner products.
SLACK = 1e-12


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Each row times the normalised Hadamard matrix; rows have 2 ** n numbers."""
    count, size = rows.shape
    step = 1
    while step < size:
        halves = rows.reshape(count, -1, 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2)
        step *= 2
    return rows.reshape(count, size) / math.sqrt(size)


def gaps(vectors: np.ndarray, functions: int) -> np.ndarray:
    """How much farther than the nearest signed axis each axis lies:
    (vector, table, function, axis)."""
    count, width = vectors.shape
    size = 1 << max(width - 1, 0).bit_length()
    unit = np.zeros((count, size))
    unit[:, :width] = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    out = np.empty((count, TABLES, functions, 2 * size))
    for table in range(TABLES):
        for function in range(functions):
            turned = unit
            for signs in np.random.default_rng([table, function]).choice([-1.0, 1.0], (3, size)):
                turned = hadamard(turned * signs)
            out[:, table, function] = np.concatenate([-turned, turned], 1)
    return out - out.min(3, keepdims=True)


def _name(axes: np.ndarray, size: int) -> np.ndarray:
    """One number for the axes that name a bucket (the last dimension)."""
    return (axes * size ** np.arange(axes.shape[-1])).sum(-1)


def _probes(gap: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, table and bucket of every probe: all buckets whose gaps add up to
    ``most`` at most."""
    count, _, functions, size = gap.shape
    query, table = (a.ravel() for a in np.indices((count, TABLES)))
    bucket, total = np.zeros(len(query), np.int64), np.zeros(len(query))
    for function in range(functions):
        sums = total[:, None] + gap[query, table, function]
        at, axis = np.nonzero(sums <= most)
        query, table, total = query[at], table[at], sums[at, axis]
        bucket = bucket[at] + axis * size ** function
    return query, table, bucket


def _distances(asked: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, distance) of each query's ``k`` nearest vectors, ties included."""
    sizes = (vectors ** 2).sum(1)
    own = (asked ** 2).sum(1)
    rough = sizes - 2 * asked @ vectors.T + own[:, None]
    limit = np.partition(rough, k - 1, axis=1)[:, k - 1] if k < len(vectors) else np.full(len(asked), np.inf)
    query, vector = np.nonzero(rough <= (limit + SLACK * (own + sizes.max(initial=0)))[:, None])
    apart = asked[query] - vectors[vector]
    return query, vector, np.sqrt(np.einsum("ij,ij->i", apart, apart))


def _measured_gap(classes: DataFrame, asked: DataFrame, width: int, functions: int, k: int, recall: float) -> float:
    """The gap within which a sample of queries finds the share ``recall`` of its
    ``k`` nearest vectors, which are taken from all of ``classes``."""
    sample = asked.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()
    points = np.array([r["vector"] + [0.0] * (width - len(r["vector"])) for r in sample], float)
    gap = gaps(points, functions)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), width)
            query, vector, distance = _distances(points, vectors, k)
            axes = gaps(vectors, functions).argmin(3)[vector]
            here = gap[query[:, None, None], np.arange(TABLES)[:, None], np.arange(functions), axes].sum(2).min(1)
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(distance), pa.array(here)],
                                             ["query", "distance", "gap"])

    nearest = Window.partitionBy("query").orderBy("distance", "gap")
    found = (classes.select("vector").mapInArrow(compare, "query long, distance double, gap double")
             .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("gap").collect())
    return float(np.quantile([r["gap"] for r in found], recall, method="higher")) + 1e-9


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors found for each query.

    The score is the Euclidean distance of the vectors as given, in double precision;
    ties go to the smaller vec_id. ``is_query`` marks the queries among ``vectors``
    (vec_id, embedding). ``recall`` is the share of true neighbours that the search is
    tuned to find, which costs more probes the less the vectors are clustered. Vectors
    that are NULL, zero, or hold NULL or non-finite components take no part; shorter
    vectors count as filled up with zeros; fewer candidates than ``k`` give fewer rows.
    Other columns are ignored.

    Equal vectors are searched once. Of these only the ``k + 1`` smallest ids can be
    among anyone's nearest, so a vector that is repeated without end adds no work.
    """
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast(kind).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    smallest = Window.partitionBy("vector").orderBy("id")
    classes = stored(rows.select("id", "vector").withColumn("place", F.row_number().over(smallest))
                     .where(F.col("place") <= k + 1).groupBy("vector")
                     .agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    count, width = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    queries = stored(rows.where("query").select(F.col("id").alias("query_id"), "vector")
                     .join(classes.select("vector", "id"), "vector").select("query_id", "id"), "queries")
    asked = stored(classes.select("id", "vector").join(queries.select("id").distinct(), "id"), "asked")
    if asked.isEmpty():
        return classes.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    axes = 2 << max(width - 1, 0).bit_length()
    functions = max(1, round(math.log(max(count / BUCKET, 1), axes)))
    most = _measured_gap(classes, asked, width, functions, k + 1, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = _name(gaps(matrix(batch.column("vector"), width), functions).argmin(3), axes)
            table = np.tile(np.arange(TABLES), len(batch))
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.astype(np.int32)), pa.array(bucket.ravel()),
                 *batch.take(pa.array(np.repeat(np.arange(len(batch)), TABLES))).columns],
                ["table", "bucket", "id", "vector"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), QUERIES):
                part = batch.slice(at, QUERIES)
                query, table, bucket = _probes(gaps(matrix(part.column("vector"), width), functions), most)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table.astype(np.int32)), pa.array(bucket), *part.take(pa.array(query)).columns],
                    ["table", "bucket", "id", "vector"])

    schema = f"table int, bucket long, id long, vector {kind}"
    placed = stored(classes.select("id", "vector").mapInArrow(place, schema), "placed")
    probes = stored(asked.select("id", "vector").mapInArrow(probe, schema), "probes")
    key = ["table", "bucket"]
    blocks = (placed.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
              .join(probes.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("batches")), key))

    def dealt(side: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        return (side.join(blocks, key).withColumn(own, F.pmod(F.xxhash64("id"), F.col(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)))
                .select(*key, "block", "batch", "id", "vector").groupBy(*key, "block", "batch"))

    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        query, vector, distance = (np.zeros(0, np.int64),) * 3
        if len(candidates) and len(queries):
            query, vector, distance = _distances(matrix(queries.column("vector"), width),
                                                 matrix(candidates.column("vector"), width), k + 1)
        return pa.table({"query": queries.column("id").take(pa.array(query)),
                         "found": candidates.column("id").take(pa.array(vector)),
                         "score": pa.array(distance, pa.float64())})

    found = (dealt(placed, "block", "blocks", "batch", "batches")
             .cogroup(dealt(probes, "batch", "batches", "block", "blocks"))
             .applyInArrow(compare, "query long, found long, score double"))
    nearest = Window.partitionBy("query").orderBy("score", "found")
    best = (found.distinct().withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
            .join(classes.select(F.col("id").alias("found"), "ids"), "found")
            .select(F.col("query").alias("id"), "score", F.explode("ids").alias("vec_id")))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (queries.join(best, "id").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_found(spark, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth row of ``embeddings``."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
