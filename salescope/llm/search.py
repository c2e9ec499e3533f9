"""Exact top-k search by inner product in metric trees.

Every block of vectors is a small metric tree: a root with a covering radius, and
pages with a centre and a covering radius. As the inner product falls with the
distance, the triangle inequality bounds the scores that a page or a whole tree can
hold. A query visits its own block first and takes the score it found there to those
other trees that may hold a better one. Queries visit a tree many at a time.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.storage import stored
from salescope.llm.vectors import in_blocks, matrix, usable
from salescope.sources.tables import read_table

PAGE = 64
# Queries that are sent to a tree together, and those compared at a time.
BATCH, QUERIES = 16384, 1024
# Room for rounding in distances of whole-number vectors.
SLACK = 1e-6
# The floor of a query that has found too little: any score is good.
ANY = np.iinfo(np.int64).min


def counting_type(most: float) -> type:
    """The fastest type that adds whole numbers up to ``most`` without rounding."""
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64


def most_score(distance: np.ndarray, query: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """The highest inner product of a query and vectors ``distance`` away at least, given
    the squared lengths of the query and of the longest vector."""
    return (query + largest - np.maximum(distance, 0) ** 2) / 2 + SLACK * (1 + query + largest)


class Tree:
    """A metric tree over one block, kept as arrays: members in page order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        chosen = np.random.default_rng(len(ids)).permutation(len(ids))[:math.ceil(len(ids) / PAGE)]
        centres = vectors[chosen]
        page = np.concatenate([(vectors[at:at + QUERIES] @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
                               for at in range(0, len(ids), QUERIES)])
        order = np.argsort(page, kind="stable")
        used, self.starts = np.unique(page[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(ids))
        self.centres, self.centre_ids = centres[used], ids[chosen][used]
        squares = (vectors ** 2).sum(1)
        self.radii = np.maximum.reduceat(np.linalg.norm(vectors - centres[page], axis=1)[order], self.starts)
        self.largest = np.maximum.reduceat(squares[order], self.starts)
        self.root = vectors.mean(0)
        self.radius = float(np.linalg.norm(vectors - self.root, axis=1).max())
        self.ids = ids[order]
        self.vectors = vectors[order].astype(np.float32 if np.abs(vectors).max(initial=0) < 2 ** 24 else np.float64)

    def search(self, queries: np.ndarray, own: np.ndarray, floors: np.ndarray, k: int) -> np.ndarray:
        """Rows (query's place, id, score): the k best of each query that reach its floor."""
        square = (queries ** 2).sum(1)
        kind = counting_type(math.sqrt(square.max() * self.largest.max()))
        asked, members = queries.astype(kind), self.vectors.astype(kind)
        to_centres = (asked @ self.centres.astype(kind).T).astype(np.int64)
        if to_centres.shape[1] >= k:
            # Centres are members, so the k-th best of them is reached in any case.
            others = np.where(self.centre_ids == own[:, None], ANY, to_centres)
            floors = np.maximum(floors, np.partition(others, -k, axis=1)[:, -k])
        apart = square[:, None] + (self.centres ** 2).sum(1) - 2.0 * to_centres
        bounds = most_score(np.sqrt(np.maximum(apart, 0)) - self.radii, square[:, None], self.largest)
        least, found = floors.astype(kind), [np.zeros((0, 3), np.int64)]
        for page, (start, end) in enumerate(zip(self.starts, self.ends)):
            near = np.flatnonzero(bounds[:, page] >= floors)
            if len(near):
                scores = asked[near] @ members[start:end].T
                query, member = np.nonzero(scores >= least[near, None])
                found.append(np.column_stack([near[query], self.ids[start + member],
                                              scores[query, member].astype(np.int64)]))
        rows = np.concatenate(found)
        rows = rows[rows[:, 1] != own[rows[:, 0]]]
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        return rows[np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0]) < k]


FOUND = "query_id long, vec_id long, score long"


def _build(table: pa.Table, width: int) -> pa.Table:
    """The tree of one block, as one row."""
    tree = Tree(table.column("id").to_numpy(), matrix(table.column("vector"), width))
    return pa.table({"block": table.column("block").slice(0, 1), "root": [tree.root.tolist()],
                     "radius": [tree.radius], "largest": [float(tree.largest.max())], "tree": [pickle.dumps(tree)]})


def _visit(asked: pa.Table, trees: pa.Table, width: int, k: int) -> pa.Table:
    """What a batch of queries finds in one tree."""
    found = [np.zeros((0, 3), np.int64)]
    if len(asked):
        tree = pickle.loads(trees.column("tree")[0].as_py())
        for at in range(0, len(asked), QUERIES):
            part = asked.slice(at, QUERIES)
            own = part.column("id").to_numpy()
            rows = tree.search(matrix(part.column("vector"), width), own, part.column("floor").to_numpy(), k)
            found.append(np.column_stack([own[rows[:, 0]], rows[:, 1:]]))
    rows = np.concatenate(found)
    return pa.table({"query_id": rows[:, 0], "vec_id": rows[:, 1], "score": rows[:, 2]})


def _within_reach(queries: DataFrame, trees: DataFrame, width: int) -> DataFrame:
    """Each query (id, vector, block, floor) once for every other tree that may hold a
    score of its floor at least, with that tree's ``block``."""
    roots = trees.select("block", "root", "radius", "largest").collect()
    blocks = np.array([r["block"] for r in roots], np.int32)
    centres = np.array([r["root"] for r in roots], float).reshape(-1, width)
    radii, largest = np.array([r["radius"] for r in roots]), np.array([r["largest"] for r in roots])

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), QUERIES):
                batch = whole.slice(at, QUERIES)
                points = matrix(batch.column("vector"), width)
                square = (points ** 2).sum(1)[:, None]
                # Room for the rounding of large squares, before the root is taken.
                apart = (square + (centres ** 2).sum(1)) * (1 - SLACK) - 2 * points @ centres.T
                bounds = most_score(np.sqrt(np.maximum(apart, 0)) - radii, square, largest)
                query, tree = np.nonzero((bounds >= batch.column("floor").to_numpy()[:, None])
                                         & (blocks != batch.column("block").to_numpy()[:, None]))
                for part in range(0, len(query), BATCH):
                    sent = batch.take(pa.array(query[part:part + BATCH]))
                    yield pa.RecordBatch.from_arrays(
                        [sent.column("id"), sent.column("vector"), pa.array(blocks[tree[part:part + BATCH]]),
                         sent.column("floor")], ["id", "vector", "block", "floor"])

    return queries.select("id", "vector", "block", "floor").mapInArrow(
        reach, "id long, vector array<double>, block int, floor long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best other vectors.

    Components become floor(scale * x); the score is their inner product, and ties
    go to the smaller vec_id. ``is_query`` marks the queries among ``vectors``
    (vec_id, embedding). Vectors that are NULL or hold NULL or non-finite components
    take no part; shorter vectors count as filled up with zeros; fewer candidates
    than ``k`` give fewer rows. Other columns are ignored. Scores must fit 64 bits.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"),
                          F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("query"))
    whole = stored(rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
                   .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))), "whole")
    width = max(whole.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    placed = stored(in_blocks(whole, width)[0], "placed")
    trees = stored(placed.groupBy("block").applyInArrow(
        lambda t: _build(t, width), "block int, root array<double>, radius double, largest double, tree binary"), "trees")
    queries = placed.where("query")
    batches = max(math.ceil(queries.count() / BATCH), 1)
    key = ["block", "batch"]

    def visit(asked: DataFrame) -> DataFrame:
        asked = asked.select("block", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int").alias("batch"),
                             "id", "vector", "floor")
        there = trees.select("block", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"), "tree")
        return (asked.groupBy(*key).cogroup(there.groupBy(*key))
                .applyInArrow(lambda asked, trees: _visit(asked, trees, width, k), FOUND))

    near = stored(visit(queries.withColumn("floor", F.lit(int(ANY)))), "near")
    floors = near.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
    far = visit(_within_reach(queries.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(int(ANY)))),
                              trees, width))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.union(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth row of ``embeddings`` in the whole table."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
