"""Vector columns as numpy blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.words import ranges

BLOCK = 8192
MOST_PIVOTS = 256


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return vector.isNotNull() & ~F.coalesce(F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(True))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as rows of a matrix; shorter vectors are filled with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros(len(column) * width)
    out[ranges(np.arange(len(column)) * width, sizes)] = values
    return out.reshape(-1, width)


def in_blocks(vectors: DataFrame, width: int, size: int = BLOCK) -> tuple[DataFrame, int]:
    """``vectors`` (id, vector, ...) with a ``block`` number, and how many there are.

    Vectors near the same pivot, of a bounded sample, get neighbouring blocks; a
    region of more than about ``size`` vectors is spread over several.
    """
    count = vectors.count()
    pivots = vectors.orderBy(F.xxhash64("id"), "id").limit(min(MOST_PIVOTS, math.ceil(count / size))).collect()
    if not pivots:
        return vectors.withColumn("block", F.lit(0)), 0
    centres = np.array([p["vector"] + [0.0] * (width - len(p["vector"])) for p in pivots], float)
    half_norms = (centres ** 2).sum(1) / 2
    names = vectors.columns

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region = (matrix(batch.column("vector"), width) @ centres.T - half_norms).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region.astype(np.int32))], [*names, "region"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    placed = vectors.mapInArrow(nearest, f"{schema}, region int")
    counts = {r["region"]: r["count"] for r in placed.groupBy("region").count().collect()}
    parts = [math.ceil(counts.get(r, 0) / size) for r in range(len(pivots))]
    first = np.concatenate([[0], np.cumsum(parts)]).tolist()
    at = F.col("region") + 1
    block = (F.element_at(F.lit(first), at)
             + F.pmod(F.xxhash64("id", F.lit(3)), F.element_at(F.lit([max(p, 1) for p in parts]), at)))
    return placed.withColumn("block", block.cast("int")).drop("region"), first[-1]
