"""Approximate neighbour search against a full comparison, with odd vectors among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm.neighbours import gaps, hadamard, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, id string, bucket int"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors of different lengths around a few directions, copies, and broken ones."""
    draw = np.random.default_rng(12)
    centres = draw.normal(size=(9, 20))
    rows = [((centres[i % 9] + draw.normal(size=20) * 0.6) * draw.uniform(0.8, 1.2)).astype(np.float32).tolist()
            for i in range(3000)]
    rows += [rows[0]] * 60 + [[1.0], [2.0, 0.5]]
    broken = [None, [], [0.0] * 20, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    return dict(enumerate(rows + broken, 1))


def test_finds_most_neighbours_with_exact_distances(spark, vectors):
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors.items()], SCHEMA).repartition(4)
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 1, k=8).collect()
    good = [i for i, v in vectors.items() if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    whole = np.array([vectors[i] + [0.0] * (20 - len(vectors[i])) for i in good])
    found = 0
    queries = [i for i in good if i % 20 == 1]
    for query in queries:
        rows = sorted((r["rank"], r.score, r.vec_id) for r in got if r.query_id == query)
        distance = dict(zip(good, np.sqrt(((whole - whole[good.index(query)]) ** 2).sum(1))))
        nearest = sorted((d, i) for i, d in distance.items() if i != query)[:8]
        assert [r[0] for r in rows] == list(range(1, 9))
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)
        assert [r[1] for r in rows] == pytest.approx([distance[r[2]] for r in rows], abs=1e-12)
        if vectors[query] == vectors[1]:
            assert [r[2] for r in rows] == [i for _, i in nearest]
        found += len({r[2] for r in rows} & {i for _, i in nearest})
    assert {r.query_id for r in got} == set(queries)
    assert found >= 0.9 * 8 * len(queries)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0], "x", 1), (2, [2.0], "x", 1), (3, None, "x", 1)], SCHEMA)
    got = nearest_neighbours(few, F.lit(True)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    assert nearest_neighbours(few, F.lit(False)).count() == 0
    assert nearest_neighbours(few.limit(0), F.lit(True)).count() == 0


def test_rotations_keep_lengths_and_tell_opposites_apart():
    rows = np.random.default_rng(1).normal(size=(5, 16))
    assert np.linalg.norm(hadamard(rows), axis=1) == pytest.approx(np.linalg.norm(rows, axis=1))
    near, far = gaps(np.stack([rows[0], -rows[0]]), 2).argmin(3)
    assert (near != far).all()
