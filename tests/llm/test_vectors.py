"""Operators on vectors against full comparisons, with odd vectors among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import search
from salescope.llm.components import components
from salescope.llm.vectors import in_blocks

SCHEMA = "vec_id long, embedding array<float>, id string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: groups around a few directions, copies, and broken ones."""
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(12, 24))
    rows = [(centres[i % 12] + draw.normal(size=24) * (0.05 + 0.04 * (i % 11))).astype(np.float32) for i in range(700)]
    rows += rows[:30] + [r * 2 for r in rows[:10]]
    broken = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23]
    return {i + 1: v for i, v in enumerate([r.tolist() for r in rows] + broken)}


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA).repartition(4)


def whole(vectors):
    ok = [i for i, v in vectors.items() if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    return ok, np.array([(vectors[i] + [0.0] * 24)[:24] for i in ok])


def test_queries_skip_trees_out_of_reach(spark, monkeypatch):
    """Made-up vectors in two opposite directions: neither side's queries visit the other."""
    sent = []
    within_reach = search._within_reach

    def counted(*args):
        found = within_reach(*args)
        sent.append(found.count())
        return found

    monkeypatch.setattr(search, "_within_reach", counted)
    monkeypatch.setattr(search, "in_blocks", lambda rows, width: (
        rows.withColumn("block", (F.element_at("vector", 1) > 0).cast("int")), 2))
    rows = [(i, [1.0 if i % 2 else -1.0, i / 1000], "x") for i in range(60)]
    got = search.top_k(spark.createDataFrame(rows, SCHEMA), F.lit(True), k=3).collect()
    assert len(got) == 180 and all((r.query_id - r.vec_id) % 2 == 0 for r in got)
    assert sent == [0]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + chain[:5] + [(7, i) for i in range(8, 40)] + [(3, 3), (None, 5), (60, 50), (50, 55)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)} | {50: 50, 55: 50, 60: 50}
