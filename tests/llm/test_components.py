"""Connected components against a union of sets, with nodes that hold most links."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from salescope.llm.components import components, with_least


def joined(links) -> dict:
    group = {}
    for a, b in links:
        if a != b:
            one, two = group.setdefault(a, {a}), group.setdefault(b, {b})
            if one is not two:
                one |= two
                group.update(dict.fromkeys(two, one))
    return {node: min(members) for node, members in group.items()}


@pytest.mark.parametrize("hub", [-5, 500, 10_000])
def test_hubs_chains_and_repeated_links(spark, hub):
    draw = random.Random(hub)
    links = [(hub, n) for n in range(600)] + [(n, n + 1) for n in range(2000, 2060)] * 2
    links += [(draw.randrange(3000, 4000), draw.randrange(3000, 4000)) for _ in range(500)] + [(7, 7)]
    draw.shuffle(links)
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == joined(links)
    assert components(spark.createDataFrame([(1, None), (None, 2)], "a long, b long")).isEmpty()


def test_rows_of_a_hub_are_dealt_to_all_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(40_000).select(F.when(F.col("id") % 4 > 0, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
        found = with_least(rows, "k", "v", 40_000)
        tasks = found.withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.count("least").alias("n"))
        sizes = [r.n for r in tasks.collect()]
        assert len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)
        assert found.where("least <> k").count() == 0 and found.count() == 40_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
