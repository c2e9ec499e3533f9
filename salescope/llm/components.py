"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.storage import stored


# A key with more than one in ``HUBS`` of all rows is a hub; there are fewer than ``HUBS`` of them.
HUBS = 1000


def with_least(rows: DataFrame, key: str, value: str, total: int) -> DataFrame:
    """``rows`` (key, value: long) with ``least``, the smallest value of their key.

    ``total`` is how many rows there are. Rows of a hub learn its smallest value by a
    broadcast and are dealt to all tasks by their own values, so no task gets them all.
    """
    least = rows.groupBy(key).agg(F.min(value).alias("least"), F.count(F.lit(1)).alias("n"))
    hubs = least.where(F.col("n") * HUBS > total).select(key, F.col("least").alias("hub"))
    dealt = rows.join(F.broadcast(hubs), key, "left").withColumn(
        "to", F.when(F.col("hub").isNull(), F.col(key)).otherwise(F.xxhash64(value)))
    return (dealt.join(least.select(F.col(key).alias("to"), "least"), "to", "left")
            .select(key, value, F.coalesce("hub", "least").alias("least")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that ``links`` (a, b) connect to another.

    A component is named by its smallest node. Each step is a few joins and
    aggregations over the links, whose number never grows beyond that of the
    input; neither a component nor the links of one node are gathered in one place.
    NULL ends link nothing.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = _state(links)
    while True:
        # Large star: every neighbour above a node moves to the node's smallest neighbour.
        both = with_least(links.union(links.select("b", "a")), "a", "b", 2 * state[0])
        large = both.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        # Small star: a node and its smaller neighbours all move to the smallest of them.
        small = with_least(large, "a", "b", state[0]).select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.union(links.select("b", "b").distinct())
