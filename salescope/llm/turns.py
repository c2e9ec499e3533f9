"""The prefix trie of conversations, built from sorted shards around a skeleton.

Conversations become paths of turn digests and are dealt by ranges of these paths,
so a node's conversations stand side by side. The path at which each shard begins
is a splitter. Only the nodes on splitter paths can have conversations in several
shards: they are the skeleton, which every task knows. A shard finishes all its
other nodes alone and gives a part of the figures of each skeleton node it meets;
the parts are added up.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.storage import stored
from salescope.llm.words import text_bytes
from salescope.sources.tables import read_table

# Bytes of a turn's digest.
DIGEST = 16
# Turns that a shard should hold at most, and ids that are joined in one row.
SHARD_TURNS = 1 << 19
JOINED_IDS = 1000
# Conversations of a family share their first turns; a hash says how many.
FAMILY, MOST_SHARED = 5, 8


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) with the digest and the text's bytes of each turn, in order.

    Turns are ordered by number, NULL first, then role, then digest. NULL roles and
    texts are empty. Texts are not gathered, only their digests.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).alias("size"))
    return (conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long"))
            .agg(F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t.digest, t.size)).alias("turns")))


def branched(turns: DataFrame, family: int = FAMILY, most: int = MOST_SHARED) -> DataFrame:
    """Conversations that continue from a common beginning: each one's first turns,
    up to ``most`` by a hash of its id, come from the first of its ``family`` ids."""
    shared = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(most + 1)).cast("int")
    first = (turns.where(F.col("conv_id") % family == 0)
             .select(F.col("conv_id").alias("first"), F.slice("turns", 1, most).alias("beginning")))
    own = turns.select("conv_id", "turns", (F.col("conv_id") - F.col("conv_id") % family).alias("first"), shared.alias("h"))
    none = F.slice("turns", 1, 0)
    return own.join(first, "first", "left").select("conv_id", F.concat(
        F.slice(F.coalesce("beginning", none), F.lit(1), F.col("h")),
        F.slice("turns", F.col("h") + 1, F.size("turns"))).alias("turns"))


class Trie(NamedTuple):
    """Nodes below the root, by depth, of sorted paths. ``node`` gives each turn's
    node; the other arrays have an entry for each node: its depth, the first turn
    that stands for it, and its parent's number (-1 for the root)."""

    node: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    parent: np.ndarray


def trie(digests: np.ndarray, lengths: np.ndarray) -> Trie:
    """The trie of paths in ascending order; ``digests`` holds the paths' turns, one
    path after another."""
    starts = np.cumsum(lengths) - lengths
    path = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(digests)) - starts[path]
    before = np.append(0, lengths)[path] > place
    same = np.zeros(len(digests), bool)
    at = np.flatnonzero(before)
    same[at] = digests[at] == digests[starts[path[at] - 1] + place[at]]
    # Turns in common with the path before: those before the first difference.
    common = lengths.copy()
    np.minimum.at(common, path[~same], place[~same])
    order = np.argsort(place, kind="stable")
    new = (place >= common[path])[order]
    node = np.empty(len(digests), np.int64)
    node[order] = np.cumsum(new) - 1
    first = order[new]
    parent = np.where(place[first] > 0, node[first - 1], -1)
    return Trie(node, place[first] + 1, first, parent)


def _up(values: np.ndarray, tree: Trie, given: np.ndarray | bool = True) -> np.ndarray:
    """Each node's value and all that the nodes below it hand up; the last entry is
    the root's. Nodes not ``given`` keep their sum to themselves."""
    total, given = values.astype(np.int64), np.broadcast_to(given, len(values))
    ends = np.flatnonzero(np.diff(tree.depth, append=0))[::-1] + 1
    for begin, end in zip(np.append(ends[1:], 0), ends):
        level = begin + np.flatnonzero(given[begin:end])
        np.add.at(total, tree.parent[level], total[level])
    return total


def _children(tree: Trie, counted: np.ndarray | bool = True) -> np.ndarray:
    return np.bincount(tree.parent[np.broadcast_to(counted, len(tree.parent))] % (len(tree.parent) + 1),
                       minlength=len(tree.parent) + 1)


def _paths(paths: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(paths)
    return np.frombuffer(data.tobytes(), f"S{DIGEST}"), np.diff(offsets) // DIGEST


NOTHING = hashlib.sha256().hexdigest()
# A row is a finished node, part of the skeleton node ``part``, or ids that end there.
ROWS = ("part long, above long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, size long, ids string, ends_sha256 string")


def _shard(table: pa.Table, begins: list[tuple[int, bytes, np.ndarray]]) -> pa.Table:
    """The nodes of one shard. ``begins`` has the number of each shard, the path at
    which it begins, and the skeleton nodes on this path."""
    table = table.take(pc.sort_indices(table, [("path", "ascending"), ("conv_id", "ascending")]))
    conv = table.column("conv_id").to_numpy()
    digests, lengths = _paths(table.column("path"))
    tree = trie(digests, lengths)
    n, path, ends = len(tree.depth), np.repeat(np.arange(len(lengths)), lengths), np.cumsum(lengths)
    # The skeleton meets this shard on its first path and, up to where they part, on
    # the first path of the next shard, whose beginning its last path shares.
    skeleton = np.append(np.full(n, -1), 0)
    at = next(i for i, (number, *_) in enumerate(begins) if number == table.column("shard")[0].as_py())
    for row, (_, splitter, nodes) in zip((0, len(lengths) - 1), begins[at:at + 2]):
        own = slice(ends[row] - lengths[row], ends[row])
        other = np.frombuffer(splitter, f"S{DIGEST}")
        both = min(len(other), lengths[row])
        common = int(np.logical_and.accumulate(digests[own][:both] == other[:both]).sum())
        skeleton[tree.node[own][:common]] = nodes[:common]
    done = skeleton < 0
    n_convs = np.append(np.bincount(tree.node, minlength=n), len(conv))
    smallest = np.append(np.full(n, np.iinfo(np.int64).max), conv.min())
    np.minimum.at(smallest, tree.node, conv[path])
    sizes = table.column("sizes").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    size = np.append(sizes[tree.first], 0)
    children = _children(tree, done[:n])
    leaves = _up(done & (children == 0), tree, done)
    saved = _up(np.where(done, (n_convs - 1) * size, 0), tree, done)

    # Equal paths stand together, in the order of their ids.
    last = np.full(len(conv), n)
    last[lengths > 0] = tree.node[ends[lengths > 0] - 1]
    runs = np.flatnonzero(np.append(True, last[1:] != last[:-1]))
    closed, pieces = np.full(n + 1, NOTHING, object), []
    for a, b in zip(runs, np.append(runs[1:], len(conv))):
        if done[last[a]]:
            closed[last[a]] = hashlib.sha256(_joined(conv[a:b]).encode()).hexdigest()
        else:
            pieces += [(skeleton[last[a]], conv[i], _joined(conv[i:min(i + JOINED_IDS, b)]))
                       for i in range(a, b, JOINED_IDS)]
    parent = np.append(tree.parent, -1)
    inner = done & done[parent]

    def column(values: np.ndarray, given: np.ndarray | bool = True, kind=pa.int64()) -> pa.Array:
        return pa.array(values, kind, mask=~np.broadcast_to(given, len(values)))

    nodes = pa.table({
        "part": column(skeleton, ~done), "above": column(skeleton[parent], done & ~inner), "conv_id": column(smallest),
        "depth": column(np.append(tree.depth, 0)), "parent_conv_id": column(smallest[parent], inner),
        "n_convs": column(n_convs), "n_children": column(children), "n_leaves": column(leaves),
        "saved_tokens": column(saved), "size": column(size), "ids": pa.nulls(n + 1, pa.string()),
        "ends_sha256": column(closed, done, pa.string())})
    part, first, ids = zip(*pieces) if pieces else ((), (), ())
    rows = {"part": pa.array(part, pa.int64()), "conv_id": pa.array(first, pa.int64()), "ids": pa.array(ids, pa.string())}
    return pa.concat_tables([nodes, pa.table([rows.get(f.name, pa.nulls(len(ids), f.type)) for f in nodes.schema],
                                             schema=nodes.schema)])


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each skeleton node from its ids in order, row after row, so that
    no more than a batch of them is in memory."""
    part = state = None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([state.hexdigest()])],
                                          ["part", "ends_sha256"])

    for batch in batches:
        for here, ids in zip(batch.column("part").to_pylist(), batch.column("ids").to_pylist()):
            if here != part:
                if state:
                    yield row()
                part, state = here, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
    if state:
        yield row()


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id,
    turns as from ``conversation_turns``).

    ``conv_id`` is the smallest conversation with this beginning, ``depth`` its number
    of turns and ``parent_conv_id`` the conv_id of the beginning one turn shorter (NULL
    at depth 0); ``n_convs`` counts the conversations that have it, ``n_children`` the
    beginnings one turn longer, ``n_leaves`` those below it, itself included, that no
    turn follows. ``saved_tokens`` adds up what storing shared turns once saves from
    here on: bytes of text times conversations beyond the first. ``ends_sha256`` is the
    digest of the ids, ascending and joined by commas, of the conversations that end
    here. Without conversations there are no rows.

    A conversation goes through tasks as one row of 20 bytes a turn.
    """
    spark = turns.sparkSession
    paths = stored(turns.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                                F.col("turns.size").alias("sizes")), "paths")
    total = paths.agg(F.sum(F.size("sizes"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / SHARD_TURNS))
    dealt = stored(paths.repartitionByRange(shards, "path", "conv_id")
                   .withColumn("shard", F.spark_partition_id()), "shards")
    first = sorted(dealt.groupBy("shard").agg(F.min("path").alias("path")).collect())
    splitters = [bytes(r["path"]) for r in first]
    tree = trie(*_paths(pa.array(splitters, pa.binary())))
    ends = np.cumsum([len(s) // DIGEST for s in splitters], dtype=np.int64)
    begins = [(r["shard"], s, tree.node[e - len(s) // DIGEST:e] + 1) for r, s, e in zip(first, splitters, ends)]
    rows = stored(dealt.groupBy("shard").applyInArrow(lambda t: _shard(t, begins), ROWS), "nodes")

    parts = (rows.where("part is not null and ids is null").groupBy("part")
             .agg(F.min("conv_id"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"),
                  F.max("size")).collect())
    # Skeleton node i + 1 is node i of the splitters' trie; the root, 0, stands last here.
    figures = np.array(sorted(parts), np.int64).reshape(-1, 7)[:, 1:]
    conv, n_convs, children, leaves, saved, size = np.roll(figures, -1, 0).T
    if len(conv):
        children = children + _children(tree)
        leaves = _up(leaves + (children == 0), tree)
        saved = _up(saved + (n_convs - 1) * size, tree)
    numbers = np.append(np.arange(len(tree.depth)) + 1, 0)[:len(conv)]
    parents = [None if i == 0 else int(conv[tree.parent[i - 1]]) for i in numbers]
    skeleton = spark.createDataFrame(
        [(int(i), int(c), int(tree.depth[i - 1]) if i else 0, p, *map(int, f)) for i, c, p, *f in
         zip(numbers, conv, parents, n_convs, children, leaves, saved)],
        "part long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long")
    closed = (rows.where("ids is not null").select("part", "conv_id", "ids").repartition("part")
              .sortWithinPartitions("part", "conv_id").mapInArrow(_digested, "part long, ends_sha256 string"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    above = F.broadcast(skeleton.select(F.col("part").alias("above"), F.col("conv_id").alias("above_conv_id")))
    finished = (rows.where("part is null").join(above, "above", "left")
                .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id")))
    return finished.select(columns).union(
        skeleton.join(closed, "part", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
        .select(columns))


def conversation_trie(spark, data_dir: str) -> DataFrame:
    """The trie of all ``conversations``, each continued from its family's beginning."""
    return prefix_trie(branched(conversation_turns(read_table(spark, data_dir, "conversations"))))
