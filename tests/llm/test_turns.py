"""The trie of conversations against one built turn by turn in plain Python. All chat
turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from salescope.llm.turns import branched, conversation_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def made_up() -> list[tuple]:
    """Conversations from few texts, so that many share turns: a large group of copies,
    a long one, NULL fields, missing family members."""
    draw = random.Random(6)
    rows = []
    for conv in (c for c in range(400) if c % 11):
        for turn in range(draw.choice([1, 2, 3, 5, 9])):
            rows.append((conv, turn if turn else draw.choice([0, None]), draw.choice(["user", "user", None]),
                         draw.choice(["Hé", "", None, "ok", "ok"]), "x"))
    rows += [(conv, turn, "user", f"copied {turn}", "x") for conv in range(1000, 1400, 5) for turn in range(10)]
    rows += [(2000, turn, "user", f"long {turn % 7}", "x") for turn in range(900)]
    return rows + [(None, 1, "user", "no conversation", "x")]


def expected(rows: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(t)] for c, t in turns.items()}
    members, parent = defaultdict(list), {}
    ends = defaultdict(list)
    for conv in sorted(turns):
        h = zlib.crc32(str(conv).encode()) % 9
        node = hash(())
        path = turns.get(conv - conv % 5, [])[:h] + turns[conv][h:]
        members[node, 0, ""].append(conv)
        top = (node, 0, "")
        for depth, turn in enumerate(path, 1):
            below = (hash((top, turn)), depth, turn[1])
            parent[below], top = top, below
            members[top].append(conv)
        ends[top].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=lambda n: -n[1]):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[2].encode())
        if node in parent:
            for sums, more in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                sums[parent[node]] += more
    return sorted((m[0], n[1], members[parent[n]][0] if n in parent else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


def test_every_node_of_the_trie(spark):
    rows = made_up()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = prefix_trie(branched(conversation_turns(table))).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == expected(rows)


def test_no_conversations(spark):
    assert prefix_trie(branched(conversation_turns(spark.createDataFrame([], SCHEMA)))).count() == 0
