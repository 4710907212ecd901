"""The tree of conversations against one built node by node."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlake.llm import prefix_tree as tree


def plain(rows):
    """Nodes from {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in rows.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    out, below = [], defaultdict(lambda: [0, 0, 0])
    for path in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[path]
        n, leaves = len(members[path]), leaves or 1
        saved += (n - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            below[path[:-1]] = [a + b for a, b in zip(below[path[:-1]], (1, leaves, saved))]
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        out.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, n, children, leaves, saved, digest))
    return sorted(out, key=repr)


# made-up turns: few different ones, so that beginnings repeat
def made_up(draw, n):
    turns = [("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "é"), ("user", "tell me more")]
    found = {i * 3 - 50: draw.choices(turns, [9, 3, 1, 1, 1], k=draw.randrange(6)) for i in range(n)}
    found |= {10_000 + i: [turns[0]] * 3 for i in range(n)}  # a large group of copies
    return found | {5_000: [turns[0]] * 60, 5_001: [turns[0]] * 59 + [turns[1]], 5_002: []}


@pytest.mark.parametrize("run, n", [(5000, 200), (3, 120), (7, 250)])
def test_same_as_plain_tree(spark, monkeypatch, run, n):
    monkeypatch.setattr(tree, "RUN", run)
    rows = made_up(random.Random(run), n)
    turns = spark.createDataFrame([(c, i if i else None, r or None, t or None, 0) for c, ts in rows.items() for i, (r, t) in enumerate(ts)],
                                  "conv_id long, turn long, role string, text string, depth int").repartition(6)
    found = tree.conversations(turns)
    empty = spark.createDataFrame([(c, []) for c, ts in rows.items() if not ts], found.schema)
    result = tree.prefix_tree(found.unionByName(empty)).collect()
    assert sorted(map(tuple, result), key=repr) == plain(rows)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert tree.prefix_tree(tree.conversations(spark.createDataFrame([], schema))).collect() == []
    # a repeated row is a turn of its own; a row without a conversation is left out
    rows = spark.createDataFrame([(1, 2, "user", "b"), (1, 2, "user", "b"), (1, None, None, None), (None, 1, "user", "x")], schema)
    found = {r.depth: r for r in tree.prefix_tree(tree.conversations(rows)).collect()}
    assert sorted(found) == [0, 1, 2, 3] and all(r.conv_id == 1 and r.n_convs == 1 for r in found.values())
