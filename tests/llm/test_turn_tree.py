"""The tree of shared beginnings against dictionaries of prefixes; the turns are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from salesmetrics.llm import turn_tree as trees
from salesmetrics.llm.turn_tree import RadixTree, end_digests, turn_paths, turn_tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, node long"


def expected(conversations):
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv_id, turns, _ in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        known = sorted(i for i in ids if i is not None)
        digest = sha256(",".join(str(i) for i in sorted(i for i in ends[node] if i is not None)).encode()).hexdigest()
        rows.append((len(node), known[0] if known else -1, len(ids), len(children), len(leaves), saved, digest))
    return sorted(rows)


def found(spark, conversations):
    paths = turn_paths(spark.createDataFrame(conversations, SCHEMA).repartition(5))
    digests = {bytes(r["node"]): r["ends_sha256"] for r in end_digests(paths).collect()}
    rows = turn_tree(paths).collect()
    names = {bytes(r["node"]): r for r in rows}
    assert len(names) == len(rows)
    for r in rows:
        assert names[bytes(r["parent"])]["depth"] == r["depth"] - 1 if r["parent"] else r["depth"] == 0
    return sorted(
        (
            r["depth"], -1 if r["conv_id"] is None else r["conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
            r["saved_chars"], digests.get(bytes(r["node"]), sha256(b"").hexdigest()),
        )
        for r in rows
    )


def made_up(seed, n):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "é" * 3, "", None, "yes"]))
    rows = [(i, [turn() for _ in range(rng.randrange(5))], 0) for i in range(n)]
    rows += [(n + i, [("user", "the same")] * 3, 0) for i in range(n)]  # a large group of copies
    return rows + [(None, [("user", "the same"), ("user", "x")], 0), (3, None, 0), (3, [("user", "again")], 0), rows[0]]


def test_tree_equals_dictionaries(spark, monkeypatch):
    rows = made_up(1, 80)
    rows.append((900, [("user", str(i)) for i in range(700)], 0))  # a very long conversation
    assert found(spark, rows) == expected(rows)
    monkeypatch.setattr(trees, "TREE_BYTES", 100)  # trees of a few paths each
    assert found(spark, made_up(2, 60)) == expected(made_up(2, 60))


def test_no_conversations_make_no_tree(spark):
    assert found(spark, []) == []
    assert found(spark, [(7, [], 0)]) == expected([(7, [], 0)])


def test_all_layouts_keep_their_paths():
    rng = random.Random(3)
    for width in (3, 16, 17, 48, 49, 256):
        tree = RadixTree(lambda a, b: (a[0] + b[0],))
        paths = [bytes([rng.randrange(2), i]) + bytes(6) + bytes([i % 7]) * 8 * (i % 3) for i in range(width)]
        for path in paths * 2:
            tree.add(path, (1,))
        prefixes = {path[:d] for path in paths for d in range(0, len(path) + 1, 8)}
        nodes = list(tree.nodes())
        assert len(nodes) == len(prefixes) and nodes[0][3] == (2 * width,)
