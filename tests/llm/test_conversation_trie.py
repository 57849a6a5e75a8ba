"""The tree of shared first turns against one that lists every start of every conversation."""

from __future__ import annotations

import hashlib
import random

from creditlens.llm.conversation_trie import RadixNode, prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, node string, depth string"


def every_start(conversations):
    """All nodes by their turns, from dictionaries of members."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    found = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = sorted(k for k in ids if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        inner = {other[:-1] for other in members if other}
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        children = sum(len(x) == len(node) + 1 for x in below)
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        found.add((min(ids), len(node), parent, len(ids), children, sum(x not in inner for x in below), saved, digest))
    return found


def check(spark, conversations, **options):
    frame = spark.createDataFrame([(k, list(v), "", "") for k, v in conversations.items()], SCHEMA)
    rows = prefix_nodes(frame, **options).collect()
    assert len(rows) == len(set(rows))
    assert set(map(tuple, rows)) == every_start(conversations)


def test_equals_listing_every_start(spark):
    # Made-up turns; few different ones, so that many conversations share their start.
    some = random.Random(4)
    turns = [(role, "word " * k + "é") for role in ("user", "assistant") for k in range(4)] + [("", "")]
    conversations = {k * 3: tuple(some.choices(turns, k=some.randrange(6))) for k in range(400)}
    conversations |= {5000 + k: (turns[0],) * 3 for k in range(300)}  # many copies
    conversations |= {6000: (turns[1],) * 120, 6001: (turns[1],) * 90 + (turns[2],)}
    check(spark, conversations, slice_size=40)


def test_very_long_text_and_nulls(spark):
    frame = spark.createDataFrame(
        [
            (1, [("user", "long text " * 100_000), None, ("user", None)], "", ""),
            (2, [("user", "long text " * 100_000), (None, "")], None, None),
            (2, [("user", "long text " * 100_000), (None, "")], None, None),
            (3, None, "", ""),
            (None, [("user", "left out")], "", ""),
        ],
        SCHEMA,
    )
    long = ("user", "long text " * 100_000)
    expected = every_start({1: (long, ("user", "")), 2: (long, ("", "")), 3: ()})
    assert set(map(tuple, prefix_nodes(frame).collect())) == expected
    assert prefix_nodes(frame.limit(0)).collect() == []


def test_tree_finds_its_keys_in_every_layout():
    some = random.Random(9)
    keys = {bytes([a, b]) * 3 for a in range(256) for b in range(0, 256, 1 + a)} | {b"", b"\1\2\3", b"\1\2\3\4\5\6"}
    keys, tree = list(keys), RadixNode(b"")
    some.shuffle(keys)
    for key in keys:
        tree.insert(key, key)
    found, waiting = [], [(tree, b"")]
    while waiting:
        node, path = waiting.pop()
        if node.entry is not None:
            assert node.entry == path
            found.append(path)
        waiting += [(kid, path + kid.path) for byte, kid in node.branches() if kid.path[0] == byte]
    assert sorted(found) == sorted(keys)
