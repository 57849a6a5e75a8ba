"""Finds what conversations have in common from their start: a tree of shared first turns.

Every turn gets an id of a fixed width: a digest of its role and text, and its number of words as a
big-endian integer. A conversation's key is the ids of its turns one after another. The keys are dealt
out in sorted slices. Each task puts the keys of its slice into an adaptive radix tree, which stores
what keys have in common once, and reads off a node wherever a whole number of turns ends.

Only the nodes on the border between two slices occur in several of them. Each slice knows the last key before
it and the first one after it, so it counts nothing that another slice counts, and the parts of
such nodes are added up. A start that very many conversations share is thus spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditlens.session import materialize

SLICE = 1 << 16
"""About how many conversations a tree holds at most."""

DIGEST = 16
WIDTH = DIGEST + 4
"""Bytes of a turn id: the digest and the number of words."""

WORD = r"[^\x20\x09-\x0D]+"

NODE = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, ends string, first_end long"
)
"""A node, or the part of one that a slice holds: then ``node`` names it and ``ends`` lists ids that end there."""


class RadixNode:
    """A node of an adaptive radix tree: the bytes that lead to it, its branches and the entry that ends here.

    Up to 16 branches stand in a short list with their bytes beside them, up to 48 in a list with a table from byte to
    place, and more in a table of 256. A node changes its layout as it grows.
    """

    __slots__ = ("path", "keys", "kids", "entry")

    def __init__(self, path: bytes, entry: object = None) -> None:
        self.path, self.entry = path, entry
        self.keys: bytearray | None = bytearray()
        self.kids: list[RadixNode | None] = []

    def child(self, byte: int) -> RadixNode | None:
        if self.keys is None:
            return self.kids[byte]
        if len(self.keys) == 256:
            place = self.keys[byte]
            return self.kids[place - 1] if place else None
        place = self.keys.find(byte)
        return self.kids[place] if place >= 0 else None

    def put(self, byte: int, kid: RadixNode) -> None:
        """Add the branch ``byte``, or replace it."""
        if self.keys is None:
            self.kids[byte] = kid
            return
        indexed = len(self.keys) == 256
        place = self.keys[byte] - 1 if indexed else self.keys.find(byte)
        if place >= 0:
            self.kids[place] = kid
        elif len(self.kids) == 48:
            branches = dict(self.branches())
            self.keys, self.kids = None, [branches.get(k) for k in range(256)]
            self.kids[byte] = kid
        else:
            if len(self.kids) == 16 and not indexed:
                table = bytearray(256)
                for number, key in enumerate(self.keys, 1):
                    table[key] = number
                self.keys, indexed = table, True
            self.kids.append(kid)
            if indexed:
                self.keys[byte] = len(self.kids)
            else:
                self.keys.append(byte)

    def branches(self) -> list[tuple[int, RadixNode]]:
        """Every branch with its byte."""
        if self.keys is None:
            return [(byte, kid) for byte, kid in enumerate(self.kids) if kid]
        if len(self.keys) == 256:
            return [(byte, self.kids[place - 1]) for byte, place in enumerate(self.keys) if place]
        return list(zip(self.keys, self.kids))

    def insert(self, key: bytes, entry: object) -> None:
        """Add ``entry`` under ``key``, which must be new. A path is split where the key leaves it."""
        node, at = self, 0
        while True:
            if at == len(key):
                node.entry = entry
                return
            kid = node.child(key[at])
            if kid is None:
                node.put(key[at], RadixNode(key[at:], entry))
                return
            same = len(kid.path)
            if not key.startswith(kid.path, at):
                same = len(commonprefix((kid.path, key[at : at + same])))
                upper = RadixNode(kid.path[:same])
                node.put(key[at], upper)
                kid.path = kid.path[same:]
                upper.put(kid.path[0], kid)
                kid = upper
            node, at = kid, at + same


class Entry:
    """The conversations of a slice that have one key."""

    __slots__ = ("key", "seen", "follows", "ids")

    def __init__(self, key: bytes, before: bytes | None, after: bytes | None) -> None:
        self.key, self.ids = key, []
        # Starts that the slices before and after hold as well, in turns; -1 for none, not even the empty one.
        self.seen = -1 if before is None else len(commonprefix((key, before))) // WIDTH
        self.follows = -1 if after is None else len(commonprefix((key, after))) // WIDTH


def _name(key: bytes, depth: int) -> bytes:
    return hashlib.blake2b(key[: depth * WIDTH], digest_size=DIGEST).digest()


def tree_nodes(tree: RadixNode) -> Iterator[dict]:
    """The nodes of the tree at whole numbers of turns, as rows of ``NODE``.

    What lies below a node is summed up on the way back from its branches. ``new`` are the
    child nodes found since the last whole number of turns, and ``orphans`` the rows that still
    need their parent's smallest conversation.
    """
    waiting = [(tree, 0, False)]
    sums: list[list] = [[]]
    while waiting:
        node, at, done = waiting.pop()
        if not done:
            waiting.append((node, at, True))
            sums.append([])
            waiting.extend((kid, at + len(kid.path), False) for _, kid in node.branches())
            continue
        below, entry = sums.pop(), node.entry
        sample = entry or below[0][0]
        least = min([part[1] for part in below] + ([entry.ids[0]] if entry else []))
        convs = sum(part[2] for part in below) + (len(entry.ids) if entry else 0)
        saved, leaves, new = (sum(part[k] for part in below) for k in (3, 4, 5))
        orphans = [row for part in below for row in part[6]]
        top = at - len(node.path)
        for depth in range(at // WIDTH, -1, -1):
            if depth * WIDTH <= top and (depth or node is not tree):
                break
            ends = entry.ids if entry and depth * WIDTH == at else []
            listed = ",".join(map(str, ends))
            shared = depth <= max(sample.seen, sample.follows) or not depth
            if ends and not below and depth > sample.follows:
                leaves += 1
            first = depth > sample.seen
            words = int.from_bytes(sample.key[depth * WIDTH - 4 : depth * WIDTH]) if depth else 0
            saved += (convs - first) * words
            for row in orphans:
                if shared:
                    row["parent"] = _name(sample.key, depth)
                else:
                    row["parent_conv_id"] = least
                yield row
            row = {"conv_id": least, "depth": depth, "n_convs": convs, "n_children": new, "n_leaves": leaves, "saved_tokens": saved}
            if shared:
                row["node"] = _name(sample.key, depth)
                row |= {"ends": listed, "first_end": ends[0] if ends else None}
            else:
                row["ends_sha256"] = hashlib.sha256(listed.encode()).hexdigest()
            orphans, new = [row], int(first)
        if node is tree:
            yield from orphans
        else:
            sums[-1].append((sample, least, convs, saved, leaves, new, orphans))


def _slice_nodes(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Grow a tree from each slice's sorted keys and return its nodes."""

    def rows() -> Iterator[dict]:
        tree, last, borders, number = RadixNode(b""), None, {}, None
        for batch in batches:
            for part, kind, key, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if part != number:
                    if last:
                        yield from tree_nodes(tree)
                    tree, last, borders, number = RadixNode(b""), None, {}, part
                if kind < 2:
                    borders[kind] = key
                elif last and last.key == key:
                    if last.ids[-1] != conv_id:
                        last.ids.append(conv_id)
                else:
                    last = Entry(key, borders.get(0), borders.get(1))
                    last.ids.append(conv_id)
                    tree.insert(key, last)
        if last:
            yield from tree_nodes(tree)

    yield from _in_batches(rows(), schema)


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += 1 + len(row.get("ends") or "") // 100
        if size >= 1 << 14:
            yield pa.RecordBatch.from_pylist(some, schema)
            some, size = [], 0
    yield pa.RecordBatch.from_pylist(some, schema)


def _joined_nodes(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node, which follow one another in the order of their ids."""

    def rows() -> Iterator[dict]:
        whole, digest = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if whole is None or row["node"] != whole["node"]:
                    if whole:
                        yield whole | {"ends_sha256": digest.hexdigest()}
                    whole, digest, listed = row | {"ends": None}, hashlib.sha256(), False
                else:
                    whole["conv_id"] = min(whole["conv_id"], row["conv_id"])
                    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                        whole[name] += row[name]
                if row["ends"]:
                    digest.update(("," * listed + row["ends"]).encode())
                    listed = True
        if whole:
            yield whole | {"ends_sha256": digest.hexdigest()}

    yield from _in_batches(rows(), schema)


def turn_key(turns: Column | str) -> Column:
    """The ids of an array of turns (``role``, ``text``) one after another; null role and text are empty."""

    def turn_id(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        digest = F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)
        words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0")
        return F.concat(F.substring(digest, 1, 2 * DIGEST), words)

    return F.unhex(F.array_join(F.transform(turns, turn_id), ""))


def _border_keys(sliced: DataFrame) -> DataFrame:
    """For each slice the last key before it (kind 0) and the first one after it (kind 1)."""
    ends = sliced.groupBy("slice").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    order = Window.orderBy("slice")  # one row for each slice
    before, after = F.lag("last").over(order), F.lead("first").over(order)
    borders = ends.select("slice", F.array(before, after).alias("keys"))
    borders = borders.select("slice", F.posexplode("keys").alias("kind", "key"), F.lit(None).cast("long").alias("conv_id"))
    return borders.where("key IS NOT NULL")


def prefix_nodes(conversations: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with ``role`` and ``text`` in their order. A node's
    members are the conversations that begin with its turns. Returns ``conv_id`` (the smallest member), which with
    ``depth`` (turns) identifies the node, ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes from here on), ``saved_tokens`` (words that need no second reading if
    each node from here on is read once) and ``ends_sha256`` (a digest of the ids of the members that end
    here, in order and joined by commas).

    Null role and text are empty, null turns are no turns, and so is a null array. Repeated rows count once, rows without a
    ``conv_id`` not at all, and other columns are ignored. An empty table gives no rows. A text may be
    of any length, since only its digest goes on.
    """
    spark = conversations.sparkSession
    key = F.coalesce(turn_key(F.filter("turns", lambda turn: turn.isNotNull())), F.lit(b""))
    keys = materialize(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), key.alias("key")), "turn-keys")
    slices = max(ceil(keys.count() / slice_size), int(spark.conf.get("spark.sql.shuffle.partitions")))
    # The ids are part of the order, so that a conversation with very many copies is cut as well.
    sliced = keys.repartitionByRange(slices, "key", "conv_id").withColumn("slice", F.spark_partition_id())
    sliced = materialize(sliced.select("slice", F.lit(2).alias("kind"), "key", "conv_id"), "sorted-turn-keys")
    rows = sliced.union(_border_keys(sliced))
    schema = StructType.fromDDL(NODE)
    arrow = to_arrow_schema(schema)
    nodes = (
        rows.repartition(slices, "slice")
        .sortWithinPartitions("slice", "kind", "key", "conv_id")
        .mapInArrow(lambda batches: _slice_nodes(batches, arrow), schema)
    )
    nodes = materialize(nodes, "prefix-nodes")
    shared = (
        nodes.where("node IS NOT NULL")
        .repartition("node")
        .sortWithinPartitions("node", F.asc_nulls_first("first_end"))
        .mapInArrow(lambda batches: _joined_nodes(batches, arrow), schema)
    )
    shared = materialize(shared, "shared-prefix-nodes")

    # Very many nodes can have one parent, so they are dealt to several copies of its name.
    names = shared.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("named"), F.explode(F.sequence(F.lit(0), F.lit(31))).alias("copy")
    )
    found = nodes.where("node IS NULL").unionByName(shared)
    found = found.withColumn("copy", F.pmod(F.xxhash64("conv_id", "depth"), F.lit(32)).cast("int"))
    return found.join(names, ["parent", "copy"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "named").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
