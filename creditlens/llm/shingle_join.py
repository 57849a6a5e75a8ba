"""Finds documents whose sets of word shingles are nearly equal, and groups them.

Two documents link when the Jaccard similarity of their sets of five-word shingles
is at least 0.8. The join is exact and filters by prefixes:

1. Shingles are ordered by frequency, rarest first, as a table of counters tells.
   A document can miss only a few shingles of a partner, so it need be indexed
   only under the first few in this order.
2. A frequent shingle would put very many documents under one key. Such shingles are
   indexed in combinations of two, for which the prefix is a little longer. They
   are dealt into subclasses by hash, and only shingles of one subclass combine,
   so the number of combinations stays in proportion to the document.
3. In each bucket every document is compared with one hub, the document with most
   frequent shingles. After that, only documents that are not yet in the hub's group
   are compared with the others. A group of near copies costs as many comparisons as
   it has members, not as many as it has pairs, and no link between groups is lost.

Documents with equal sets form a class, which is indexed and compared once. A class also has
a few hundred marks, one for each part of the hash space: whether it holds an odd number of shingles
there. Sets whose marks differ more often than near copies can differ are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.text_batches import WordHasher, mix, run_hashes, text_slices
from creditlens.operators.components import connected_components
from creditlens.session import materialize
from creditlens.sources import read_table

SHINGLE_WORDS = 5
PERCENT = 80
SLOTS = 1 << 20
"""Counters of the frequency table, 4 MB whatever the corpus. More give a sharper order."""

MARKS = 8
"""64-bit words of marks. More reject longer texts without a comparison."""

PORTION = 1 << 18
"""Shingles that a task holds before it passes them on."""

_BLOCK = 1 << 15
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(
    batch: pa.RecordBatch, hasher: WordHasher, words: int
) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    """The id and the sorted set of shingle hashes of each row (``doc_id``, ``text``)."""
    for part in text_slices(batch, "text"):
        hashes, first = hasher.words(part)
        for row, doc_id in enumerate(part.rows.column(0)):
            own = hashes[first[row] : first[row + 1]]
            yield doc_id, np.unique(run_hashes(own, min(words, max(len(own), 1))))


def in_portions(
    sets: Iterator[tuple[pa.Scalar, np.ndarray]],
) -> Iterator[list[tuple[pa.Scalar, np.ndarray]]]:
    """``sets`` in lists of about ``PORTION`` shingles, which tasks send on one at a time."""
    some, held = [], 0
    for doc_id, shingles in sets:
        some.append((doc_id, shingles))
        held += len(shingles)
        if held >= PORTION:
            yield some
            some, held = [], 0
    if some:
        yield some


def class_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a set of shingles."""
    with np.errstate(over="ignore"):
        total = mix(shingles + _PRIME).sum(dtype=np.uint64) + np.uint64(len(shingles))
        return int(mix(np.array([total]))[0].view(np.int64))


def marks_of(shingles: np.ndarray) -> np.ndarray:
    """For each part of the hash space, whether an odd number of the shingles lies there, as bits."""
    part = (shingles % np.uint64(MARKS * 64)).astype(np.int64)
    return np.packbits(np.bincount(part, minlength=MARKS * 64) & 1).view(np.int64)


def _alike(marks: str, other: str, n: str, other_n: str, percent: int) -> str:
    """Whether two sets can reach ``percent``: every mark that differs is a shingle that only one of them has."""
    differ = " + ".join(f"bit_count({marks}[{k}] ^ {other}[{k}])" for k in range(MARKS))
    return f"{100 + percent} * ({differ}) <= {100 - percent} * ({n} + {other_n})"


def _block(block: int, salt: int, counts: np.ndarray) -> pa.RecordBatch:
    columns = pa.array([block], pa.int32()), pa.array([salt], pa.int32()), pa.array([counts.tobytes()])
    return pa.RecordBatch.from_arrays(list(columns), ["block", "salt", "counts"])


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counters of equal blocks."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, data in zip(batch.column(0).to_pylist(), batch.column(2)):
            counts = np.frombuffer(data.as_buffer(), np.int64)
            sums[block] = sums[block] + counts if block in sums else counts.copy()
    for block, counts in sums.items():
        yield _block(block, 0, counts)


def shingle_counters(docs: DataFrame, words: int = SHINGLE_WORDS, slots: int = SLOTS) -> np.ndarray:
    """How many documents hold a shingle of each slot; a shingle's slot is its hash modulo ``slots``."""
    schema = "block int, salt int, counts binary"
    size = min(_BLOCK, slots)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), np.zeros(slots, np.int64)
        for batch in batches:
            for some in in_portions(shingle_sets(batch, hasher, words)):
                found = np.concatenate([shingles for _, shingles in some])
                counts += np.bincount(found % np.uint64(slots), minlength=slots)
        salt = TaskContext.get().partitionId() % 64
        for block, start in enumerate(range(0, slots, size)):
            yield _block(block, salt, counts[start : start + size])

    blocks = docs.select("doc_id", "text").mapInArrow(count, schema)
    for keys in (("block", "salt"), ("block",)):  # in two steps, so that no task reads all of a block
        blocks = blocks.repartition(*keys).mapInArrow(_sum_blocks, schema)
    total = np.zeros(slots, np.int64)
    for row in blocks.toLocalIterator():
        total[row.block * size :][:size] += np.frombuffer(row.counts, np.int64)
    return total


def frequent_from(counters: np.ndarray) -> int:
    """The count from which a slot's shingle is frequent: well above what chance gives a slot."""
    mean = float(counters.mean())
    return int(mean + 8 * mean**0.5 + 16)


def index_keys(
    shingles: np.ndarray, counters: np.ndarray, frequent: int, percent: int = PERCENT
) -> tuple[np.ndarray, np.ndarray]:
    """The rare shingles and the combinations of frequent ones under which a set is indexed.

    Any two sets that reach ``percent`` without being equal have a key in common.
    """
    n = len(shingles)
    cover = n + (-percent * n // 100) + 1  # one more than the shingles that a partner may lack
    counts = counters[(shingles % np.uint64(len(counters))).astype(np.int64)]
    order = np.argsort(counts, kind="stable")
    rare = int(np.count_nonzero(counts < frequent))
    if rare >= cover:
        return shingles[order[:cover]], shingles[:0]
    common, found = shingles[order[rare:]], []
    # Sizes of partners differ by a factor of 100 / percent at most: they share one of these levels.
    for level in {n.bit_length(), (100 * n // percent).bit_length()}:
        classes = max(1, (1 << level - 1) // 8)
        of = ((common >> np.uint64(32)) % np.uint64(classes)).astype(np.int64)
        new = np.zeros(len(of), bool)
        new[np.unique(of, return_index=True)[1]] = True
        # The first shingle of a subclass makes no combination, so it covers nothing.
        end = int(np.searchsorted(np.cumsum(~new), cover - rare)) + 1
        by = np.argsort(of[:end], kind="stable")
        of, own = of[by], common[by]
        for step in range(1, end):
            same = of[step:] == of[:-step]
            if not same.any():
                break
            first, second = own[:-step][same], own[step:][same]
            found.append(mix((first * _PRIME + second) * _PRIME + np.uint64(level)))
    return shingles[order[:rare]], np.unique(np.concatenate(found)) if found else common[:0]


def _may_link(n: str, before: str, other_n: str, other_before: str, percent: int) -> str:
    """Whether two sets can still share enough, given how many shingles precede the common key."""
    enough = f"{percent} * ({n} + {other_n})"
    return f"{100 + percent} * least({n} - {before}, {other_n} - {other_before}) >= {enough}"


def link_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) that near copies connect.

    Returns ``doc_id``, ``n_shingles`` (the size of the document's set) and
    ``component_id``, the smallest ``doc_id`` reachable by links, for each row.

    Words end at ASCII white space, and A-Z count as a-z. A text of fewer words than a
    shingle is one shingle. A text without words, or null, has an empty set and links
    with nothing. Repeated rows are copies and link. A null ``doc_id`` is never the
    smallest. An empty table gives no rows, and other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    counters = shingle_counters(docs, words)
    frequent, shared_counters = frequent_from(counters), spark.sparkContext.broadcast(counters)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counters = WordHasher(), shared_counters.value
        portions = (some for batch in batches for some in in_portions(shingle_sets(batch, hasher, words)))
        for portion in portions:
            rows = []
            for doc_id, shingles in portion:
                row = [doc_id.as_py(), len(shingles), None, None, [], []]
                if len(shingles):
                    rare, combined = index_keys(shingles, counters, frequent, percent)
                    row[2:] = class_key(shingles), marks_of(shingles), rare.view(np.int64), combined.view(np.int64)
                rows.append(row)
            columns, many = list(zip(*rows)), pa.list_(pa.int64())
            kinds = pa.int64(), pa.int64(), pa.int64(), many, many, many
            names = ["doc_id", "n", "node", "marks", "rare", "combined"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "doc_id long, n long, node long, marks array<long>, rare array<long>, combined array<long>"
    indexed = materialize(docs.mapInArrow(index, schema), "indexed")
    by_class = indexed.where("node is not null").groupBy("node")
    classes = by_class.agg(F.first("n").alias("n"), F.first("marks").alias("marks"), F.min("doc_id").alias("doc_id"))
    classes = materialize(classes, "classes")
    keyed = by_class.agg(*(F.first(c).alias(c) for c in ("n", "rare", "combined")))

    # A key of a rare shingle has few classes, so a window finds the hub. Any number may share a
    # combination; there an aggregate finds it, and the join can split a large bucket.
    rare = keyed.select("node", "n", F.posexplode("rare").alias("before", "key"))
    hub = "struct(before, node, n)"
    rare = rare.withColumn("hub", F.expr(f"min({hub}) over (partition by key)"))
    combined = keyed.select("node", "n", F.size("rare").alias("before"), F.explode("combined").alias("key"))
    hubs = combined.groupBy("key").agg(F.expr(f"min({hub})").alias("hub"), F.max("node").alias("last"), F.min("node").alias("first"))
    combined = combined.join(hubs.where("first != last").select("key", "hub"), "key")
    columns = "key", "node", "n", "before", "hub"
    members = materialize(
        rare.where("node != hub.node").select(*columns).union(combined.select(*columns)), "members"
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        portions = (some for batch in batches for some in in_portions(shingle_sets(batch, hasher, words)))
        for portion in portions:
            found = [s for _, s in portion if len(s)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([class_key(s) for s in found], pa.int64()),
                    pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                ],
                ["node", "shingles"],
            )

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (``a``, ``b``) whose sets reach ``percent``."""
        one, other = (classes.select(F.col("node").alias(c), F.struct("n", "marks").alias(f"of_{c}")) for c in "ab")
        alike = _alike("of_a.marks", "of_b.marks", "of_a.n", "of_b.n", percent)
        pairs = materialize(pairs.join(one, "a").join(other, "b").where(alike).select("a", "b"), "pairs")
        # Written, so that Spark knows how few they are before it decides whether to shuffle the texts.
        used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        ids = materialize(used.join(classes, "node").select("doc_id"), "ids")
        texts = docs.join(ids, "doc_id", "left_semi")
        compared = materialize(texts.mapInArrow(sets, "node long, shingles array<long>"), "sets")
        one, other = (compared.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
        pairs = pairs.join(other, "b").join(one, "a").withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
        enough = F.col("shared") * (100 + percent) >= percent * (F.size("of_a") + F.size("of_b"))
        return materialize(pairs.where(enough).select("a", "b"), "links")

    near = _may_link("n", "before", "hub.n", "hub.before", percent)
    pairs = members.where(f"node != hub.node and {near}")
    links = linked(pairs.select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct())
    groups = connected_components(links)

    # What is left: documents outside their hub's group, with the bucket's documents of other groups.
    def grouped(rows: DataFrame, node: str, name: str) -> DataFrame:
        of = groups.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
        joined = rows.join(of, F.col(node) == F.col("_node"), "left")
        return joined.withColumn(name, F.coalesce("_component", node)).drop("_node", "_component")

    members = grouped(members.withColumn("hub_node", F.col("hub.node")), "node", "group")
    members = grouped(members, "hub_node", "hub_group").where("node != hub_node").drop("hub")
    members = materialize(members, "grouped")
    outside = members.where("group != hub_group")
    marks = classes.select("node", "marks")
    others = members.join(outside.select("key").distinct(), "key", "left_semi").join(marks, "node").alias("y")
    outside = outside.join(marks, "node").alias("x")
    near = _may_link("x.n", "x.before", "y.n", "y.before", percent)
    alike = _alike("x.marks", "y.marks", "x.n", "y.n", percent)
    pairs = outside.join(others, F.expr(f"x.key = y.key and x.group != y.group and {near} and {alike}"))
    pairs = pairs.selectExpr("least(x.node, y.node) a", "greatest(x.node, y.node) b").distinct()
    groups = connected_components(links.union(linked(pairs)))

    of_class = classes.select("node", "doc_id").join(groups, "node", "left")
    of_class = of_class.withColumn("component", F.coalesce("component", "node"))
    least = of_class.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = of_class.join(least, "component").select("node", "component_id")
    return indexed.join(of_class, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have the smallest ``doc_id`` of their group, with all columns.

    Of rows with the same ``doc_id`` one stays. Rows without an id can't be told apart by it and all stay.
    """
    known = docs.where("doc_id is not null")
    groups = materialize(link_documents(known), "groups")
    ids = groups.groupBy("doc_id").agg(F.count_if(F.expr("doc_id = component_id")).alias("first"))
    ids = materialize(ids, "ids_of_groups")
    # Fewer documents go than stay. They are written, so that Spark knows how few before it decides whether to shuffle the texts.
    gone = materialize(ids.where("first = 0").select("doc_id"), "gone")
    kept = known.join(gone, "doc_id", "left_anti")
    if not ids.where("first > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group every document of the dataset with its near copies."""
    return link_documents(read_table(spark, table_dir, "documents"))
