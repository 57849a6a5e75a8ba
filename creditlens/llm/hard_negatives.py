"""Mines hard negatives: vectors of other labels that score almost as high as an anchor's positives.

All scores are exact inner products of whole numbers, found without multiplying, in the way of the Four
Russians. The components of an anchor are taken in groups of eight, and a table holds the sum of
each of the 256 subsets of a group. The bits of the candidates' components are packed into one byte for
each group and each binary digit. Such a byte picks its sum from the table, and the sums of all
digits are shifted and added up to the score.

Anchors and candidates are cut into blocks, and every pair of blocks is scored in a task of its own. Each task
passes on only what can be in the result, so a label with very many vectors is split like the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import materialize

SCALE = 256
"""A component x becomes the whole number floor(SCALE * x)."""

POSITIVES = 5
NEGATIVES = 10
BAND = (30, 90)
"""Per cent of its positive's score that a negative's score must have, at least and at most."""

BLOCK = 1 << 13
"""About how many anchors or candidates of a block one task scores."""

ANCHORS = 64
"""Anchors whose tables are used at a time, so that they stay in the processor's cache."""

LARGEST = 1 << 26
"""Whole numbers of a component lie below this, so that scores are exact."""

FOUND = "anchor_id long, positive_id long, vec_id long, score long, positive_score long"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components the sums of all subsets: [group, byte, anchor]."""
    width = -(-anchors.shape[1] // 8) * 8
    parts = np.zeros((width, len(anchors)), anchors.dtype)
    parts[: anchors.shape[1]] = anchors.T
    tables = np.zeros((width // 8, 1, len(anchors)), anchors.dtype)
    for place in range(7, -1, -1):  # the first component is the highest bit of a byte
        tables = np.concatenate([tables, tables + parts[place::8, None]], axis=1)
    return tables


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """The binary digits of the components in two's complement, eight to a byte: [digit, group, vector]."""
    highest = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0)))
    digits = range(highest.bit_length() + 1)
    planes = [np.packbits((vectors >> digit & 1).astype(np.uint8), axis=1).T for digit in digits]
    return np.ascontiguousarray(planes)


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The inner product of each vector with each anchor."""
    total = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    sums = np.empty_like(total)
    for digit in range(len(planes) - 1, -1, -1):
        total <<= 1
        for table, places in zip(tables, planes[digit]):
            total += np.take(table, places, axis=0, out=sums)
        if digit == len(planes) - 1:  # the sign's digit counts negative
            np.negative(total, out=total)
    return total


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _ranked(
    anchors: pa.Table, vectors: pa.Table, same_label: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor its number, and the scores and ids of the vectors that have, or don't have, its label.

    The highest scores come first, equal ones by ``vec_id``.
    """
    if not len(anchors) or not len(vectors):
        return
    vectors = vectors.sort_by("vec_id")
    points, labels, ids = _matrix(vectors["vector"]), vectors["label"].to_numpy(), vectors["vec_id"].to_numpy()
    own, own_labels, own_ids = _matrix(anchors["vector"]), anchors["label"].to_numpy(), anchors["vec_id"].to_numpy()
    largest = max(1, int(np.abs(own).max())) * max(1, int(np.abs(points).max())) * own.shape[1]
    own = own.astype(np.int32 if largest < 1 << 30 else np.int64)
    planes, n = bit_planes(points), len(points)
    for first in range(0, len(own), ANCHORS):
        found = scores(subset_sums(own[first : first + ANCHORS]), planes).T
        for number, row in enumerate(found, first):
            fits = (labels == own_labels[number]) == same_label
            if same_label:
                fits &= ids != own_ids[number]
            places = np.flatnonzero(fits)
            # One sort of whole numbers orders by score and then by place.
            order = np.sort(places - row[places].astype(np.int64) * n) if largest < (1 << 62) // n else None
            if order is None:
                places = places[np.lexsort((places, -row[places].astype(np.int64)))]
            else:
                places = order % n
            yield number, row[places].astype(np.int64), ids[places]


def _table(rows: list[tuple]) -> pa.Table:
    names = [field.split()[0] for field in FOUND.split(", ")]
    columns = [np.concatenate(column) for column in zip(*rows)] if rows else [np.empty(0, np.int64)] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})


def block_positives(anchors: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` vectors of a block with each anchor's label and the highest scores."""
    found = []
    for number, score, ids in _ranked(anchors, vectors, True):
        near = ids[:k]
        found.append((np.full(len(near), anchors["vec_id"][number].as_py()), near, near, score[:k], score[:k]))
    return _table(found)


def block_negatives(anchors: pa.Table, vectors: pa.Table, k: int, band: tuple[int, int]) -> pa.Table:
    """For each anchor and positive the first ``k`` vectors of a block with another label and a score within the band."""
    found = []
    for number, score, ids in _ranked(anchors, vectors, False):
        rising = -score
        for positive in anchors["positives"][number].as_py():
            goal = positive["score"]
            first = np.searchsorted(rising, -(band[1] * goal // 100))
            last = np.searchsorted(rising, (-band[0] * goal) // 100, side="right")
            near = ids[first : min(last, first + k)]
            same = [np.full(len(near), x) for x in (anchors["vec_id"][number].as_py(), positive["vec_id"], goal)]
            found.append((same[0], same[1], near, score[first : first + len(near)], same[2]))
    return _table(found)


def _in_blocks(
    anchors: DataFrame, vectors: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], by: tuple[str, ...] = ()
) -> DataFrame:
    """Apply ``task`` to every pair of a block of anchors and one of vectors that agree in the columns ``by``."""
    blocks = [ceil(table.count() / BLOCK) or 1 for table in (anchors, vectors)]
    anchors = anchors.toDF(*anchors.columns)  # both tables may come from one

    def own(number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks[number])).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks[number] - 1)))

    left = anchors.withColumn("a", own(0)).withColumn("v", every(1)).groupBy(*by, "a", "v")
    right = vectors.withColumn("v", own(1)).withColumn("a", every(0)).groupBy(*by, "a", "v")
    return left.cogroup(right).applyInArrow(task, FOUND)


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """The vectors that take part, with whole numbers as components: ``vec_id``, ``label``, ``vector``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where(F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    return usable.select("vec_id", F.col("label").cast("long"), whole.alias("vector")).distinct()


def hard_negatives(
    anchors: Column,
    vectors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band: tuple[int, int] = BAND,
) -> DataFrame:
    """The hard negatives of every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``, and ``anchors`` is the condition for those that are anchors.
    An anchor's positives are the vectors of its label with the highest inner products. Negatives have
    another label and a score within ``band`` per cent of the positive's. Equal scores go by ``vec_id``.

    A vector takes no part if its label, itself or one of its components is null or not finite, if it is empty, or if
    it is shorter or longer than most. Repeated rows count once, other columns are ignored, and an
    empty table gives no rows. Components too large for exact scores are an error.
    """
    vectors = materialize(whole_vectors(vectors), "whole-vectors")
    common = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    vectors = vectors.where(F.size("vector") == (common["width"] if common else 0))
    largest = vectors.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    if (largest or 0) >= LARGEST:
        raise ValueError(f"vector components must lie within ±{LARGEST // SCALE}")
    asked = vectors.where(anchors)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = _in_blocks(asked, vectors, lambda a, v: block_positives(a, v, positives), ("label",))
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asked = materialize(asked.join(near, "vec_id"), "anchors")

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    hard = _in_blocks(asked, vectors, lambda a, v: block_negatives(a, v, negatives, band))
    return (
        hard.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
