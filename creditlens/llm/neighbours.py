"""Finds the nearest vectors of many queries with a forest of random-projection trees.

Each inner node of a tree splits its vectors along the line between two groups that grow
around random ones. A query walks all trees at once: one priority queue holds the branches
not yet taken, nearest boundary first, until it has collected enough cells. The vectors of those
cells are candidates, and their exact distances give the result.

The forest is fitted on a bounded sample. The same sample tells how many cells a query must
visit: its true neighbours there are known, and so is the cell in which each is found.
Vectors without any structure need a large share of all cells, clustered ones few.

Every vector is put into its cell of each tree, and the cells are compared with their queries in
parallel. A vector that occurs very often would fill its cells, so of equal vectors only
those that can appear in a result are indexed, and equal queries are searched once.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.session import materialize
from creditlens.sources import read_table

NEIGHBOURS = 10
TREES = 4
SAMPLE = 1 << 16
"""Vectors that the forest is fitted on at most."""

CELL = 512
"""Vectors of the sample that share a cell at most."""

RECALL = 0.95
"""Share of the true neighbours in the sample that the cells visited must hold."""

BLOCK = 1 << 14
"""About how many vectors or queries of a cell one task compares at a time."""


@dataclass
class Forest:
    """All trees in common arrays. Node k splits by ``normals[k] @ x > offsets[k]``.

    ``children[k]`` are its lower and upper side: a node, or cell c as ``-1 - c``.
    """

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each vector in each tree."""
        at = np.tile(np.array(self.roots), (len(x), 1))
        while (inner := at >= 0).any():
            row, tree = np.nonzero(inner)
            node = at[row, tree]
            upper = np.einsum("ij,ij->i", self.normals[node], x[row]) > self.offsets[node]
            at[row, tree] = self.children[node, upper.astype(int)]
        return -1 - at

    def search(self, query: np.ndarray, cells: int) -> list[int]:
        """The ``cells`` cells whose boundaries are nearest to ``query``, of all trees together."""
        margins = (self.normals @ query - self.offsets).tolist()
        queue = [(-np.inf, root) for root in self.roots]
        heapq.heapify(queue)
        found: list[int] = []
        while queue and len(found) < cells:
            far, node = heapq.heappop(queue)
            while node >= 0:
                margin, (lower, upper) = margins[node], self.children[node]
                near, other = (upper, lower) if margin > 0 else (lower, upper)
                heapq.heappush(queue, (max(far, abs(margin)), int(other)))
                node = int(near)
            found.append(-1 - node)
        return found


def _between_groups(some: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """The line through the centres of two groups of vectors, and where halfway lies on it.

    The groups grow around two vectors drawn at random.
    """
    centres = some[rng.choice(len(some), 2, replace=False)]
    for _ in range(5):
        normal = centres[1] - centres[0]
        upper = some @ normal > centres.mean(axis=0) @ normal
        if upper.all() or not upper.any():
            break
        centres = np.stack([some[~upper].mean(axis=0), some[upper].mean(axis=0)])
    normal = centres[1] - centres[0]
    normal = normal / max(np.linalg.norm(normal), 1e-300)
    return normal, float(centres.mean(axis=0) @ normal)


def fit_forest(sample: np.ndarray, trees: int = TREES, cell: int = CELL, seed: int = 0) -> Forest:
    """Split ``sample`` at medians until no cell holds more than ``cell`` vectors that can be told apart."""
    rng = np.random.default_rng(seed)
    normals, offsets, children, cells = [], [], [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal cells
        for _ in range(3 if len(rows) > cell else 0):
            normal, middle = _between_groups(sample[rng.choice(rows, min(len(rows), 512), replace=False)], rng)
            heights = sample[rows] @ normal
            upper = heights > middle
            if min(upper.sum(), len(rows) - upper.sum()) < len(rows) / 50:
                middle = np.median(heights)
                upper = heights > middle
            if upper.any():
                node = len(normals)
                normals.append(normal)
                offsets.append(middle)
                children.append((0, 0))
                children[node] = grow(rows[~upper]), grow(rows[upper])
                return node
        cells += 1
        return -cells

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    width = sample.shape[1]
    return Forest(
        np.array(normals).reshape(-1, width), np.array(offsets), np.array(children, int).reshape(-1, 2), roots
    )


def cells_needed(forest: Forest, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
    """How many cells a query must visit to meet ``recall`` of its ``k`` nearest in ``sample``."""
    cells, squares = forest.cells(sample), (sample**2).sum(axis=1)
    total, seen = int(cells.max()) + 1, []
    for row in np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int):
        distances = squares - 2 * sample @ sample[row]
        distances[row] = np.inf
        nearest = np.argsort(distances)[: min(k, len(sample) - 1)]
        turn = np.empty(total, int)
        turn[forest.search(sample[row], total)] = np.arange(1, total + 1)
        seen.extend(turn[cells[nearest]].min(axis=1))
    return int(np.quantile(seen, recall, method="higher")) if seen else 1


def usable(vector: Column | str) -> Column:
    """Whether a vector has components, all of them finite numbers and not all 0."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest_in_cell(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """The ``k`` points nearest to each query of a cell, and more where distances are equal to the last."""
    if not len(queries) or not len(points):
        return pa.table({"query": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    width = len(queries["vector"][0])
    q, p = _matrix(queries["vector"], width), _matrix(points["vector"], width)
    size, found = (p**2).sum(axis=1), []
    for first in range(0, len(q), 256):
        own = q[first : first + 256]
        rough = size - 2 * own @ p.T + (own**2).sum(axis=1)[:, None]
        last = np.partition(rough, min(k, len(p)) - 1, axis=1)[:, min(k, len(p)) - 1]
        error = 1e-12 * (size.max() + (own**2).sum(axis=1))
        query, point = np.nonzero(rough <= (last + error)[:, None])
        found.append((query + first, point, np.sqrt(((own[query] - p[point]) ** 2).sum(axis=1))))
    query, point, score = (np.concatenate(column) for column in zip(*found))
    return pa.table(
        {"query": queries["query"].take(pa.array(query)), "vec_id": points["vec_id"].take(pa.array(point)), "score": score}
    )


def nearest_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = RECALL,
    trees: int = TREES,
    cell: int = CELL,
    sample: int = SAMPLE,
) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``embedding``, and a query is never its own neighbour. Equal
    distances go to the smaller ``vec_id``. Repeated rows count once. Vectors that are
    null, empty, 0 or not finite take no part, nor do those of another length than most.
    If there are fewer than ``k`` other vectors, all are returned; empty tables give no rows.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>").alias("vector")
    vectors = vectors.where(usable("embedding")).select("vec_id", vector)
    queries = queries.where(usable("embedding")).select("vec_id", vector).distinct()
    lengths = vectors.groupBy(F.size("vector").alias("width")).count()
    common = lengths.orderBy(F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    width, total = common
    same = F.size("vector") == width

    # A result holds k vectors and perhaps the query itself, so no more of equal vectors can appear.
    among_equal = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = vectors.where(same).distinct().withColumn("n", among_equal).where(F.col("n") <= k + 1)
    points = materialize(points.select("vec_id", "vector"), "vectors")
    lot = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, sample / total) * (1 << 30))
    rows = points.where(lot).select("vector").toArrow() if total > sample else points.select("vector").toArrow()
    known = _matrix(rows["vector"], width)
    forest = fit_forest(known, trees, cell)
    visits = cells_needed(forest, known, k, recall)
    tree = spark.sparkContext.broadcast((forest.normals, forest.offsets, forest.children, forest.roots))

    @F.arrow_udf("array<int>")
    def cells_of(column: pa.Array) -> pa.Array:
        cells = Forest(*tree.value).cells(_matrix(pa.chunked_array([column]), width))
        return pa.array(list(cells.astype(np.int32)), pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def cells_near(column: pa.Array) -> pa.Array:
        search, rows = Forest(*tree.value).search, _matrix(pa.chunked_array([column]), width)
        return pa.array([search(row, visits) for row in rows], pa.list_(pa.int32()))

    # Large cells are cut into blocks of vectors and of queries, and each pair of blocks is compared.
    searched = materialize(
        queries.where(same).groupBy("vector").agg(F.min("vec_id").alias("query")), "queries"
    )
    n_cells = len(forest.normals) + trees
    point_blocks = ceil(total * trees / n_cells / BLOCK)
    query_blocks = ceil(searched.count() * visits / n_cells / BLOCK)

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def block(of: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(blocks)).cast("int")

    placed = points.select("vec_id", "vector", F.explode(cells_of("vector")).alias("cell"))
    placed = placed.withColumn("p", block("vec_id", point_blocks)).withColumn("q", every(query_blocks))
    asked = searched.select("query", "vector", F.explode(cells_near("vector")).alias("cell"))
    asked = asked.withColumn("q", block("query", query_blocks)).withColumn("p", every(point_blocks))
    by = "cell", "p", "q"
    found = (
        asked.groupBy(*by)
        .cogroup(placed.groupBy(*by))
        .applyInArrow(lambda a, b: nearest_in_cell(a, b, k + 1), "query long, vec_id long, score double")
    )
    best = found.groupBy("query", "vec_id").agg(F.min("score").alias("score")).groupBy("query")
    best = best.agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("found"))
    best = searched.join(best, "query").select("vector", F.slice("found", 1, k + 1).alias("found"))

    others = F.filter("found", lambda x: x["vec_id"] != F.col("query_id"))
    return (
        queries.select(F.col("vec_id").alias("query_id"), "vector")
        .join(best, "vector")
        .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("place", "near"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score")
    )


def embedding_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors of the dataset."""
    vectors = read_table(spark, table_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors)
