"""Nearest neighbours against distances to all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from creditlens.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, queries, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    data = np.array([vector for _, vector in rows], np.float32).astype(float)
    out = {}
    for query in queries:
        distances = np.sqrt(((data - data[ids == query][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distances)) if ids[i] != query][:k]
        out[query] = [(int(ids[i]), float(distances[i])) for i in order]
    return out


def search(spark, rows, queries, **options):
    frame = spark.createDataFrame([(*row, "") for row in rows], SCHEMA)
    got = {}
    for row in nearest_vectors(frame.where(frame.vec_id.isin(queries)), frame, **options).collect():
        got.setdefault(row.query_id, {})[row.rank] = row.vec_id, row.score
    return {query: [found[rank] for rank in range(1, len(found) + 1)] for query, found in got.items()}


def test_recall_on_unstructured_and_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    clustered = rng.normal(size=(20, 16))[rng.integers(0, 20, 1500)] * 4 + rng.normal(size=(1500, 16))
    data = np.concatenate([rng.normal(size=(1500, 16)), clustered]).astype(np.float32)
    rows = [(k, row.tolist()) for k, row in enumerate(data)]
    queries = list(range(0, 3000, 50))
    got, expected = search(spark, rows, queries, cell=32), brute_force(rows, queries, 10)
    hits = [len(set(got[q]) & set(expected[q])) for q in queries]
    assert all(len(got[q]) == 10 for q in queries)
    assert np.mean(hits) / 10 >= 0.9


def test_many_equal_vectors_ties_and_vectors_that_take_no_part(spark):
    rows = [(k, [1.0, 0.0]) for k in range(100, 0, -1)] + [(200 + k, [float(k), 1.0]) for k in range(30)]
    odd = [(301, None), (302, [0.0, 0.0]), (303, [None, 1.0]), (304, [float("nan"), 1.0]), (305, [float("inf"), 1.0]), (306, []), (307, [1.0])]
    queries = [1, 7, 50, 205, 301, 302, 306, 307]
    got = search(spark, rows + odd + rows[:3], queries, recall=1.0)
    assert got == brute_force(rows, [1, 7, 50, 205], 10)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(5, [1.0, 2.0])], [(5, [1.0, 2.0]), (6, [2.0, 1.0])]])
def test_few_vectors(spark, rows):
    expected = {5: [(6, 2**0.5)]} if len(rows) == 2 else {}
    assert search(spark, rows, [1, 5]) == expected
