"""Mixing sources: targets, balanced rates and whole copies."""

from __future__ import annotations

import numpy as np
import pytest

from creditlens.llm.mixing import balanced_rates, capped_targets, mix_sources, whole_copies

SCHEMA = "doc_id long, source string, text string, target string, rate int"


def shares(tokens, weights, limit=3):
    """Share out all tokens by weight, one capped source after another."""
    targets, free = {}, set(tokens)
    while free:
        rest = sum(tokens.values()) - sum(targets.values())
        part = {k: rest * weights[k] / sum(weights[j] for j in free) for k in free}
        over = {k for k in free if part[k] > limit * tokens[k]}
        if not over:
            return targets | part
        targets |= {k: limit * tokens[k] for k in over}
        free -= over
    return targets


def test_targets_pass_on_what_a_source_cannot_take(spark):
    tokens = {"a": 1000, "b": 10, "c": 300, "d": 0, "e": 5, "f": 4000}
    weights = dict(zip(tokens, (5, 2, 1, 5, 2, 1)))
    frame = spark.createDataFrame([(k, tokens[k], weights[k]) for k in tokens], "source string, tokens long, weight int")
    found = {row.source: row.target for row in capped_targets(frame).collect()}
    assert found == pytest.approx(shares(tokens, weights))
    assert capped_targets(frame.limit(0)).collect() == []


def test_rates_of_two_groupings_equal_scaling_by_turns(spark):
    rng = np.random.default_rng(1)
    tokens = rng.integers(50, 500, (4, 3))
    rows, columns = tokens.sum(axis=1) * np.array([0.6, 1.3, 1.0, 0.9]), np.array([1.0, 1.0, 1.0])
    columns = tokens.sum(axis=0) * rows.sum() / tokens.sum() * columns
    expected = tokens.astype(float)
    for _ in range(500):
        expected *= (rows / expected.sum(axis=1))[:, None]
        expected *= columns / expected.sum(axis=0)
    cells = [(i, j, int(tokens[i, j])) for i in range(4) for j in range(3)]
    targets = {
        "source": spark.createDataFrame([(i, float(x)) for i, x in enumerate(rows)], "source int, target double"),
        "lang": spark.createDataFrame([(j, float(x)) for j, x in enumerate(columns)], "lang int, target double"),
    }
    rates = balanced_rates(spark.createDataFrame(cells, "source int, lang int, tokens long"), targets)
    for row in rates.collect():
        assert row.rate == pytest.approx(expected[row.source, row.lang] / tokens[row.source, row.lang], rel=1e-6)


@pytest.mark.parametrize("rate", [0.07, 1.0, 2.6, 3.0])
def test_copies_stay_near_the_rate(spark, rate):
    sizes = np.random.default_rng(2).lognormal(3, 2, 800).astype(int)
    frame = spark.createDataFrame([(k, int(s), 0, rate) for k, s in enumerate(sizes)], "doc_id long, size long, g int, rate double")
    rows = whole_copies(frame, "g").collect()
    assert {row.copies for row in rows} <= {int(rate), min(int(rate) + 1, 3)}
    assert sum(row.copies * row["size"] for row in rows) == pytest.approx(rate * sizes.sum(), abs=3)


def test_sources_come_near_their_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(k, "s%d" % (k % 7 if k % 3 else 0), "word\t" * int(rng.integers(0, 90)), "x", 1) for k in range(1500)]
    rows += [(5000, None, None, "", 0), (5001, None, "one  two\n", "", 0), (5002, None, "", None, None), (5003, "s1", "w " * 900, "", 0)]
    rows += [(5004, "s2", "same row", "", 0)] * 2
    frame = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(frame).collect()
    assert sorted(row.doc_id for row in found) == sorted(row[0] for row in rows)
    source, size = {row[0]: row[1] for row in rows}, {row[0]: len((row[2] or "").split()) for row in rows}
    tokens, taken, target = {}, {}, {}
    for row in found:
        name = source[row.doc_id]
        assert row["size"] == size[row.doc_id] and row.taken <= 3 * row["size"]
        tokens[name] = tokens.get(name, 0) + row["size"]
        taken[name] = taken.get(name, 0) + row.taken
        target[name] = row.target
    weights = dict(zip(sorted(filter(None, tokens)) + [None], (5, 2, 1) * 3))
    assert target == pytest.approx(shares(tokens, weights))
    for name in tokens:
        assert taken[name] == pytest.approx(target[name], rel=0.01, abs=3)
    assert sorted(map(tuple, mix_sources(frame.repartition(5)).collect())) == sorted(map(tuple, found))


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [row.taken for row in mix_sources(spark.createDataFrame([(1, "a", "", "", 1)], SCHEMA)).collect()] == [0]
