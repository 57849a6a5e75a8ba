"""Hard negatives: exact scores from subset sums, and the choice against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm import hard_negatives
from creditlens.llm.hard_negatives import bit_planes, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, score string, vector string"


@pytest.mark.parametrize(("width", "largest"), [(1, 3), (8, 1), (13, 300), (64, 90_000)])
def test_subset_sums_give_inner_products(width, largest):
    rng = np.random.default_rng(width)
    anchors, vectors = (rng.integers(-largest, largest + 1, (n, width)) for n in (5, 40))
    assert (scores(subset_sums(anchors), bit_planes(vectors)) == vectors @ anchors.T).all()
    assert (scores(subset_sums(anchors), bit_planes(abs(vectors))) == abs(vectors) @ anchors.T).all()


def brute_force(rows):
    rows = [
        (k, [math.floor(x * 256) for x in v], label)
        for k, v, label in {(k, None if v is None else tuple(v), label) for k, v, label, *_ in rows}
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = set()
    for anchor, own, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), k, other) for k, v, other in rows if k != anchor)
        for high, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and -30 * high <= -100 * x[0] <= -90 * high]
            for rank, (score, k, _) in enumerate(fits[:10], 1):
                found.add((anchor, positive, rank, k, -high, -score))
    return found


@pytest.mark.parametrize("block", [1 << 13, 50])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 0.2, (4, 12))
    rows = [(k, (centres[k % 4] + rng.normal(0, 0.1, 12)).astype("f4").round(2).tolist(), int(k**2 % 7 % 3), "", "") for k in range(260)]
    rows += [(k, rows[10][1], 0, "", "") for k in range(300, 360)]  # ties
    rows += [rows[20], rows[20][:3] + ("other", None)]
    rows += [(400, None, 1, "", ""), (410, [0.0] * 12, 1, "", ""), (420, [0.1] * 12, None, "", ""), (430, [], 1, "", "")]
    rows += [(440, [None] + [0.1] * 11, 1, "", ""), (450, [math.inf] + [0.1] * 11, 1, "", ""), (460, [math.nan] * 12, 1, "", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.hard_negatives(F.col("vec_id") % 10 == 0, frame).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute_force(rows)


def test_empty_tables_and_large_components(spark):
    frame = spark.createDataFrame([(0, [1e30], 1, "", ""), (1, [1.0], 1, "", "")], SCHEMA)
    anchors = F.col("vec_id") == 0
    assert hard_negatives.hard_negatives(anchors, frame.limit(0)).collect() == []
    assert hard_negatives.hard_negatives(anchors, frame.where("vec_id = 1")).collect() == []
    with pytest.raises(ValueError):
        hard_negatives.hard_negatives(anchors, frame)
