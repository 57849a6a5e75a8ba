"""Quality scores: held-out accuracy, the class prior, the risk's gradient and odd rows. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from creditlens.llm.quality import Network, estimate_prior, fit_network, quality_scorer, sigmoid

SCHEMA = "doc_id long, text string, good string, values string, lang string"


def text_of(rng, good):
    if good:
        words = "the river runs past an old stone bridge where people meet and talk".split()
        return " ".join(" ".join(rng.choices(words, k=rng.randint(6, 14))).capitalize() + "." for _ in range(rng.randint(3, 9)))
    return " | ".join(rng.choices(["BUY NOW!!!", "$$$ 99", "click", "#### 12345", "FREE"], k=rng.randint(10, 60)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [(k, k % 5 < 2, text_of(rng, k % 5 < 2)) for k in range(1500)]


def test_texts_that_were_never_labelled(spark, texts):
    docs = spark.createDataFrame([(k, text, "", "", "xx") for k, _, text in texts], SCHEMA)
    trusted = spark.createDataFrame([(k,) for k, good, _ in texts if good and k % 3 == 0] + [(99999,), (0,)], "doc_id long")
    score = quality_scorer(docs.where("doc_id % 3 != 1"), trusted)
    rows = docs.where("doc_id % 3 = 1").select("doc_id", score("text").alias("score")).collect()
    good = {k: own for k, own, _ in texts}
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([(row.score >= 0.5) == good[row.doc_id] for row in rows]) > 0.95


@pytest.mark.parametrize("share", [0.2, 0.5, 0.8])
def test_prior_of_known_mixtures(share):
    rng = np.random.default_rng(4)
    good, n = rng.normal(2, 1, (4000, 3)), int(4000 * share)
    mixed = np.concatenate([rng.normal(2, 1, (n, 3)), rng.normal(-2, 1, (4000 - n, 3))])
    assert estimate_prior(good, mixed) == pytest.approx(share, abs=0.08)


def test_gradient_equals_small_differences():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(30, 4))
    network = Network.fresh(x, hidden=5)
    network.weights[2] = rng.normal(size=5)
    scaled, hidden, z = network.layers(x)
    found = network.gradient(scaled, hidden, sigmoid(z) / len(x))  # the slope of the mean of log(1 + exp(z))
    for weights, gradient in zip(network.weights, found):
        for place in np.ndindex(weights.shape):
            risks = []
            for step in (1e-5, -2e-5):
                weights[place] += step
                risks.append(np.logaddexp(0, network.layers(x)[2]).mean())
            weights[place] += 1e-5
            assert gradient[place] == pytest.approx((risks[0] - risks[1]) / 2e-5, abs=1e-6)


def test_bad_risk_does_not_fall_below_zero():
    """Plain unbiased learning would push the risk of trusted texts far below 0 when it is trained for long."""
    rng = np.random.default_rng(6)
    good, unlabelled = rng.normal(1, 1, (60, 8)), np.concatenate([rng.normal(1, 1, (60, 8)), rng.normal(-1, 1, (60, 8))])
    network = fit_network(good, unlabelled, 0.5, epochs=300)
    loss = [np.logaddexp(0, network.layers(x)[2]).mean() for x in (good, unlabelled)]
    assert loss[1] - 0.5 * loss[0] > -0.1


def test_odd_rows(spark, texts):
    rows = [(k, text, "", "", "") for k, _, text in texts[:300]]
    rows += [(5000, None, None, None, None), (5001, "", "", "", ""), (5002, "word " * 200_000, "", "", ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    trusted = spark.createDataFrame([(k,) for k, good, _ in texts[:300] if good], "doc_id long")
    score = quality_scorer(docs, trusted)
    found = docs.select("doc_id", score("text").alias("score")).collect()
    assert len(found) == len(rows) and all(0 <= row.score <= 1 for row in found)
    by_id = {k: {row.score for row in found if row.doc_id == k} for k in (0, 5000, 5001)}
    assert len(by_id[0]) == 1 and by_id[5000] == by_id[5001]
    assert docs.limit(0).select(score("text")).collect() == []
    for none in (quality_scorer(docs, trusted.limit(0)), quality_scorer(docs.limit(0), trusted)):
        assert {row[0] for row in docs.select(none("text")).collect()} == {0.5}
