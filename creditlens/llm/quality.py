"""Scores the quality of texts, learned from trusted good texts and unlabelled ones.

No text needs to be labelled as bad. Unlabelled web text is a mixture of good and bad
with an unknown share of good texts, the class prior, which is estimated first. A small
neural network then minimises the non-negative unbiased risk: the share of bad texts is what
is left of the unlabelled texts after taking away the good ones, and that remainder may not
fall below zero, which keeps the network from learning the trusted texts by heart.

The network reads figures of a text's form: shares of kinds of characters, repeated
words, variety and lengths of words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.folds import with_fold
from creditlens.llm.text_batches import TextSlice, WordHasher
from creditlens.llm.text_columns import per_text
from creditlens.sources import read_table

MOST_EXAMPLES = 20_000
"""About how many trusted and how many unlabelled texts the network learns from at most."""

KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".,;:'\"()-", b"!?", b"|", b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256)))
"""Kinds of bytes whose shares of a text are features."""

N_FEATURES = len(KINDS) + 8


def text_features(part: TextSlice, hasher: WordHasher) -> np.ndarray:
    """One row of figures for each text; those of an empty text are 0."""
    sizes, rows = np.diff(part.offsets), len(part.offsets) - 1
    out = np.zeros((rows, N_FEATURES))
    full = np.flatnonzero(sizes)
    kind = np.zeros(256, np.uint8)
    for k, chars in enumerate(KINDS, 1):
        kind[list(chars)] = k
    kinds = kind[part.data]
    for k in range(len(KINDS)):
        if len(full):
            share = np.add.reduceat(kinds == k + 1, part.offsets[full], dtype=np.int64) / sizes[full]
            out[full, k] = np.sqrt(share)

    hashes, first = hasher.words(part)
    words = np.diff(first)
    some, safe = np.flatnonzero(words), np.maximum(words, 1)
    of = np.repeat(np.arange(rows), words)

    def per_row(flags: np.ndarray, rows_of: np.ndarray) -> np.ndarray:
        return np.bincount(rows_of[flags], minlength=rows) / safe

    begins, ends, _ = hasher.spans(part)
    order = np.lexsort((hashes, of))
    by_row, by_hash = of[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (by_row[1:] != by_row[:-1]) | (by_hash[1:] != by_hash[:-1])
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    last = part.data[ends - 1]
    k = len(KINDS)
    out[:, k] = np.log1p(sizes) / 10
    out[:, k + 1] = np.log1p(words) / 10
    out[:, k + 2] = per_row(same, of)
    out[:, k + 3] = per_row(new, by_row)
    out[:, k + 4] = (1 - out[:, k + 3]) * (words > 0) * np.log1p(words) / 10
    out[:, k + 5] = per_row((kind[last] == 5) | (kind[last] == 7), of)
    if len(some):
        lengths = (ends - begins).astype(float)
        mean = np.add.reduceat(lengths, first[some]) / words[some]
        square = np.add.reduceat(lengths**2, first[some]) / words[some]
        out[some, k + 6] = np.log1p(mean) / 3
        out[some, k + 7] = np.log1p(np.sqrt(np.maximum(square - mean**2, 0))) / 3
    return out


@dataclass
class Network:
    """A network with one hidden layer; ``weights`` are those of the layers and their biases."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def fresh(cls, examples: np.ndarray, hidden: int = 32, seed: int = 0) -> Network:
        rng, n = np.random.default_rng(seed), examples.shape[1]
        weights = [rng.normal(0, n**-0.5, (n, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
        return cls(examples.mean(axis=0), examples.std(axis=0) + 1e-3, weights)

    def layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The scaled input, the hidden layer and the output: the log odds of a good text."""
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return x, hidden, hidden @ self.weights[2] + self.weights[3]

    def gradient(self, x: np.ndarray, hidden: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """The gradient of the weights, given the slope of the risk in each output."""
        back = slope[:, None] * self.weights[2] * (1 - hidden**2)
        return [x.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(z / 2)


def fit_network(
    good: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 60, batch: int = 1000, rate: float = 0.01
) -> Network:
    """Minimise the non-negative unbiased risk with the logistic loss, by Adam on mixed batches."""
    network, rng = Network.fresh(unlabelled), np.random.default_rng(1)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in network.weights]
    step, steps = 0, max(1, (len(good) + len(unlabelled)) // batch)
    for epoch in range(epochs):
        groups = zip(*(np.array_split(rng.permutation(len(x)), steps) for x in (good, unlabelled)))
        for own, other in groups:
            if not len(own) or not len(other):
                continue
            x, hidden, z = network.layers(np.concatenate([good[own], unlabelled[other]]))
            p, n = sigmoid(z), len(own)
            # Bad texts: the unlabelled ones less the good ones among them, each with the loss of "bad".
            loss = np.logaddexp(0, z)
            bad_risk = loss[n:].mean() - prior * loss[:n].mean()
            slope = np.concatenate([np.full(n, -prior / n), np.full(len(other), 1 / len(other))]) * p
            if bad_risk >= 0:
                slope[:n] += prior / n * (p[:n] - 1)  # the loss of "good"
            else:
                slope = -slope
            step += 1
            for w, g, m in zip(network.weights, network.gradient(x, hidden, slope), moments):
                g = g + 1e-4 * w
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g**2 - m[1])
                now = rate * (1 - epoch / epochs)
                w -= now * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return network


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones.

    In any region the unlabelled texts are at least as dense as that share of the good
    texts. A network that tells good from unlabelled texts orders the regions, and the region
    with the least ratio, each side widened by its sampling error, gives the share.
    """
    network = fit_network(good, unlabelled, 0.5, epochs=20)
    ours, theirs = (np.sort(network.layers(x)[2]) for x in (good, unlabelled))
    at = np.quantile(ours, np.linspace(0, 0.9, 91))
    above = [1 - np.searchsorted(z, at) / len(z) for z in (ours, theirs)]
    errors = [np.sqrt(a * (1 - a) / len(z)) for a, z in zip(above, (ours, theirs))]
    ratio = (above[1] + errors[1]) / np.maximum(above[0] - errors[0], 1e-9)
    return float(np.clip(ratio.min(), 0.01, 0.99))


def _feature_column() -> Callable[[Column | str], Column]:
    def start() -> Callable[[TextSlice], Sequence]:
        hasher = WordHasher()
        return lambda part: [list(text_features(part, hasher))]

    return per_text(start, "values array<double>")


def quality_scorer(docs: DataFrame, good: DataFrame, most: int = MOST_EXAMPLES) -> Callable[[Column | str], Column]:
    """Learn from ``docs`` (``doc_id``, ``text``) and the ids of trusted texts a column function from text to score.

    The score, from 0 to 1, is the probability that a text is good. A null text counts as
    empty. ``good`` holds a ``doc_id`` for each trusted text; repeated and unknown ids
    add nothing. About ``most`` trusted and ``most`` other texts are read, chosen by a hash of
    ``doc_id``. Without any trusted text every score is 0.5.
    """
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    good = good.select("doc_id").distinct()
    known, total = good.count(), docs.count()
    share_good, share = (int(min(1.0, most / max(n, 1)) * (1 << 30)) for n in (known, total))
    read = docs.where(lot < max(share_good, share)).select("doc_id", _feature_column()("text")["values"].alias("values"))
    marked = read.join(good.where(lot < share_good).withColumn("good", F.lit(True)), "doc_id", "left")
    rows = marked.where(F.col("good") | (lot < share)).select("good", lot < share, "values").collect()
    trusted = np.array([row[2] for row in rows if row[0]])
    others = np.array([row[2] for row in rows if row[1]])
    if not len(trusted) or not len(others):
        return lambda text: F.lit(0.5)
    network = fit_network(trusted, others, estimate_prior(trusted, others))
    parameters = network.mean, network.scale, network.weights

    def start() -> Callable[[TextSlice], Sequence]:
        hasher, scorer = WordHasher(), Network(*parameters)
        return lambda part: [sigmoid(scorer.layers(text_features(part, hasher))[2])]

    score = per_text(start, "score double")
    return lambda text: score(text)["score"]


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quality score of every document, learned from the good ones among two thirds of them."""
    docs = with_fold(read_table(spark, table_dir, "documents"))
    good = with_fold(read_table(spark, table_dir, "labels").where("quality = 1")).where("not held_out")
    score = quality_scorer(docs.where("not held_out"), good)
    return docs.select("doc_id", "held_out", score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
