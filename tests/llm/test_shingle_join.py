"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from creditlens.llm.shingle_join import index_keys, keep_one_of_each_group, link_documents

SCHEMA = "doc_id long, text string, node string, key string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_rows():
    rng = random.Random(3)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 4000}"
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "One", "one", "one two", "a b c d e", "A B  c d\te", "a b c d e f"]
    for _ in range(12):  # chains of copies, each a few edits away from the one before
        words = [word() for _ in range(rng.choice([8, 30, 100, 400]))]
        for _ in range(8):
            words = edited(rng, words, rng.choice([0, 1, 1, 2, 5])).split()
            texts.append(" ".join(words))
    base = [word() for _ in range(120)]
    texts += [edited(rng, base, rng.randrange(7)) for _ in range(250)]
    texts += [" ".join([*passage, *(word() for _ in range(rng.randrange(30)))]) for _ in range(150)]
    texts += ["long text of many words " * 3000 + "end"] * 2
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)
    got = sorted(map(tuple, link_documents(frame).collect()))
    assert got == expected(rows)


def test_empty_table_and_repeated_rows(spark):
    assert link_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    twice = spark.createDataFrame([(4, "the same text", "", "")] * 2, SCHEMA)
    assert list(map(tuple, link_documents(twice).collect())) == [(4, 1, 4)] * 2


@pytest.mark.parametrize("frequent", [0, 3, 100])
def test_sets_at_the_threshold_share_a_key(frequent):
    rng = np.random.default_rng(frequent)
    counters = rng.integers(0, 6, 64)
    for _ in range(2000):
        n = int(rng.integers(4, 300))
        one = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        lost = int(rng.integers(0, n // 9 + 1))
        more = rng.integers(0, 1 << 63, int(rng.integers(0, n // 9 + 1)), dtype=np.uint64)
        other = np.unique(np.concatenate([rng.permutation(one)[lost:], more]))
        shared = len(np.intersect1d(one, other))
        if np.array_equal(one, other) or 180 * shared < 80 * (len(one) + len(other)):
            continue
        keys = [set(np.concatenate(index_keys(s, counters, frequent)).tolist()) for s in (one, other)]
        assert keys[0] & keys[1]


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(1, "another text of more than five words", "a"), (2, text, "b"), (3, text + " more", "c"), (4, text, "d")]
    rows += [(5, None, "e"), (6, "", "f"), (None, text, "g"), (1, "another text of more than five words", "a")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, first string")).collect()
    assert sorted(row.first for row in kept) == ["a", "b", "e", "f", "g"]
    assert {len(row) for row in kept} == {3}
