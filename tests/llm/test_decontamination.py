"""Benchmark passages in documents against a comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest

from creditlens.llm.decontamination import benchmark_hits, drop_contaminated

DOCS = "doc_id long, text string, n_hit string"
ITEMS = "item_id long, text string, doc_id string"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        of = words(item)
        for at in range(max(len(of) - size + 1, min(len(of), 1))):
            window = of[at : at + size]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item_id)
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def items():
    rng = random.Random(7)
    texts = [" ".join(rng.choices("the of Été a b c1 x-y Zoo".split(), k=n)) for n in (3, 10, 11, 25, 60)]
    return [*enumerate(texts), (5, "One, two; THREE"), (6, ""), (7, None), (8, "one two three"), (5, "...")]


def test_hits_equal_a_comparison_of_all_windows(spark, items):
    rng = random.Random(8)
    texts = [None, "", " ,.; ", "one two three", "phone two threes", "x ONE-two\n\nthree one two three" * 2]
    for _ in range(60):
        parts = rng.choices([text or "" for _, text in items], k=3) + ["more words é"] * 3
        rng.shuffle(parts)
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    texts.append("long and clean text " * 50_000 + items[4][1])
    docs = spark.createDataFrame([(k, text, "") for k, text in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(*item, "") for item in items], ITEMS)
    rows = docs.select("*", benchmark_hits(benchmark)("text").alias("hits")).collect()
    for row in rows:
        assert (row.hits.n_words, row.hits.n_hit, row.hits.item_ids) == expected(row.text, items)
        passages = [words(row.text[a:b]) for a, b in row.hits.spans]
        assert sum(map(len, passages)) == row.hits.n_hit
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {row.doc_id for row in rows if not row.hits.n_hit}


def test_empty_tables(spark):
    docs, benchmark = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert docs.select(benchmark_hits(benchmark)("text")).collect() == []
    one = spark.createDataFrame([(1, "any text", "")] * 2, DOCS)
    assert [row[0].n_hit for row in one.select(benchmark_hits(benchmark)("text")).collect()] == [0, 0]
