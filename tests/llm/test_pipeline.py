"""The corpus pipeline on a few built documents. The credential is made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, accepted string"


def built_documents():
    rng = random.Random(4)

    def prose(parts, words):
        return " ".join("".join(rng.choices(parts.split(), k=rng.randint(1, 3))) for _ in range(words))

    english, german = "the ing at on er and of", "sch ung ein keit ber zu der"
    texts = {}
    for k in range(60):
        lang, parts = rng.choice([("en", english), ("de", german)])
        texts[k] = prose(parts, 80), lang
    item = prose(english, 30)
    texts[100] = texts[3][0] + " end", texts[3][1]  # a near copy
    texts[101] = prose(english, 40) + " " + item, "en"
    texts[102] = prose(english, 40) + ' token = "681c09b8e90e7e8c9575180f595f646cf2969054"', "en"
    texts[103] = "Ωψφ ζξθ δλσ " * 40, None
    texts[104] = None, None
    rows = [(k, text, lang, "src", len(text or ""), "") for k, (text, lang) in texts.items()]
    return [*rows, rows[5]], item


def test_stages(spark, scratch):
    rows, item = built_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, scratch).cache()
        assert docs.columns == before.columns
        seen.append(sorted(row.doc_id for row in docs.collect()))
    every = sorted(row[0] for row in rows)
    assert seen[0] == [k for k in every if k not in (103, 104)]
    assert seen[1] == [*range(60), 101, 102]
    assert seen[2] == seen[3] == [*range(60), 102]
    clean = docs.where("doc_id = 102").first()
    assert clean.text.endswith('token = "[secret]"') and clean.n_chars == len(clean.text)
    packed = corpus_pipeline.packed(spark, docs, scratch)
    assert {row.doc_id for row in packed.collect()} == set(seen[3])


def test_run_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
