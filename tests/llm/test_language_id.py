"""Language identification: model probabilities, held-out accuracy and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from creditlens.llm.language_id import ALPHABET, fit_models, language_guesser

SCHEMA = "doc_id long, text string, lang string, lang_pred string"
SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "sch ung ein keit ber", "cc": "ción que los mente ado"}


def invented(rng, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)).capitalize()


def reference_probability(counts, word, at, order, discount=0.75):
    """Interpolated Kneser-Ney by its definition, from one language's word counts."""
    grams = [Counter() for _ in range(order + 1)]
    pad = "\1" * (order - 1)
    for w, n in counts.items():
        text = f"{pad}{w}\2"
        for i in range(order - 1, len(text)):
            grams[order][text[i - order + 1 : i + 1]] += n
    for n in range(order - 1, 0, -1):
        grams[n] = Counter(gram[1:] for gram in grams[n + 1])
    text = f"{pad}{word}\2"[: at + order]
    p = 1 / ALPHABET
    for n in range(1, order + 1):
        gram = text[-n:]
        same = {g: c for g, c in grams[n].items() if g[:-1] == gram[:-1]}
        total = sum(same.values())
        if total:
            p = max(same.get(gram, 0) - discount, 0) / total + discount * len(same) / total * p
    return p


def test_probabilities_equal_the_definition():
    counts = {"x": Counter(aba=3, abba=1, b=2), "y": Counter(ccc=1, cab=4)}
    models = fit_models(counts, order=3)
    for word in ("aba", "abb", "zq", "cabc", ""):
        scores, lengths = models.word_scores([word])
        assert lengths.tolist() == [len(word) + 1]
        for column, lang in enumerate("xy"):
            p = [reference_probability(counts[lang], word, at, 3) for at in range(len(word) + 1)]
            assert np.isclose(scores[0, column], np.log(p).sum())


def test_held_out_texts_and_texts_in_no_known_language(spark):
    rng = random.Random(1)
    rows = [(k, invented(rng, lang, rng.randint(3, 90)), lang, "") for k, lang in enumerate(list(SYLLABLES) * 100)]
    guess = language_guesser(spark.createDataFrame(rows[:240], SCHEMA))
    new = spark.createDataFrame([*rows[240:], (900, "Ωψφ ζξθ δλσ " * 40, "none", "")], SCHEMA)
    got = {row.doc_id: (row.lang, row.g) for row in new.select("*", guess("text").alias("g")).collect()}
    lang, foreign = got.pop(900)
    assert not foreign.accepted
    assert all(g.lang_pred == lang and g.accepted and 0 <= g.score <= 1 for lang, g in got.values())


def test_relatives_and_rich_scripts_are_kept(spark):
    rng = random.Random(4)
    signs = [chr(0x4E00 + k) for k in range(1500)]

    def text(lang):
        if lang == "signs":
            return " ".join("".join(rng.choices(signs, k=4)) for _ in range(60))
        own = invented(rng, lang[:2], 60)
        return own.replace("neru", "nero") if lang == "aa2" else own  # nearly the same language as aa

    langs = ["aa", "aa2", "bb", "cc", "signs"]
    rows = [(k, text(langs[k % 5]), langs[k % 5], "") for k in range(1000)]
    guess = language_guesser(spark.createDataFrame(rows[:700], SCHEMA))
    foreign = [(2000 + k, "Ωψφ ζξθ δλσ " * 40, "none", "") for k in range(3)]
    new = spark.createDataFrame(rows[700:] + foreign, SCHEMA).select("lang", guess("text").alias("g")).collect()
    kept = {lang: np.mean([row.g.accepted for row in new if row.lang == lang]) for lang in [*langs, "none"]}
    assert kept.pop("none") == 0 and min(kept.values()) >= 0.95, kept


def test_odd_texts(spark):
    rows = [(1, "kalomi neru", "aa", ""), (2, "schung einkeit", "bb", ""), (3, None, "aa", ""), (4, "mi", None, "")]
    guess = language_guesser(spark.createDataFrame(rows, SCHEMA))
    texts = [None, "", "12 %%% — …", "x9", "ka" * 200_000, "ka lo", "ka lo"]
    frame = spark.createDataFrame([(k, text, "", "own") for k, text in enumerate(texts)], SCHEMA)
    got = [row.g for row in frame.select("doc_id", guess("text").alias("g")).orderBy("doc_id").collect()]
    assert [g.lang_pred for g in got[:3]] == ["und"] * 3
    assert [(g.score, g.accepted) for g in got[:3]] == [(0.0, False)] * 3
    assert all(g.lang_pred in ("aa", "bb") for g in got[3:])
    assert got[5] == got[6]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    guess = language_guesser(empty)
    assert empty.select(guess("text")).collect() == []
    frame = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert frame.select(guess("text").alias("g")).first().g.lang_pred == "und"
