"""Tells the language of a text with one character language model per language.

The models are interpolated Kneser-Ney models of the characters of a word, each given
those before it. They are stored together in sorted arrays of 64-bit hashes: one for the
n-grams and one for the contexts of each order, with a column of log probabilities for each
language. A text's language is the one whose model needs the fewest nats per
character.

Words repeat, so a task scores each distinct word once and adds up the rest.

A text in a language that has no model must be rejected. How well such a text would fit a model is
measured for each model on calibration texts in the other languages. Close relatives of the
model's language, whose texts fit it like its own, are left out. The limit lies halfway between the
model's own texts and the nearest of the others. With close relatives alone there is no limit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.folds import with_fold
from creditlens.llm.text_batches import TextSlice, WordHasher, run_hashes, text_slices
from creditlens.llm.text_columns import per_text
from creditlens.sources import read_table

ORDER = 5
TEXTS_PER_LANGUAGE = 600
"""About how many training texts are read for each language; all, if there are fewer."""

DISCOUNT = 0.75
ALPHABET = 1 << 17
"""Characters that a model shares its last probability among; Unicode assigns about as many."""

UNSEEN_ACCEPTED = 0.05
"""Share of the texts in an unseen language that may pass as one of the languages known."""

STEADY_CHARS = 50
"""Texts of fewer characters may deviate more, as the square root of their length."""

OWN_KEPT = 0.99
"""Share of a language's own texts that its limit must leave room for; languages that fit as well are relatives."""

UNKNOWN = "und"

_BETWEEN = bytes(b for b in range(128) if not chr(b).isalnum())
_START, _END = 1, 2
_MOST_WORDS = 1 << 17  # scores kept in a task; frequent words come early, and most others never return
_STEP_WORDS = 1 << 13
_CODE_WEIGHT = 1e-6


def _weight(word: str) -> float:
    """What a word counts: marks nothing, and names and keys with digits only where nothing else is there."""
    if word.isalpha():
        return 1
    letters = any(map(str.isalpha, word))
    return letters * (_CODE_WEIGHT if any(map(str.isdigit, word)) else 1)


def word_codes(words: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The padded characters of ``words``, joined, and the number of characters each predicts."""
    pad = chr(_START) * (order - 1)
    text = "".join([f"{pad}{word}{chr(_END)}" for word in words])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    return codes, np.fromiter((len(word) + 1 for word in words), np.int64, len(words))


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` stand in the sorted ``table``, and whether they do."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass(frozen=True)
class Level:
    """The n-grams of one order: log probabilities by hash, and what their contexts leave to lower orders."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """One model per language, from the lowest order to the highest."""

    languages: list[str]
    levels: list[Level]

    def word_scores(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The log probability of each word in each language, and the characters it predicts."""
        order = len(self.levels)
        codes, lengths = word_codes(words, order)
        # Of each word, the places of its own characters and its end.
        ends = np.cumsum(lengths + order - 1)
        at = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        total = np.zeros((len(at), len(self.languages)))
        left = np.arange(len(at))
        for n in range(order, 0, -1):
            level = self.levels[n - 1]
            grams = run_hashes(codes, n)
            place, known = _lookup(level.grams, grams[at[left] - n + 1])
            total[left[known]] += level.log_p[place[known]]
            left = left[~known]
            if n > 1:
                place, known = _lookup(level.contexts, run_hashes(codes, n - 1)[at[left] - n + 1])
                total[left[known]] += level.log_rest[place[known]]
            else:
                total[left] += level.log_rest[0] - np.log(ALPHABET)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        return np.add.reduceat(total, starts) if len(words) else total, lengths


def fit_models(counts: dict[str, Counter], order: int = ORDER, discount: float = DISCOUNT) -> LanguageModels:
    """Interpolated Kneser-Ney models from the word counts of each language."""
    languages = sorted(counts)
    blocks, weights = [], []
    for column, language in enumerate(languages):
        words = list(counts[language])
        codes, lengths = word_codes(words, order)
        ends = np.cumsum(lengths + order - 1)
        at = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        blocks.append(np.lib.stride_tricks.sliding_window_view(codes, order)[at - order + 1])
        own = np.zeros((len(at), len(languages)), np.float32)
        own[:, column] = np.repeat(np.fromiter(counts[language].values(), float, len(words)), lengths)
        weights.append(own)
    codes, weight = np.concatenate(blocks), np.concatenate(weights)
    del blocks, weights

    def hashes(rows: np.ndarray) -> np.ndarray:
        """The hash of each row; in steps, as the rows of all words are many."""
        width, step = rows.shape[1], 1 << 16
        parts = [run_hashes(rows[k : k + step].reshape(-1), width)[::width] for k in range(0, len(rows), step)]
        return np.concatenate(parts)

    tables = []
    for n in range(order, 0, -1):  # below the highest order, a count is of the distinct n-grams one longer
        grams, first, inverse = np.unique(hashes(codes), return_index=True, return_inverse=True)
        seen = np.stack([np.bincount(inverse, w, len(grams)) for w in weight.T], axis=1)
        codes = codes[first]
        tables.append((grams, codes, seen))
        codes, weight = codes[:, 1:], (seen > 0).astype(np.float32)

    levels: list[Level] = []
    for n, (grams, codes, seen) in enumerate(reversed(tables), 1):
        if n > 1:
            contexts, of = np.unique(hashes(codes[:, :-1]), return_inverse=True)
            lower = levels[-1]
            below = np.exp(lower.log_p[np.searchsorted(lower.grams, hashes(codes[:, 1:]))])
        else:
            contexts, of, below = np.zeros(1, np.uint64), np.zeros(len(grams), np.int64), 1 / ALPHABET
        total, kinds = np.zeros((2, len(contexts), seen.shape[1]))
        np.add.at(total, of, seen)
        np.add.at(kinds, of, seen > 0)
        rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
        p = np.maximum(seen - discount, 0) / np.maximum(total, 1)[of] + rest[of] * below
        levels.append(Level(grams, np.log(p), contexts, np.log(rest)))
    return LanguageModels(languages, levels)


class TextScorer:
    """Adds up the scores of the words of texts; keeps those of the first words seen."""

    def __init__(self, models: LanguageModels) -> None:
        self.models = models
        self.hasher = WordHasher(_BETWEEN)
        self.places: dict[int, int] = {}
        self.scores = np.zeros((0, len(models.languages) + 1))

    def __call__(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The log probability of each text in each language, and the characters predicted."""
        hashes, first = self.hasher.words(part)
        kinds, where, of = np.unique(hashes, return_index=True, return_inverse=True)
        keys, known = kinds.tolist(), self.scores
        rows = np.fromiter((self.places.get(key, -1) for key in keys), np.int64, len(keys))
        new = np.flatnonzero(rows < 0)
        if len(new):
            rows[new] = len(known) + np.arange(len(new))
            known = np.concatenate([known, *self._score(part, where[new])])
            if len(known) <= _MOST_WORDS:
                self.places.update((keys[k], int(rows[k])) for k in new)
                self.scores = known
        rows = rows[of]
        sums = np.zeros((len(first) - 1, self.scores.shape[1]))
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            sums[filled] = np.add.reduceat(known[rows], first[filled])
        return sums[:, :-1], sums[:, -1]

    def _score(self, part: TextSlice, places: np.ndarray) -> Iterator[np.ndarray]:
        """The scores of the words at these places of ``part``, some thousand at a time."""
        begins, ends, _ = self.hasher.spans(part)
        data = part.data.tobytes()
        for k in range(0, len(places), _STEP_WORDS):
            some = places[k : k + _STEP_WORDS]
            words = [data[a:b].decode().lower() for a, b in zip(begins[some].tolist(), ends[some].tolist())]
            yield np.column_stack(self.models.word_scores(words)) * np.array([[_weight(word)] for word in words])


def _word_counts(docs: DataFrame) -> dict[str, Counter]:
    """How often each word occurs in each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bytes.maketrans(_BETWEEN, b" " * len(_BETWEEN))
        counts: dict[str, Counter] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                for lang, text in zip(part.rows.column(0).to_pylist(), part.texts()):
                    words = text.translate(table).decode().lower().split()
                    counts.setdefault(lang, Counter()).update(w for w in words if _weight(w) == 1)
        for lang, words in counts.items():
            columns = [[lang] * len(words), list(words), list(words.values())]
            kinds = pa.string(), pa.string(), pa.int64()
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "word", "n"])

    words = docs.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    found: dict[str, Counter] = {}
    for lang, word, n in words.groupBy("lang", "word").agg(F.sum("n")).toLocalIterator():
        found.setdefault(lang, Counter())[word] = n
    return found


def _model_scores(models: LanguageModels, every: bool = False) -> Callable[[Column | str], Column]:
    """A column function: the best language, its posterior probability, its nats per character, and the characters.

    With ``every``, ``all_nats`` holds the nats of each language, else it is empty.
    """
    shared = SparkSession.active().sparkContext.broadcast(
        (models.languages, [tuple(vars(level).values()) for level in models.levels])
    )

    def start() -> Callable[[TextSlice], Sequence]:
        languages, levels = shared.value
        score = TextScorer(LanguageModels(languages, [Level(*level) for level in levels]))

        def step(part: TextSlice) -> Sequence:
            log_p, chars = score(part)
            best = log_p.argmax(axis=1)
            top = log_p.max(axis=1, keepdims=True)
            posterior = np.where(chars > 0, 1 / np.exp(log_p - top).sum(axis=1), 0)
            names = [languages[k] if n else UNKNOWN for k, n in zip(best.tolist(), chars.tolist())]
            nats = -log_p / np.where(chars > 0, chars, 1)[:, None]
            return names, posterior, nats.min(axis=1), chars, list(nats) if every else [[]] * len(nats)

        return step

    return per_text(start, "lang string, posterior double, nats double, chars double, all_nats array<double>")


def _limits(texts: DataFrame, languages: list[str], unseen: float) -> dict[str, tuple[float, float]]:
    """For each language, the usual nats of its texts and how many more a text may need.

    ``texts`` holds the ``lang`` of each calibration text and its ``all_nats``.
    """
    nats = texts.select("lang", F.posexplode("all_nats").alias("model", "nats")).groupBy("lang", "model")
    measured = nats.agg(F.avg("nats"), F.percentile_approx("nats", F.lit(unseen)), F.percentile_approx("nats", F.lit(OWN_KEPT)))
    rows = {(lang, languages[model]): values for lang, model, *values in measured.collect()}
    limits = {}
    for model in languages:
        if (model, model) not in rows:
            continue  # nothing to measure by
        usual, _, most = rows[model, model]
        others = [low for (lang, other), (_, low, _) in rows.items() if other == model != lang]
        nearest = min((low for low in others if low > most), default=float("inf"))
        # Halfway, as a language never seen can be nearer than any of those known.
        limits[model] = usual, (most + nearest) / 2 - usual
    return limits


def language_guesser(
    labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE, unseen: float = UNSEEN_ACCEPTED
) -> Callable[[Column | str], Column]:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``) a column function that tells a text's language.

    About ``texts`` texts of each language are read, chosen by a hash of ``doc_id``. A fifth of
    them does not train the models but calibrates the rejection. Rows with a null text or ``lang`` teach nothing.

    The result is a struct: ``lang_pred``; ``score``, the probability of that language if all
    are equally likely; and ``accepted``, false for texts that seem to be in none of the
    languages (``unseen`` is the share of such texts that may pass). A null text, or one without a letter, is ``und`` with score 0 and
    not accepted. So is every text when there is nothing to learn from. Of languages that
    fit equally the first in alphabetical order is taken.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = dict(map(tuple, labelled.groupBy("lang").count().collect()))
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))

    def chosen(low: float, high: float) -> DataFrame:
        """The labelled texts whose lot lies in this part of their language's share."""
        rule = F.lit(False)
        for lang, n in sizes.items():
            share = min(1.0, texts / n) * (1 << 30)
            rule |= (F.col("lang") == lang) & (lot >= int(low * share)) & (lot < int(high * share))
        return labelled.where(rule)

    counts = {lang: words for lang, words in _word_counts(chosen(0, 0.8)).items() if words}
    if not counts:
        nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
        return lambda text: nothing
    models = fit_models(counts)
    scores = _model_scores(models)

    held_back = chosen(0.8, 1).select("lang", _model_scores(models, every=True)("text").alias("s"))
    # A condition in a filter would score every text a second time.
    steady = F.when((F.col("s.lang") == F.col("lang")) & (F.col("s.chars") >= STEADY_CHARS), F.col("s.all_nats"))
    steady = held_back.select("lang", steady.alias("all_nats"))
    limits = {lang: (0.0, float("inf")) for lang in models.languages} | _limits(steady, models.languages, unseen)
    usual, room = (F.create_map(*(F.lit(x) for lang, pair in limits.items() for x in (lang, pair[k]))) for k in (0, 1))

    def guess(text: Column | str) -> Column:
        found = scores(text)
        slack = F.sqrt(F.greatest(F.lit(1.0), STEADY_CHARS / found["chars"]))
        return F.struct(
            found["lang"].alias("lang_pred"),
            found["posterior"].alias("score"),
            ((found["chars"] > 0) & (found["nats"] - F.try_element_at(usual, found["lang"]) <= F.try_element_at(room, found["lang"]) * slack)).alias("accepted"),
        )

    return guess


def language_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = with_fold(read_table(spark, table_dir, "documents"))
    guess = language_guesser(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", guess("text").alias("guess")).select(
        "doc_id", "held_out", "guess.*"
    )
