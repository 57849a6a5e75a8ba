"""Finds passages of benchmark items in documents, with one scan of each text.

Benchmark texts and documents are normalised alike: A-Z become a-z, and words are
runs of ASCII letters, digits and non-ASCII characters, set apart by one space. Every run
of ten words of an item is a pattern of one Aho-Corasick automaton. The automaton
reads a normalised document once and reports where each pattern ends, and the
places found are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.text_batches import TextSlice
from creditlens.llm.text_columns import per_text
from creditlens.sources import read_table

WINDOW_WORDS = 10

HITS = "n_words long, n_hit long, item_ids array<long>, spans array<array<long>>"

_WORD = re.compile(rb"[^ ]+")
_NORMAL = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if chr(byte).isalnum() or byte >= 128 else 32
    for byte in range(256)
)


def normal_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in lower case."""
    return text.translate(_NORMAL).split()


def item_windows(items: list[tuple[int | None, str | None]], size: int) -> dict[str, list[int]]:
    """Each run of ``size`` words in the items, with the ids of the items that hold it.

    An item of fewer words is one run. Runs are keyed as the scan sees them: one character per byte.
    """
    windows: dict[str, set[int]] = defaultdict(set)
    for item_id, text in items:
        words = normal_words((text or "").encode())
        for at in range(max(len(words) - size + 1, min(len(words), 1))):
            key = b" %s " % b" ".join(words[at : at + size])
            windows[key.decode("latin-1")].update(() if item_id is None else (item_id,))
    return {key: sorted(ids) for key, ids in windows.items()}


def build_automaton(windows: dict[str, list[int]]):
    """The automaton that finds all of ``windows``; each match gives its word count and item ids."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for key, ids in windows.items():
        automaton.add_word(key, (key.count(" ") - 1, ids))
    automaton.make_automaton()
    return automaton


def _original_spans(text: bytes, hit: np.ndarray) -> list[list[int]]:
    """Begin and end, in characters of the original text, of each run of hit words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    words = [match.span() for match in _WORD.finditer(text.translate(_NORMAL))]
    spans, done, chars = [], 0, 0
    for first, last in edges.reshape(-1, 2).tolist():
        span = []
        for at in (words[first][0], words[last - 1][1]):
            chars += len(text[done:at].decode())
            done = at
            span.append(chars)
        spans.append(span)
    return spans


def scan_text(text: bytes, automaton) -> tuple[int, int, list[int], list[list[int]]]:
    """Words, hit words, ids of the items found and spans of the hits in one text."""
    words = normal_words(text)
    normal = b" %s " % b" ".join(words)
    matches = list(automaton.iter(normal.decode("latin-1"))) if words and len(automaton) else []
    if not matches:
        return len(words), 0, [], []
    spaces = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in matches])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, ends, -1)
    np.add.at(change, ends - [count for _, (count, _) in matches], 1)
    hit = np.cumsum(change[:-1]) > 0
    ids = sorted({item for _, (_, items) in matches for item in items})
    return len(words), int(hit.sum()), ids, _original_spans(text, hit)


def benchmark_hits(benchmark: DataFrame, size: int = WINDOW_WORDS) -> Callable[[Column | str], Column]:
    """A column function that finds passages of ``benchmark`` (``item_id``, ``text``) in a text column.

    Its result is a struct: ``n_words``, ``n_hit`` (words inside any passage), ``item_ids`` (the
    items with a passage there, sorted) and ``spans`` (begin and end of each run of hit words in
    the original text, in characters). Null and empty texts have no words. Items without
    words match nothing, and items without an id count as hits but are not listed.

    The benchmark is a set of test items, which the automaton needs whole in
    every worker: some 60 bytes for each character of the distinct passages.
    """
    items = [tuple(row) for row in benchmark.select("item_id", "text").toLocalIterator()]
    shared = benchmark.sparkSession.sparkContext.broadcast(item_windows(items, size))

    def start() -> Callable[[TextSlice], Sequence]:
        # A worker keeps the broadcast between tasks, and with it the automaton.
        if not hasattr(shared, "automaton"):
            shared.automaton = build_automaton(shared.value)

        def step(part: TextSlice) -> Sequence:
            return list(zip(*(scan_text(text, shared.automaton) for text in part.texts())))

        return step

    return per_text(start, HITS)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no passage of ``benchmark``, with their columns."""
    return docs.where(benchmark_hits(benchmark)(docs["text"])["n_hit"] == 0)


def contamination_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark passages, and a digest of the items found."""
    docs = read_table(spark, table_dir, "documents")
    hits = benchmark_hits(read_table(spark, table_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("hits.item_ids").cast("array<string>")), ",")
    return docs.select("doc_id", hits("text").alias("hits")).select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
        "hits.spans",
    )
