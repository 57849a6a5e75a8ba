"""Vectorised access to the texts of Arrow batches: slices of bounded size, and
64-bit hashes of their words and of runs of words.

Texts stay in Arrow's UTF-8 buffers. All functions work on the bytes of many
documents at once, so their cost per document is small and memory is bounded by
the slice, not by the batch that Spark hands over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 21
"""Text bytes that one step works on; a longer text is a slice of its own."""

BATCH_ROWS = 500
"""Texts that Spark hands to Python at a time, where a job asks for small batches."""

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_PRIME = 0x9E3779B97F4A7C15


def use_small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Let the session hand at most ``rows`` rows to Python at a time; a smaller setting stays.

    Spark's default of 10,000 texts takes several hundred MB outside the heap of each executor.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


@dataclass(frozen=True)
class TextSlice:
    """Some consecutive rows of a batch: their text bytes and where each text begins."""

    rows: pa.RecordBatch
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than there are rows

    def texts(self) -> list[bytes]:
        """The text of each row as UTF-8 bytes; null is empty."""
        raw = self.data.tobytes()
        ends = self.offsets.tolist()
        return [raw[a:b] for a, b in zip(ends, ends[1:])]


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut ``batch`` into runs of rows holding about ``limit`` text bytes each."""
    if not batch.num_rows:
        return
    texts = batch.column(batch.schema.get_field_index(column))
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, places, values = texts.buffers()
    ends = np.frombuffer(places, np.int64 if wide else np.int32)
    ends = ends[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = ends[first : last + 1]
        yield TextSlice(batch.slice(first, last - first), data[part[0] : part[-1]], part - part[0])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class WordHasher:
    """Finds the words of many texts at once and hashes each to 64 bits.

    ``separators`` are the bytes that end a word. Letters A-Z count as a-z. A
    word's hash depends on its bytes alone, so it is the same in every task.
    """

    def __init__(self, separators: bytes = WHITE_SPACE) -> None:
        self._in_word = np.ones(256, bool)
        self._in_word[list(separators)] = False
        lower = np.arange(256, dtype=np.uint64)
        lower[65:91] += np.uint64(32)
        self._value = mix((lower + np.uint64(1)) * np.uint64(_PRIME))
        self._powers = np.ones(1, np.uint64)
        self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            size = max(n, SLICE_BYTES // 4)
            for name, base in (("_powers", _PRIME), ("_inverse", pow(_PRIME, -1, 1 << 64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))

    def spans(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and end byte of each word, and the index of each text's first word (plus the total)."""
        inside = self._in_word[part.data]
        edge = np.zeros(len(inside) + 1, bool)  # a text begins here
        edge[part.offsets] = True
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        begins = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return begins, ends, np.searchsorted(begins, part.offsets)

    def words(self, part: TextSlice, spans: tuple[np.ndarray, ...] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word, and the index of each text's first word (plus the total); ``spans``, if known."""
        begins, ends, first = spans or self.spans(part)
        hashes = np.empty(len(begins), np.uint64)
        done = 0
        while done < len(begins):  # in steps, so that a very long text needs no huge tables
            low = int(begins[done])
            upto = int(np.searchsorted(ends, low + SLICE_BYTES // 4, side="right"))
            upto = max(upto, done + 1)
            high = int(ends[upto - 1])
            self._grow(high - low + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self._value[part.data[low:high]] * self._powers[: high - low], out=sums[1:])
            a, b = begins[done:upto] - low, ends[done:upto] - low
            hashes[done:upto] = (sums[b] - sums[a]) * self._inverse[a]
            done = upto
        return mix(hashes), first


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, length):
        total *= np.uint64(_PRIME)
        total += words[k : k + n]
    return mix(total)
