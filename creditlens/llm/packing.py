"""Packs tokenized documents into training sequences of a fixed number of tokens.

Documents arrive in the order of their partition and are placed at once, by the
sum-of-squares rule of online bin packing. Open windows are counted by their
fill level, and a document goes where the sum of the squared counts grows least.
Keeping all levels about equally rare leaves a partner for every length, so
windows fill up exactly and few stay open.

A document longer than a window fills whole windows first; its rest is placed by
the rule. When a partition ends, the documents of its open windows are laid end
to end and cut into full windows. The last tokens, fewer than a window, become
sequences whose lengths are powers of two, the shapes a trainer takes without padding.

Each partition packs alone: nothing is shuffled, memory holds only open windows,
and a repeated task gives the same sequences under the same ids.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from creditlens.sources import read_table

WINDOW = 1024
END = b"\0\0\0\0"  # id 0, which ends every document

# The split pattern that belongs to the vocabulary file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# White space so long that the split pattern, which steps back from its end, would fail.
LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{10000,}+")

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def added_tokens(vocabulary: str) -> dict[str, int]:
    """The tokens added to a vocabulary with their ids, from the tokenizer's JSON file beside the rank file, if there."""
    path = os.path.splitext(vocabulary)[0] + ".json"
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def text_encoder(vocabulary: bytes, added: dict[str, int]) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a rank file. Where an ``added`` token stands in a text, it is one id.
    """
    import tiktoken

    ranks = {}
    for line in vocabulary.splitlines():
        token, rank = line.split()
        ranks[base64.b64decode(token)] = int(rank)
    words, gaps = (
        tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for pattern in (SPLIT_PATTERN, r"\s+")
    )
    added_token = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None

    def encode_part(text: str) -> Iterator[list[int]]:
        at = 0
        for gap in LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))  # the last blank goes with the next word
            yield words.encode_ordinary(text[at : gap.start()])
            yield gaps.encode_ordinary(text[gap.start() : end])
            at = end
        yield words.encode_ordinary(text[at:] if at else text)

    def encode(text: str) -> bytes:
        ids = []
        for part in added_token.split(text) if added_token else [text]:
            ids += [added[part]] if part in added else chain.from_iterable(encode_part(part))
        return np.array(ids, "<u4").tobytes()

    return encode


class LevelPacker:
    """Places documents into windows; ``add`` and ``finish`` yield the pieces of closed windows.

    A piece is (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset).
    """

    def __init__(self, window: int = WINDOW, first_id: int = 0) -> None:
        self.window = window
        self.next_id = first_id
        self.counts = np.zeros(window + 1, np.int64)  # open windows by fill level
        self.open: list[list[list[tuple]]] = [[] for _ in range(window + 1)]

    def _level(self, size: int) -> int:
        """The fill level whose choice adds least to the sum of squared counts; 0 opens a window."""
        levels = self.window - size + 1
        # One window leaves level h (2n - 1 less) and arrives at level h + size (2n + 1 more).
        growth = 2 * self.counts[size : size + levels] - 2 * self.counts[:levels]
        growth[0] -= 1  # a new window leaves no level
        growth[-1] -= 1  # a full window closes and arrives at none
        if levels == 1:
            return 0
        usable = self.counts[:levels] > 0
        usable[0] = True
        # Of equal choices take the fullest window.
        return levels - 1 - int(np.argmin(np.where(usable, growth, np.iinfo(np.int64).max)[::-1]))

    def _close(self, parts: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in parts:
            length = len(ids) // 4
            yield doc_id, start, length, zlib.crc32(ids), total, self.next_id, offset
            offset += length
        self.next_id += 1

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        """Place one document, given its token ids as unsigned 32-bit integers."""
        total, full = len(ids) // 4, self.window * 4
        whole = len(ids) - len(ids) % full
        for at in range(0, whole, full):
            yield from self._close([(doc_id, at // 4, ids[at : at + full], total)])
        size = total - whole // 4
        if not size:
            return
        level = self._level(size)
        parts = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        parts.append((doc_id, whole // 4, ids[whole:], total))
        if level + size == self.window:
            yield from self._close(parts)
        else:
            self.open[level + size].append(parts)
            self.counts[level + size] += 1

    def finish(self) -> Iterator[tuple]:
        """Lay what the open windows hold end to end and cut it without padding."""
        rest = [part for level in reversed(self.open) for parts in level for part in parts]
        left = sum(len(part[2]) for part in rest) // 4
        room, parts = self._shape(left), []
        for doc_id, start, ids, total in rest:
            while ids:
                piece, ids = ids[: room * 4], ids[room * 4 :]
                parts.append((doc_id, start, piece, total))
                taken = len(piece) // 4
                start, room, left = start + taken, room - taken, left - taken
                if not room:
                    yield from self._close(parts)
                    room, parts = self._shape(left), []

    def _shape(self, left: int) -> int:
        return self.window if left >= self.window else 1 << max(left.bit_length() - 1, 0)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences of ``window`` tokens.

    Each document is its token ids followed by id 0; a null or empty text is id 0
    alone. The ids of a document lie in one or more pieces, and one row comes back
    for each: its document, the ids before it (``start``), its ``length``, the CRC-32 of its ids
    (``ids_crc32``), the document's length (``doc_tokens``), its sequence and
    its ``offset`` there. Repeated rows are packed each time. An empty table gives
    no rows, and other columns of ``docs`` are not read.

    ``vocabulary`` is the path of a rank file, by default the one in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or vocabulary_path()
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    added = added_tokens(vocabulary)
    names = [field.split()[0] for field in PIECES.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks.value, added)
        packer = LevelPacker(window, TaskContext.get().partitionId() << 36)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows)], names
            )

        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                rows.extend(packer.add(doc_id.as_py(), encode(text.as_py() or "") + END))
                if len(rows) >= 10_000:
                    yield table(rows)
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield table(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack every document of the dataset into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, table_dir, "documents"))
