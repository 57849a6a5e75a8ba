"""Packing: every token id once, sequences without gaps, little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditlens.llm.packing import PIECES, LevelPacker, added_tokens, pack_documents, text_encoder, vocabulary_path

SCHEMA = "doc_id long, text string, start string"


def check_pieces(rows, texts, window=1024):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for piece in sorted(pieces[doc_id], key=lambda row: row.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : at].tobytes())
        assert at == len(ids)
    lengths = []
    for parts in sequences.values():
        at = 0
        for piece in sorted(parts, key=lambda row: row.offset):
            assert piece.offset == at
            at += piece.length
        lengths.append(at)
    assert max(lengths) <= window
    return lengths


def test_every_id_lies_in_one_piece_and_nothing_is_padded(spark):
    texts = {k: "one two  three\n" * (k * k % 97) for k in range(120)}
    texts |= {200: None, 201: "", 202: "long words " * 9000, 203: " \n \t é漢字   x "}
    texts |= {204: "a <|endoftext|> b", 205: "<|endoftext|><|endoftext|>\n  <|endoftext|"}
    frame = spark.createDataFrame([(k, v, "other") for k, v in texts.items()], SCHEMA)
    lengths = check_pieces(pack_documents(frame.repartition(3)).collect(), texts)
    assert all(length == 1024 or length & (length - 1) == 0 for length in lengths)


def test_very_long_white_space_has_the_same_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(vocabulary_path(), "rb") as file:
        encode = text_encoder(file.read(), added_tokens(vocabulary_path()))
    gaps = " " * 1_000_000, "\n" * 1_000_000, " \t\u3000" * 20_000, " " * 30_000 + "\x1c"
    for text in [f"a{gap}{end}" for gap in gaps for end in ("word", "", "\n.", "<|endoftext|> b")]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == np.array(expected, "<u4").tobytes()


def test_empty_table_and_repeated_rows(spark):
    empty = pack_documents(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == []
    assert empty.columns == [field.split()[0] for field in PIECES.split(", ")]
    twice = spark.createDataFrame([(1, "same text", ""), (1, "same text", "")], SCHEMA)
    rows = pack_documents(twice).collect()
    assert sum(row.length for row in rows) == 2 * rows[0].doc_tokens


@pytest.mark.parametrize("window", [8, 64])
def test_choice_matches_the_sum_of_squares_rule(window):
    rng = np.random.default_rng(5)
    packer = LevelPacker(window)
    for doc_id, size in enumerate(rng.integers(1, window + 1, 400).tolist()):
        before = packer.counts.copy()
        list(packer.add(doc_id, b"\1\0\0\0" * size))

        def squares(level):
            counts = before.copy()
            counts[level] -= bool(level)
            counts[level + size] += level + size < window
            return int((counts**2).sum())

        allowed = [h for h in range(window - size + 1) if h == 0 or before[h]]
        assert int((packer.counts**2).sum()) == min(map(squares, allowed))
