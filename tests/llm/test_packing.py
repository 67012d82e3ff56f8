"""Packed sequences hold every token once; token ids equal those of the reference tokenizer library."""

import json
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabstream.llm.packing import pack_documents, pack_pieces, place_pieces, token_pieces

TEXTS = [None, "", " ", "Plain words, isn't it?", "a b c \n\n  d", "naïve café 東京 🙂\r\n", "\x00\x01", "<|endoftext|> is one id<|endoftext|>",
         "12345 678", "x" * 3000, "word " * 5000, "  " * 700 + "end", "a" + " " * 100_001 + "b"]


@pytest.fixture(scope="module")
def model():
    """A byte-level vocabulary without merges but for a few, made up for the test."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    symbols = [chr(b) for b in shown] + [chr(256 + i) for i in range(len(rest))]
    merges = [("w", "o"), ("r", "d"), ("wo", "rd"), ("Ġ", "word"), ("i", "s"), ("1", "2"), ("x", "x")]
    names = ["<|endoftext|>", *symbols, *("".join(m) for m in merges)]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    special = {"id": 0, "content": names[0], "single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": True}
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [special], "normalizer": None,
        "pre_tokenizer": byte_level, "post_processor": None, "decoder": byte_level,
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": None,
                  "fuse_unk": False, "byte_fallback": False, "vocab": {n: i for i, n in enumerate(names)},
                  "merges": [list(m) for m in merges]}})


def test_pieces_join_to_the_tokens_of_each_text(documents, model):
    plain = Tokenizer.from_str(model)
    rows = token_pieces(documents(*enumerate(TEXTS)), model, 512).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces[:-1])]).tolist()
        assert all(p.length == 512 for p in pieces[1:]) and pieces[0].length <= 512


def test_sequences_are_gapless_and_near_the_fewest(documents, model):
    texts = TEXTS * 20 + ["word " * (n % 190 * 2) for n in range(600)]
    rows = pack_documents(documents(*enumerate(texts)), model, 512).collect()
    held = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.ids)
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(held) <= 1.03 * sum(r.length for r in rows) / 512 + 1


def test_pieces_that_fill_each_other_exactly_do():
    sequences, _ = place_pieces([300, 300, 212, 212, 512], 512)
    assert len(set(sequences)) == 3


def test_pieces_may_have_any_columns(documents, model):
    pieces = token_pieces(documents((1, "a b"), (2, "c")), model, 512)
    names = ("lot", "of", "lot_", "_lot", "_group")
    packed = pack_pieces(pieces.withColumns({n: F.lit(n) for n in names}), 512).collect()
    assert len(packed) == 2 and all(r[n] == n for r in packed for n in names)


def test_no_documents(documents, model):
    assert pack_documents(documents((1, "x")).where("false"), model).count() == 0
