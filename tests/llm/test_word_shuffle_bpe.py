"""Byte-level encoding by distinct words against the tiktoken library, on texts made up for the test."""

import numpy as np
import pytest
import tiktoken

from adlens.llm import word_shuffle_bpe as coder
from adlens.llm.texts import tokenizer_file

RANKS = "byte_bpe_50k.tiktoken"
TEXTS = [
    "The same words, the same words: isn't it?  Two  spaces\n\n and\ttabs \n ",
    "Ça coûte 12 345 € — «voilà» l'été 😀 　 wide\x85line\x1cfield",
    "", None, " ", "   ", "\n \n x", "a" * 60_000, "<|endoftext|> is plain text", "the same words " * 5_000,
]


def ids_of(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("block_chars", [20, coder.BLOCK_CHARS])
def test_ids_equal_the_library_and_decode_to_the_text(spark, monkeypatch, block_chars):
    monkeypatch.setattr(coder, "BLOCK_CHARS", block_chars)  # documents of one task in many blocks, or in one
    ranks = tokenizer_file(RANKS)
    library = tiktoken.Encoding("t", pat_str=coder.WORD_PATTERN, mergeable_ranks=coder.read_ranks(ranks), special_tokens={})
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "clash"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = coder.encode_documents(docs, ranks, with_decoded=True).cache()
    found = sorted((r.doc_id is None, r.doc_id or 0, ids_of(r)) for r in coded.collect())
    assert found == sorted((i is None, i or 0, library.encode_ordinary(t or "")) for i, t, _ in rows)
    for decoded in (coded, coder.decode_documents(coded, ranks, ["doc_id"])):
        assert sorted(r.decoded for r in decoded.collect()) == sorted((t or "").encode() for _, t, _ in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    ranks = tokenizer_file(RANKS)
    assert coder.decode_documents(coder.encode_documents(docs, ranks), ranks, ["doc_id"]).count() == 0


def test_packed_strings_and_numbers_come_back():
    for parts in ([], [b""], [b"a", b"", b"\x00\xff" * 9]):
        assert coder.unpack(coder.pack(parts)) == parts
    numbers = np.array([0, 1, 255, 256, 2**32 - 1], np.uint32)
    assert (coder.unpack_numbers(coder.pack_numbers(numbers)) == numbers).all()
    assert len(coder.unpack_numbers(coder.pack_numbers(numbers[:0]))) == 0
