"""Byte-pair encoding of whole texts with a word-level merge table, and decoding.

A word's symbols form a doubly linked list. A heap holds its adjacent pairs
by merge rank (ties: leftmost); each merge joins two symbols and queues the
new neighbours, and heap entries whose symbols have changed since are skipped.
Words repeat, so each task keeps the ids of the words it has met.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adlens.llm.texts import map_texts

MAX_KNOWN_WORDS = 500_000
#: Python splits words at these control characters, the merge table's pattern does not.
_CONTROLS = "\x1c\x1d\x1e\x1f"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """Encodes and decodes with a tokenizer description in JSON.

    The description's normalisation is NFC, white space to one space and
    lower case; its pattern picks the words; ``end_of_word_suffix`` marks a
    word's last symbol. Special tokens written out in a text are recognised.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.inner = [vocab.get(s) for s in byte_symbols()]
        self.last = [vocab.get(s + suffix) for s in byte_symbols()]
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word, given as UTF-8 bytes."""
        symbols = [self.inner[b] for b in word[:-1]] + [self.last[word[-1]]]
        symbols = [s for s in symbols if s is not None]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges = self.merges
        heap = [
            (*merges[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            _, joined, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # stale: one of the two has merged since
            symbols[i], symbols[j] = joined, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((joined, symbols[k])):
                    heapq.heappush(heap, (*found, i, joined, symbols[k]))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], joined))):
                heapq.heappush(heap, (*found, h, symbols[h], joined))
        return [s for s in symbols if s >= 0]

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a run without white space, as little-endian unsigned 32-bit integers."""
        words = self.words.findall(chunk)
        for word in words:
            if word not in self.known:  # a word alone is a run of its own
                self.known[word] = array("I", self.merge(word.encode())).tobytes()
        return b"".join([self.known[word] for word in words])

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final-sigma rule
        text = text.lower()
        if any(c in text for c in _CONTROLS):
            return self._chunk(text)
        chunks = text.split()
        known = self.known
        for chunk in set(chunks).difference(known):
            known[chunk] = self._chunk(chunk)
        ids = b"".join(map(known.__getitem__, chunks))
        if len(known) > MAX_KNOWN_WORDS:
            known.clear()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        if self.specials is None or not any(s in text for s in self.special):
            return self._plain(text)
        parts = self.specials.split(text)
        return b"".join(
            np.array([self.special[p]], dtype="<u4").tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts)
        )

    def decode(self, ids: Iterable[int]) -> str:
        """The ids' vocabulary strings, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def word_bpe(description: str) -> WordBpe:
    return WordBpe(description)


def encode_documents(
    docs: DataFrame, description: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's id, token ids and decoded text.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty
    text has no ids and decodes to an empty text. Rows are independent:
    repeated rows repeat in the result.
    """

    def load():
        bpe = word_bpe(description)

        def apply(texts: list[str]):
            ids = [bpe.encode(t) for t in texts]
            return ids, [bpe.decode(np.frombuffer(i, dtype="<u4").tolist()) for i in ids]

        return apply

    fields = [T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return map_texts(docs, [id_col], text_col, load, fields)
