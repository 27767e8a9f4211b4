"""Byte-level token ids by the tokenizers library, with repeated words encoded once.

In byte-level vocabularies a space begins the word after it, so a text can be
cut before its spaces and the pieces encoded on their own. Each task keeps
the ids of the pieces it has met. Texts where such a cut would change the
result (runs of white space, special tokens) are encoded whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

MAX_KNOWN_PIECES = 400_000


class ByteTokens:
    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins_with_space = np.zeros(max(vocab.values()) + 1, bool)
        self.begins_with_space[[i for t, i in vocab.items() if t[0] == "Ġ"]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.openings = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        # The batch call leaves out character offsets, which nothing here needs.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _whole(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _separable(self, pieces: set[str]) -> list[str]:
        """The pieces whose ids do not depend on their neighbours."""
        found = [p for p in pieces if p and not p[-1].isspace()]
        together = " ".join(found)
        for special in self.special:
            if special in together:
                found = [p for p in found if special not in p]
        return found

    def _learn(self, pieces: list[str]) -> None:
        if not pieces:
            return
        ids = self._ids(" " + " ".join(pieces))
        starts = np.flatnonzero(self.begins_with_space[ids])
        if len(starts) == len(pieces):
            parts, cuts = ids.tobytes(), (starts * 4).tolist()
            self.known.update(
                (p, parts[a:b]) for p, a, b in zip(pieces, cuts, [*cuts[1:], len(parts)], strict=True)
            )
        else:
            self.known.update((p, self._whole(" " + p)) for p in pieces)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text, as little-endian unsigned 32-bit integers."""
        if len(self.known) > MAX_KNOWN_PIECES:
            self.known.clear()
            self.openings = {"": b""}
        cut = [t.split(" ") for t in texts]
        met = set().union(*(c[1:] for c in cut)) if cut else set()
        self._learn(self._separable(met.difference(self.known)))
        openings = {c[0] for c in cut}.difference(self.openings)
        self.openings.update((p, self._whole(p)) for p in self._separable(openings))
        made = []
        for text, (opening, *rest) in zip(texts, cut, strict=True):
            try:
                made.append(b"".join([self.openings[opening], *map(self.known.__getitem__, rest)]))
            except KeyError:
                made.append(self._whole(text))
        return made


@lru_cache(maxsize=2)
def byte_tokens(description: str) -> ByteTokens:
    return ByteTokens(description)
