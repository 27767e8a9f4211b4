"""Hashed word and subword features of whole texts, as numpy arrays.

Every character takes part; a feature's hash depends only on its characters,
so tasks on any machine agree on it.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint32(2654435761)
_LONGEST = 64  # characters of a word that tell it from others
_POWERS = np.cumprod(np.full(_LONGEST + 1, _BASE, np.uint32), dtype=np.uint32)


def _mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint32(15))
    h = h * np.uint32(0x2C1B3C6D)
    return h ^ (h >> np.uint32(13))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _word_hashes(codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and hash of every run of ``inside`` characters."""
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return starts, starts, np.empty(0, np.uint32)
    before = np.concatenate(([0], starts))
    at = np.arange(len(codes)) - np.repeat(before, np.diff(np.append(before, len(codes))))
    part = np.where(inside, codes * _POWERS[np.minimum(at, _LONGEST)], np.uint32(0))
    return starts, ends - starts, np.add.reduceat(part, starts, dtype=np.uint32)


def token_features(text: str, bits: int) -> np.ndarray:
    """Bucket of every token and of every 3- and 4-character run in it, repeats included.

    Tokens are separated by white space, which also marks their ends in the
    runs, so punctuation and case are part of the features. A token that
    repeats one of the two before it counts as bucket 0 with all its runs,
    whatever its letters.
    """
    codes = _codes(text)
    inside = (codes > 32) & (codes != 0xA0) & (codes != 0x3000)
    _, lengths, words = _word_hashes(codes, inside)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[2:] |= words[2:] == words[:-2]
    fresh = np.ones(len(codes), np.uint32)
    fresh[inside] = np.repeat(~again, lengths)
    codes = np.where(inside, codes, np.uint32(32))
    pair = codes[:-1] * _BASE + codes[1:]
    three = _mix(pair[:-1] * _BASE + codes[2:] + np.uint32(3)) * fresh[1:-1]
    four = _mix(pair[:-2] * _BASE + pair[2:] * np.uint32(40503) + np.uint32(4)) * fresh[1:-2]
    found = (_mix(words) * ~again, three[inside[1:-1]], four[inside[1:-2] & inside[2:-1]])
    return np.concatenate(found) >> np.uint32(32 - bits)


def word_stems(text: str, stems: tuple[int, ...] = (4, 5, 6)) -> np.ndarray:
    """Distinct 32-bit hashes of the text's lower-cased words and of their first letters.

    Words are runs of letters and digits; inflected forms share their stems.
    """
    codes = _codes(text.lower())
    small = np.minimum(codes, np.uint32(len(_IS_WORD) - 1))
    starts, lengths, words = _word_hashes(codes, _IS_WORD[small])
    found = [_mix(words)]
    for n in stems:
        long = starts[lengths >= n]
        h = np.full(len(long), n, np.uint32)
        for k in range(n):
            h = h * _BASE + codes[long + k]
        found.append(_mix(h))
    return np.unique(np.concatenate(found))


_IS_WORD = np.array([chr(c).isalnum() for c in range(0x10000)] + [False])
