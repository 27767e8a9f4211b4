"""Secrets in whole texts: known shapes, and strings that look drawn at random.

Known shapes are assignments to password-like names, cloud access keys and
long hexadecimal runs. Beyond them, two character Markov models, one of
random strings and one of ordinary identifiers, are trained on the known
secrets and the other words of all texts; a long identifier is a secret when
the first explains it clearly better than the second.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.texts import map_texts

KINDS = ("assign", "access", "hex")
ADDED_KIND = "random"
#: From this ratio on a string is a secret: it keeps all held-out known secrets and over 90% of
#: random keys of 20 letters, and takes in fewer than 1 in 1,000 names joined from ordinary words.
MIN_RATIO = 0.75
FALLBACK = 20.0
MIN_VALUE = 16
Span = tuple[str, int, int]

_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_PART = re.compile(r"[^=]+(?:=+$)?")
_WORD = re.compile(r"(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9_-]{5,}")

#: Character classes of the models: a-z, A-Z, 0-9, and one for every other sign.
SYMBOLS = 26 + 26 + 10 + 1
_CODES = np.full(128, SYMBOLS - 1, np.int64)
_CODES[ord("a") : ord("z") + 1] = np.arange(26)
_CODES[ord("A") : ord("Z") + 1] = np.arange(26, 52)
_CODES[ord("0") : ord("9") + 1] = np.arange(52, 62)


def _steps(text: str) -> tuple[np.ndarray, np.ndarray]:
    codes = _CODES[np.frombuffer(text.encode("ascii"), np.uint8)]
    return codes[:-1], codes[1:]


@dataclass(frozen=True)
class RandomStringModel:
    """Log-likelihood ratio, random over ordinary, of each character after another."""

    ratios: np.ndarray

    def score(self, text: str) -> float:
        """Mean ratio per character of an ASCII string; above 0 it looks random."""
        before, after = _steps(text)
        return float(self.ratios[before, after].mean()) if len(before) else 0.0


def from_counts(counts: np.ndarray) -> RandomStringModel:
    """The models of pair counts (ordinary, random).

    Pairs not seen often fall back on how common the second character is
    in strings of that label. Without samples of both kinds nothing looks random.
    """
    if not counts[0].any() or not counts[1].any():
        return RandomStringModel(np.full((SYMBOLS, SYMBOLS), -1.0))
    common = counts.sum(axis=1, keepdims=True) + 1.0
    smooth = counts + FALLBACK * common / common.sum(axis=2, keepdims=True)
    ordinary, random = np.log(smooth / smooth.sum(axis=2, keepdims=True))
    return RandomStringModel(random - ordinary)


def count_pairs(ordinary: list[str], random: list[str]) -> np.ndarray:
    """How often each character class follows another in ordinary and in random ASCII strings."""
    counts = []
    for strings in (ordinary, random):
        signs = np.frombuffer("\n".join(strings).encode("ascii"), np.uint8)
        codes = np.where(signs == ord("\n"), SYMBOLS, _CODES[signs])  # a class of its own parts the strings
        pairs = np.bincount(codes[:-1] * (SYMBOLS + 1) + codes[1:], minlength=(SYMBOLS + 1) ** 2)
        counts.append(pairs.reshape(SYMBOLS + 1, SYMBOLS + 1)[:SYMBOLS, :SYMBOLS])
    return np.array(counts)


def find_known(text: str) -> list[Span]:
    """Secrets of known shape, by place, then in the order of KINDS; ends are exclusive."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def long_strings(text: str) -> list[tuple[int, int]]:
    """Places of long strings; a name and the value after its "=" are strings of their own.

    Parts of fewer than MIN_VALUE characters say little alone. They are left
    out beside a longer one; without one the string stays whole.
    """
    found = []
    for m in _LONG.finditer(text):
        parts = [(m.start() + p.start(), m.start() + p.end()) for p in _PART.finditer(m.group())]
        found += [(a, b) for a, b in parts if b - a >= MIN_VALUE] or [m.span()]
    return found


def apart(places: list[tuple[int, int]], known: list[Span]) -> list[tuple[int, int]]:
    """Those ``places`` that overlap no known span; both come in order of their start."""
    made, reach, i = [], 0, 0
    for start, end in places:
        while i < len(known) and known[i][1] < end:
            reach = max(reach, known[i][2])
            i += 1
        if reach <= start:
            made.append((start, end))
    return made


def find_all(text: str, model: RandomStringModel) -> tuple[list[Span], list[Span]]:
    """The known-shape spans, and these with random-looking strings outside them added."""
    known = find_known(text)
    free = apart(long_strings(text), known)
    added = [(ADDED_KIND, a, b) for a, b in free if model.score(text[a:b]) >= MIN_RATIO]
    return known, sorted(known + added, key=lambda s: (s[1], (*KINDS, ADDED_KIND).index(s[0]))) if added else known


def labelled_strings(text: str) -> tuple[list[str], list[str]]:
    """Ordinary and random strings of a text: words outside known secrets, and the values of long known secrets."""
    known = find_known(text)
    if not known:
        return _WORD.findall(text), []
    values = [_ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end] for kind, start, end in known]
    words = apart([m.span() for m in _WORD.finditer(text)], known)
    return [text[a:b] for a, b in words], [v for v in values if len(v) >= MIN_VALUE]


def fit_random_strings(docs: DataFrame, text_col: str = "text") -> RandomStringModel:
    """Train on the known secrets and the other words of all documents.

    Each task returns character-pair counts, so only small tables travel.
    """

    def apply(texts: list[str]):
        found = [labelled_strings(t) for t in texts]
        counts = count_pairs([w for words, _ in found for w in words], [v for _, values in found for v in values])
        at = np.flatnonzero(counts)
        empty: list = [[] for _ in texts[1:]]
        return [at.tolist(), *empty], [counts.ravel()[at].tolist(), *empty]

    fields = [T.StructField("pair", T.ArrayType(T.LongType())), T.StructField("n", T.ArrayType(T.LongType()))]
    pairs = map_texts(docs, [], text_col, lambda: apply, fields).select(F.explode(F.arrays_zip("pair", "n")).alias("c"))
    counts = np.zeros(2 * SYMBOLS * SYMBOLS)
    for pair, n in pairs.groupBy("c.pair").agg(F.sum("c.n")).collect():  # at most 2 * SYMBOLS^2 rows
        counts[pair] = n
    return from_counts(counts.reshape(2, SYMBOLS, SYMBOLS))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(
    docs: DataFrame, model: RandomStringModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row its ``id_col``, known-shape secrets (``known_spans``) and all of them (``spans``).

    Spans read ``kind:start:end``, joined by commas, in code points with an
    exclusive end. Null and empty texts have none; repeated rows repeat.
    """

    def apply(texts: list[str]):
        both = [find_all(t, model) for t in texts]
        counts = [[sum(s[0] == k for s in known) for known, _ in both] for k in KINDS]
        return *counts, [written(k) for k, _ in both], [written(a) for _, a in both]

    fields = [T.StructField(f"n_{k}", T.LongType()) for k in KINDS]
    fields += [T.StructField("known_spans", T.StringType()), T.StructField("spans", T.StringType())]
    return map_texts(docs, [id_col], text_col, lambda: apply, fields)


def masked(text: str, model: RandomStringModel, mask: str = "[secret]") -> str:
    """The text with every secret replaced by ``mask``; overlapping ones share one."""
    made, at = [], 0
    for _, start, end in find_all(text, model)[1]:
        if start >= at:
            made += [text[at:start], mask]
        at = max(at, end)
    return "".join([*made, text[at:]]) if made else text


def mask_secrets(docs: DataFrame, model: RandomStringModel, text_col: str, masked_col: str) -> DataFrame:
    """All columns of ``docs`` and ``masked_col``, its text without secrets (null texts: empty)."""

    def load():
        return lambda texts: [[masked(t, model) for t in texts]]

    return map_texts(docs, docs.columns, text_col, load, [T.StructField(masked_col, T.StringType())])
