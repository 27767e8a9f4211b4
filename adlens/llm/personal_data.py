"""Personal data in whole texts, written plainly or disguised.

Plain identifiers are matched in the text as it stands. Then small
transducers rewrite disguises (look-alike letters, digits spelled as words,
"at" and "dot" for @ and .) while noting which source characters each
rewritten one came from; identifiers that only appear after rewriting are
mapped back to the source characters they cover.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adlens.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters and digits of other scripts that look like ASCII ones.
_LOOKALIKES = {
    **dict(zip("АВЕЅІЈКМНОРСТХУаеіјорсухѕԁɡ", "ABESIJKMHOPCTXYaeijopcyxsdg", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEZHIKMNOPTYXo", strict=True)),
    **{chr(0xFF01 + i): chr(0x21 + i) for i in range(94)},
    **{chr(zero + i): str(i) for zero in (0x660, 0x6F0, 0x966) for i in range(10)},
}
_LOOKALIKE = re.compile("[" + re.escape("".join(_LOOKALIKES)) + "]")
_PLAIN_FORM = str.maketrans(_LOOKALIKES)

_NUMBERS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_NUMBER = "(?:" + "|".join(_NUMBERS) + ")"
_DOT = r"(?:\x20*[\[({<]\x20*(?:dot|\.)\x20*[\])}>]\x20*|\x20dot\x20)"
_DIGITS = rf"(?:{_NUMBER}|(?<![0-9])[0-9]++)(?![a-z])"
_SPELLED = re.compile(rf"(?<![a-z])(?:plus\x20+)?{_DIGITS}(?:(?:[\x20-]|{_DOT}){_DIGITS})+", re.I | re.A)
_SPELLED_PART = re.compile(rf"plus\x20+|{_NUMBER}|[0-9]+|{_DOT}|[\x20-]", re.I | re.A)
_DISGUISED_EMAIL = re.compile(
    r"(?P<at>(?<=[a-z0-9])(?:\x20*[\[({<]\x20*(?:at|@)\x20*[\])}>]\x20*|\x20at\x20|@))"
    rf"[a-z0-9-]+(?:(?:{_DOT}|\.)[a-z0-9-]+)+",
    re.I | re.A,
)
_DOTS = re.compile(_DOT, re.I | re.A)
#: The part before an "at", for text read backwards: words joined by disguised dots.
_LOCAL_BACKWARDS = re.compile(
    r"[a-z0-9._%+-]+(?:(?:\x20*[\])}>]\x20*(?:tod|\.)\x20*[\[({<]\x20*|\x20tod\x20)[a-z0-9._%+-]+)*", re.I | re.A
)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Identifiers as written: by kind in the order of KINDS, then by place; ends are exclusive."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > end and not _NOT_LOCAL.match(text, start - 1):
                start -= 1
            if start < at:
                end = domain.end()
                found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m.groups()]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m.group())
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Edits that write number words, and the disguised dots between numbers, as signs.

    The space or hyphen between two number words goes; beside digits it stays.
    """
    made = []
    for run in _SPELLED.finditer(text):
        parts = [(m.start(), m.end(), m.group().lower()) for m in _SPELLED_PART.finditer(text, run.start(), run.end())]
        has_words = any(word in _NUMBERS for _, _, word in parts)
        for i, (start, end, word) in enumerate(parts):
            if word in _NUMBERS:
                made.append((start, end, _NUMBERS[word]))
            elif word[0] == "p":
                if has_words:
                    made.append((start, end, "+"))
            elif "dot" in word or "." in word:
                made.append((start, end, "."))
            elif word in " -" and parts[i - 1][2] in _NUMBERS and parts[i + 1][2] in _NUMBERS:
                made.append((start, end, ""))
    return made


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """Disguised pieces as (start, end, plain form), in order and apart from each other."""
    spelled = _spelled_digits(text)
    starts, made = [e[0] for e in spelled], list(spelled)
    backwards, before = None, 0
    for mail in _DISGUISED_EMAIL.finditer(text):
        backwards = backwards or text[::-1]
        at = mail.start("at")
        local = _LOCAL_BACKWARDS.match(backwards, len(text) - at)
        dots = [(d.start(), d.end(), ".") for d in _DOTS.finditer(text, max(before, len(text) - local.end()), at)]
        dots += [(d.start(), d.end(), ".") for d in _DOTS.finditer(text, mail.end("at"), mail.end())]
        before = mail.end()
        if dots or len(mail["at"].strip()) > 2:  # " at " alone is an ordinary word
            for edit in ((at, mail.end("at"), "@"), *dots):
                i = bisect_left(starts, edit[1])
                if i == 0 or spelled[i - 1][1] <= edit[0]:
                    made.append(edit)
    return sorted(made)


def find_disguised(text: str) -> list[Span]:
    """Identifiers that only appear once disguises are undone, as spans of the source text."""
    lookalikes = not text.isascii() and _LOOKALIKE.search(text) is not None
    plain = text.translate(_PLAIN_FORM) if lookalikes else text  # one character for one
    edits = _rewrites(plain)
    if not edits and not lookalikes:
        return []
    pieces, at, length = [], 0, 0
    outs, sources, ends = [0], [0], [None]  # where runs of the rewritten text start, there and in the source
    for start, end, form in edits:
        pieces += [plain[at:start], form]
        length += start - at
        outs += [length, length + len(form)]
        sources += [start, end]
        ends += [end, None]
        length, at = length + len(form), end
    rewritten = "".join([*pieces, plain[at:]])

    def source(i: int, last: bool) -> int:
        run = bisect_right(outs, i) - 1
        if ends[run] is not None:
            return ends[run] if last else sources[run]
        return sources[run] + i - outs[run] + last

    found = []
    for kind, start, end in find_plain(rewritten):
        a, b = source(start, False), source(end - 1, True)
        if text[a:b] != rewritten[start:end]:
            found.append((kind, a, b))
    return found


def find_all(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans, and all spans with the disguised ones added; both by kind, then place."""
    plain = find_plain(text)
    added = set(find_disguised(text)) - set(plain)
    if not added:
        return plain, plain
    return plain, sorted({*plain, *added}, key=lambda s: (KINDS.index(s[0]), s[1:]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its ``id_col``, the plain identifiers (``plain_spans``) and all of them (``spans``).

    Spans read ``kind:start:end``, joined by commas, in code points with an
    exclusive end. Null and empty texts have none; repeated rows repeat.
    """

    def apply(texts: list[str]):
        both = [find_all(t) for t in texts]
        counts = [[sum(s[0] == k for s in plain) for plain, _ in both] for k in KINDS]
        return *counts, [written(p) for p, _ in both], [written(a) for _, a in both]

    fields = [T.StructField(f"n_{k}", T.LongType()) for k in KINDS]
    fields += [T.StructField("plain_spans", T.StringType()), T.StructField("spans", T.StringType())]
    return map_texts(docs, [id_col], text_col, lambda: apply, fields)


def masked(text: str) -> str:
    """The text with every identifier replaced by its kind, as ``[email]``; overlapping ones share one mark.

    Of identifiers that start at the same place the longest names the mark.
    """
    made, at = [], 0
    for kind, start, end in sorted(find_all(text)[1], key=lambda s: (s[1], -s[2])):
        if start >= at:
            made += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*made, text[at:]]) if made else text


def mask_personal_data(docs: DataFrame, text_col: str, masked_col: str) -> DataFrame:
    """All columns of ``docs`` and ``masked_col``, its text without personal data (null texts: empty)."""
    field = T.StructField(masked_col, T.StringType())
    return map_texts(docs, docs.columns, text_col, lambda: lambda texts: [[masked(t) for t in texts]], [field])
