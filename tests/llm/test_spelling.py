"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random

from adlens.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    draw = random.Random(5)
    counts = {"".join(draw.choices("abÿ", k=draw.randint(1, 6))): 10 ** draw.randint(0, 4) for _ in range(400)}
    counts |= {"letters": 3000, "leters": 200, "lleters": 11, "letterss": 3000, "lettres": 5, "a": 1, "aa": 10, "aaa": 100}
    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    found = spelling.spelling_variants(words).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(counts)
    assert len(found) == len(counts)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_HELD_WORDS", 1)
    texts = ["Straßen STRASSEN strassen", "ÉCOLIERS Écoliers-écoliers", None, "", "short words", "x1abcdefg2" * 3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {"straßen": 1, "strassen": 2, "Écoliers": 2, "écoliers": 1, "abcdefg": 3}
