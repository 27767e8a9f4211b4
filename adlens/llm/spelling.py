"""Group spelling variants of words by sorting the rotations of each word.

A word gets an end mark and is written out in all its rotations. Where two
words differ in one letter, the rotations that end with that letter agree in
everything before it. Where one word lacks a letter of the other, its own
whole rotation equals that common beginning. So every pair of words one edit
apart meets in a range of equal beginnings, and each range is scanned once.

A range holds at most one word per letter of the alphabet and one shorter
word, so no range grows with the data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.staging import stage

END = "$"
MIN_LETTERS, MIN_COUNT, MIN_RATIO = 7, 2, 10
MAX_HELD_WORDS = 100_000
_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def lower_latin(text: str) -> str:
    """``text`` with A-Z in lower case and every other character as it is."""
    return text.lower() if text.isascii() else text.translate(_UPPER)


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all whole texts.

    Words are maximal runs of Latin letters (A-Z and U+00C0 to U+00FF) of at
    least ``min_letters``, with A-Z in lower case. Null texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}").findall
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(words(lower_latin(text.as_py())))
                if len(held) > MAX_HELD_WORDS:
                    yield _counted(held)
                    held.clear()
        yield _counted(held)

    texts = docs.select(F.col(text_col).cast("string").alias("text")).dropna()
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(held: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"]
    )


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word: what it shares with its neighbours, and the letter left out.

    Each rotation gives two rows: ``shared`` without its last letter, which
    is in ``letter``, and ``shared`` whole with a null ``letter``.
    """
    marked, at = F.concat("word", F.lit(END)), F.col("at")
    size = F.length("word") + 1
    turned = words.select("n", marked.alias("marked"), F.explode(F.sequence(F.lit(1), size)).alias("at"))
    last = F.substr("marked", at, F.lit(1))
    before = F.concat(F.substr("marked", at + 1), F.substr("marked", F.lit(1), at - 1))
    whole = F.struct(F.concat(before, last).alias("shared"), F.lit(None).cast("string").alias("letter"))
    skipped = F.struct(before.alias("shared"), last.alias("letter"))
    rows = F.when(last == END, F.array(whole)).otherwise(F.array(whole, skipped))
    return turned.select("n", F.inline(rows))


def _word(shared: Column, letter: Column) -> Column:
    """The word that a rotation belongs to."""
    return F.concat(F.substring_index(shared, END, -1), F.coalesce(letter, F.lit("")), F.substring_index(shared, END, 1))


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (how many words are one edit away) and ``best``, the most frequent of them.

    ``words`` holds distinct ``word`` values with their count ``n``. An edit
    inserts, deletes or replaces one letter. ``best`` is a struct of the
    negative count and the word, so that the least of several is the most
    frequent one, ties going to the first in code-point order. Words without
    neighbours are left out.
    """
    ranges = rotations(words).groupBy("shared").agg(F.collect_list(F.struct("letter", "n")).alias("found"))
    named = F.transform(
        "found",
        lambda w: F.struct(
            (-w["n"]).alias("by"), _word(F.col("shared"), w["letter"]).alias("word"), w["letter"].isNull().alias("shorter"),
            # Taking out any letter of a run of equal ones gives the same word; only the run's first counts.
            F.coalesce(w["letter"] != F.right("shared", F.lit(1)), F.lit(True)).alias("first"),
        ),
    )
    members = ranges.filter(F.size("found") > 1).select(named.alias("found"))

    def near(word: Column) -> Column:
        return F.filter(
            "found",
            lambda other: (other["word"] != word["word"])
            & ((word["shorter"] == other["shorter"]) | (word["first"] & other["first"])),
        )

    each = members.select("found", F.explode("found").alias("one")).select("one.word", near(F.col("one")).alias("near"))
    best = F.array_min(F.transform("near", lambda o: F.struct(o["by"].alias("by"), o["word"].alias("word"))))
    return (
        each.select("word", F.size("near").cast("long").alias("n_near"), best.alias("best"))
        .filter("n_near > 0")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def spelling_variants(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Each word with its usual form and the root that its forms lead to.

    ``words`` holds distinct ``word`` values, without the end mark, and their
    count ``n``. ``form`` is the word's most frequent neighbour, if at least
    ``min_ratio`` times as frequent as the word, else null; ``form_n`` is its
    count. ``root`` is the last of the forms reached from the word, or the
    word itself. ``n_near`` counts its neighbours. Null words are left out.
    """
    words = stage(words.select("word", "n").dropna(), "words")
    none = F.lit(None).cast("struct<by:bigint,word:string>")
    known = neighbours(words).select("word", F.lit(None).cast("long").alias("n"), "n_near", "best")
    both = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), none.alias("best")).unionByName(known)
    found = both.groupBy("word").agg(F.max("n").alias("n"), F.max("n_near").alias("n_near"), F.min("best").alias("best"))
    is_form = -F.col("best.by") >= min_ratio * F.col("n")
    found = stage(
        found.select(
            "word", F.when(is_form, F.col("best.word")).alias("form"), "n", "n_near",
            F.when(is_form, -F.col("best.by")).alias("form_n"),
        ),
        "word-forms",
    )
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(found: DataFrame) -> DataFrame:
    """``word`` and ``root`` for the words that have a form.

    Each form is at least ``min_ratio`` times as frequent as the one before,
    so chains are short; every round doubles the steps taken.
    """
    steps = stage(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(further, "root", "left")
        moved = stage(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")), "word-roots")
        steps = moved.select("word", "root")
        if moved.filter("on").isEmpty():
            return steps
