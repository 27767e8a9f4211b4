"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a document's word shingles in 64 bits; documents are
linked when few bits differ. Fingerprints are compared in groups that agree
on some of their bits, chosen so that any two within the distance share at
least one group. Within a group the comparison is bit-sliced: one array per
bit position holds that bit of 64 fingerprints in each machine word, and
carry-save counters add up the differing bits of all of them at once. Words
whose 64 fingerprints are all too far away are dropped half way.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.components import connected_components
from adlens.llm.staging import stage
from adlens.llm.texts import fresh_name, map_texts
from adlens.llm.tiles import TILE_KEYS, merge_groups, spread

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
GROUP_ROWS, TILE_ROWS, QUERY_ROWS = 512, 2048, 256
_SEED = 42
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the XXH64 hashes of the text's word shingles, as a signed long.

    A-Z are lowered and words end at ASCII white space. A text of fewer
    words is one shingle; one without words has fingerprint 0.
    """
    joined = b" ".join(text.encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    if len(gaps) < words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, _SEED)], np.uint64)
    else:
        starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter(
            (digest(joined[s:e], _SEED) for s, e in zip(starts, ends[words - 1 :], strict=False)), np.uint64
        )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def agreement_masks(rows: int, max_distance: int, group_rows: int = GROUP_ROWS) -> list[int]:
    """Bit masks such that fingerprints within the distance are equal under at least one.

    The 64 bits are cut into blocks, more than can differ; every choice of
    blocks that may be the equal ones is a mask. More rows need masks of more
    bits, so that a group keeps about ``group_rows`` fingerprints.
    """
    need = max(0, ceil(log2(max(rows, 1) / group_rows)))
    for equal in range(1, 64 - max_distance):
        blocks = np.array_split(np.arange(64), max_distance + equal)
        if equal * len(blocks[-1]) >= need or len(blocks[-1]) < 4:
            break
    masks = (sum(1 << int(bit) for bit in np.concatenate(c)[:need]) for c in combinations(blocks, equal))
    return list(dict.fromkeys(masks))


def near_rows(prints: np.ndarray, queries: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query index, row index) of fingerprints within ``max_distance`` (at most 7) bits."""
    width = -(-len(prints) // 64)
    bits = np.zeros((width * 64, 64), np.uint8)
    bits[: len(prints)] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)  # bit position x word of 64 rows
    asked = (np.unpackbits(queries.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") * _ALL).astype(np.uint64)

    def add(counters: list[np.ndarray], differs: np.ndarray) -> None:
        for i in range(3):
            carry = counters[i] & differs
            counters[i] ^= differs
            differs = carry
        counters[3] |= differs

    def within(counters: list[np.ndarray]) -> np.ndarray:
        one, two, four, more = counters
        far = more.copy()
        for value in range(max_distance + 1, 8):
            same = ~more
            for bit, counter in ((1, one), (2, two), (4, four)):
                same &= counter if value & bit else ~counter
            far |= same
        return ~far

    counters = [np.zeros((len(queries), width), np.uint64) for _ in range(4)]
    for bit in range(32):
        add(counters, planes[bit] ^ asked[:, bit, None])
    q, w = np.nonzero(within(counters))
    counters = [c[q, w] for c in counters]
    for bit in range(32, 64):
        add(counters, planes[bit][w] ^ asked[q, bit])
    left = within(counters)
    at = np.flatnonzero(left)
    hits = np.unpackbits(left[at].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    cell, lane = np.nonzero(hits)
    rows = w[at][cell] * 64 + lane
    real = rows < len(prints)
    return q[at][cell][real], rows[real]


def group_rows(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint the index of the first one that links lead to."""
    first = np.arange(len(prints))
    for start in range(0, len(prints), QUERY_ROWS):
        query, row = near_rows(prints, prints[start : start + QUERY_ROWS], max_distance)
        merge_groups(first, query + start, row)
    return first


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that join all fingerprints within reach of each other, as pairs of fingerprints.

    ``prints`` has distinct ``fingerprint`` values. A group returns one link
    per member to the group's first, not all pairs.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7 bits")
    masks = agreement_masks(prints.count(), max_distance)
    shared = [F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shared") for m in masks]
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), s) for i, s in enumerate(shared))))
    keyed = prints.withColumn("_key", keys).select("fingerprint", "_key.mask", "_key.shared")

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        prints = np.sort(tile["fingerprint"].to_numpy())
        first = group_rows(prints.view(np.uint64), max_distance)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"p": prints[linked], "q": prints[first[linked]]})

    tiles = spread(keyed, ["mask", "shared"], "fingerprint", TILE_ROWS)
    return tiles.groupBy("mask", "shared", *TILE_KEYS).applyInPandas(link, "p long, q long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def with_fingerprints(
    docs: DataFrame, keep: list[str], text_col: str = "text", words: int = SHINGLE_WORDS, name: str = "fingerprint"
) -> DataFrame:
    """``keep`` columns and each whole text's fingerprint (long)."""

    def load():
        return lambda texts: [[fingerprint(t, words) for t in texts]]

    return map_texts(docs, keep, text_col, load, [T.StructField(name, T.LongType())])


def fingerprint_groups(prints: DataFrame, least: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint`` and the least value of column ``least`` in its group, one row per fingerprint.

    ``prints`` has distinct ``fingerprint`` values. A group holds all that a
    chain of links leads to; nulls in ``least`` are passed over.
    """
    components = connected_components(fingerprint_links(prints, max_distance))
    grouped = stage(
        prints.join(components, prints["fingerprint"] == components["node"], "left").select(
            "fingerprint", least, F.coalesce("component", "fingerprint").alias("_group")
        ),
        "fingerprint-groups",
    )
    firsts = grouped.groupBy("_group").agg(F.min(least).alias(least))
    return grouped.drop(least).join(firsts, "_group").drop("_group")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` of every row.

    The component is the least id that a chain of links leads to; ids are
    integers. Equal fingerprints are linked, so texts without words form one
    group. A row with a null id gets its fingerprint's component but cannot
    name one; repeated rows repeat in the result.
    """
    marked = stage(with_fingerprints(docs, [id_col], text_col, words), "fingerprints")
    owners = marked.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("component_id"))
    groups = fingerprint_groups(stage(owners, "distinct-fingerprints"), "component_id", max_distance)
    return marked.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def distinct_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row of ``docs`` per group of near duplicates: that of the least id, null ids last.

    Rows are told apart by their texts alone, so ids may repeat or be null.
    """
    row, mark = fresh_name(docs, "row"), fresh_name(docs, "fingerprint")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    # Written once, so that the row numbers stay the same.
    marked = stage(with_fingerprints(numbered, numbered.columns, text_col, words, mark), "marked-documents")
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    firsts = marked.groupBy(F.col(mark).alias("fingerprint")).agg(F.min(order).alias("first"))
    groups = fingerprint_groups(stage(firsts, "distinct-fingerprints"), "first", max_distance)
    chosen = groups.select(F.col("first.row").alias(row)).distinct()
    return marked.join(chosen, row, "left_semi").select(*docs.columns)
