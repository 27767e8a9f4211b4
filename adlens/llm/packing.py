"""Pack tokenised documents into training sequences of limited length.

Documents longer than a sequence are cut into full pieces, the first one
taking what is left over. Pieces are dealt to groups by hash, and each group
is packed on its own, longest first. A piece goes to the open sequence that
has room in every respect (tokens, number of pieces, attention cost, which is
the sum of squared lengths) and whose weighted residual after it is smallest.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.byte_tokens import byte_tokens
from adlens.llm.staging import stage
from adlens.llm.texts import map_texts

GROUP_PIECES, GROUP_SEQUENCES = 4_096, 1_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold. The defaults for pieces and cost never bind before tokens do."""

    tokens: int = 2_048
    pieces: int | None = None
    cost: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def limits(self) -> np.ndarray:
        most = (self.tokens, self.pieces or self.tokens, self.cost or self.tokens**2)
        if most[1] < 1 or most[2] < self.tokens**2:
            raise ValueError("a sequence must have room for one full piece")
        return np.array(most, np.int64)


def pack(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed longest first."""
    limits = capacity.limits()
    scale = np.array(capacity.weights) / limits
    order = np.argsort(-lengths, kind="stable")
    shortest = int(lengths.min()) if len(lengths) else 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, number, opened = np.empty((len(lengths), 3), np.int64), np.empty(len(lengths), np.int64), 0
    live = 0  # rows of left and number in use; full sequences leave them
    for i in order:
        size = int(lengths[i])
        need = np.array((size, 1, size * size), np.int64)
        after = left[:live] - need
        fits = np.flatnonzero((after >= 0).all(axis=1))
        if len(fits):
            at = fits[np.argmin((np.square(after[fits] * scale)).sum(axis=1))]
        else:
            at, left[live], number[live] = live, limits, opened
            live, opened = live + 1, opened + 1
        sequence[i], offset[i] = number[at], limits[0] - left[at, 0]
        left[at] -= need
        if left[at, 0] < shortest or left[at, 1] == 0:
            live -= 1
            left[at], number[at] = left[live], number[live]
    return sequence, offset


def cut_pieces(
    docs: DataFrame,
    description: str,
    end_id: int,
    tokens: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: ``id_col``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids and ``end_id``; a null or empty text is
    ``end_id`` alone. ``with_ids`` adds ``ids``, the piece's token ids as
    little-endian unsigned 32-bit integers.
    """

    def load():
        encoder = byte_tokens(description)
        end = np.array([end_id], "<u4").tobytes()

        def apply(texts: list[str]):
            starts, lengths, sums, parts = [], [], [], []
            for ids in encoder.encode(texts):
                ids += end
                n = len(ids) // 4
                first = n % tokens or tokens
                cuts = [0, *range(first, n + 1, tokens)]
                starts.append(cuts[:-1])
                lengths.append(np.diff(cuts).tolist())
                pieces = [ids[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:], strict=False)]
                sums.append([zlib.crc32(p) for p in pieces])
                parts.append(pieces)
            return (starts, lengths, sums, parts) if with_ids else (starts, lengths, sums)

        return apply

    names = ["start", "length", "ids_crc32"]
    fields = [T.StructField(n, T.ArrayType(T.LongType())) for n in names]
    if with_ids:
        names.append("ids")
        fields.append(T.StructField("ids", T.ArrayType(T.BinaryType())))
    cut = map_texts(docs, [id_col], text_col, load, fields)
    return cut.select(id_col, F.posexplode(F.arrays_zip(*names)).alias("piece", "_p")).select(
        id_col, "piece", *(F.col(f"_p.{n}").alias(n) for n in names)
    )


def pack_documents(
    docs: DataFrame,
    description: str,
    end_id: int = 0,
    capacity: Capacity | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_pieces: int = GROUP_PIECES,
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of ``cut_pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    Sequences are gapless from offset 0. Repeated rows are packed as
    documents of their own. Each group leaves at most a few sequences part
    empty, so it has tokens for about GROUP_SEQUENCES sequences or more, and
    about ``group_pieces`` pieces or more. ``with_ids`` adds each piece's token
    ids, which ``sequence_ids`` joins to whole sequences.
    """
    capacity = capacity or Capacity()
    cut = cut_pieces(docs, description, end_id, capacity.tokens, id_col, text_col, with_ids)
    pieces = stage(cut, "pieces", "zstd")
    count, total = pieces.agg(F.count("*"), F.sum("length")).first()
    groups = max(1, min(round(count / group_pieces), round((total or 0) / (capacity.tokens * GROUP_SEQUENCES))))
    group = F.pmod(F.xxhash64(id_col, "piece"), F.lit(groups)).alias("sequence_id")

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(pdf["length"].to_numpy(), capacity)
        return pdf.assign(sequence_id=(pdf["sequence_id"].to_numpy() << 32) + sequence, offset=offset)

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.select("*", group).groupBy("sequence_id").applyInPandas(place, schema)


def sequence_ids(packed: DataFrame) -> DataFrame:
    """What a trainer reads: one row per sequence of ``pack_documents(..., with_ids=True)``.

    ``ids`` holds the sequence's token ids as little-endian unsigned 32-bit
    integers, and ``lengths`` those of its pieces in order, so that attention
    can stay within each. A row is no larger than the sequence's capacity.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias("pieces")
    joined = F.unhex(F.array_join(F.transform("pieces.ids", F.hex), ""))
    return packed.groupBy("sequence_id").agg(pieces).select(
        "sequence_id", F.col("pieces.length").alias("lengths"), joined.alias("ids")
    )
