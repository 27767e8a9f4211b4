"""Byte-level byte-pair encoding in which every distinct word is encoded once, and decoding.

Texts are split into words, and each block of documents keeps its distinct
words apart from the positions where they stand. The words alone are dealt
over the cluster by their hash, so all copies of a word meet in one task,
which encodes it once. The ids then go back to the blocks they came from and
are put in place by position. A frequent word travels once a block, however
often it occurs, so no word is a hot key.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.staging import stage_by_key

#: Splits a text into words: contractions, letters, digits, other signs (each with the space before it), white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 6_000_000
MAX_KNOWN_WORDS = 1_000_000


def read_ranks(content: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines()) if token}


class TokenTable:
    """The bytes of every token id; no larger than the vocabulary."""

    def __init__(self, ranks: str):
        self.tokens = {i: token for token, i in read_ranks(ranks).items()}

    def decode(self, ids: bytes) -> bytes:
        """The bytes of little-endian unsigned 32-bit ids, joined."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def token_table(ranks: str) -> TokenTable:
    return TokenTable(ranks)


def pack(parts: Sequence[bytes]) -> bytes:
    """Byte strings as one compressed value."""
    lengths = np.fromiter(map(len, parts), "<u4", len(parts))
    return zstandard.compress(np.uint32(len(parts)).tobytes() + lengths.tobytes() + b"".join(parts))


def unpack(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    count = int(np.frombuffer(data, "<u4", 1)[0])
    ends = 4 + 4 * count + np.cumsum(np.frombuffer(data, "<u4", count, 4), dtype=np.int64)
    starts = np.concatenate(([4 + 4 * count], ends[:-1])) if count else ends
    return [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed byte place by byte place, as high places are mostly 0."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(places.T).view("<u4").ravel()


class _Numbering(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class _Block:
    """Documents whose words are numbered together."""

    def __init__(self):
        self.words, self.ids, self.codes, self.counts, self.chars = _Numbering(), [], [], [], 0

    def add(self, key, text: str, split) -> None:
        found = np.fromiter(map(self.words.__getitem__, split(text)), np.uint32)
        self.ids.append(key)
        self.codes.append(found)
        self.counts.append(len(found))
        self.chars += len(text)

    def row(self, number: int, shares: int) -> tuple:
        """The block as a row: documents, words per document, positions, each word's share, and the words by share."""
        words = [w.encode() for w in self.words]
        share = np.fromiter((zlib.crc32(w) % shares for w in words), np.uint32, len(words))
        dealt = [[] for _ in range(shares)]
        for word, s in zip(words, share.tolist(), strict=True):
            dealt[s].append(word)
        return (
            number, self.ids, pack_numbers(np.array(self.counts, np.uint32)), pack_numbers(np.concatenate(self.codes)),
            pack_numbers(share), [pack(d) if d else None for d in dealt],
        )


def split_documents(docs: DataFrame, shares: int, id_col: str, text_col: str) -> DataFrame:
    """Blocks of documents, each with its distinct words in ``shares`` shares by hash."""
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("ids", T.ArrayType(id_type)),
        *(T.StructField(c, T.BinaryType()) for c in ("counts", "codes", "share")),
        T.StructField("words", T.ArrayType(T.BinaryType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(WORD_PATTERN).findall
        first = TaskContext.get().partitionId() << 32
        made, block, id_list = 0, _Block(), None

        def finish() -> pa.RecordBatch:
            values = block.row(first + made, shares)
            types = [pa.int64(), id_list, pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
            columns = [pa.array([v], type=t) for v, t in zip(values, types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            id_list = pa.list_(batch.column(0).type)
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                block.add(key, text.as_py() or "", split)
                if block.chars >= BLOCK_CHARS:
                    yield finish()
                    made, block = made + 1, _Block()
        if block.ids:
            yield finish()

    return docs.select(id_col, F.col(text_col).cast("string").alias("_text")).mapInArrow(run, schema)


def encode_words(words: DataFrame, ranks: str) -> DataFrame:
    """``words`` (columns block, share, words), with the packed words replaced by their packed ids.

    All copies of a share must be in one partition for each word to be
    encoded once; elsewhere it is encoded again, with the same result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The pattern takes a word whole, as it has been split off already.
        coder = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(ranks), special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                if len(known) > MAX_KNOWN_WORDS:
                    known.clear()
                found = unpack(batch.column(2)[i].as_py())
                for word in found:
                    if word not in known:
                        known[word] = np.array(coder.encode_ordinary(word.decode()), "<u4").tobytes()
                ids = pa.array([pack([known[w] for w in found])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:i + 1], batch.column(1)[i:i + 1], ids], ["block", "share", "ids"])

    return words.mapInArrow(run, "block long, share int, ids binary")


def encode_documents(
    docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", with_decoded: bool = False
) -> DataFrame:
    """``id_col`` and each whole text's token ids, little-endian unsigned 32-bit integers, in ``ids``.

    ``ranks`` is the content of a rank file. A null or empty text has no ids.
    Repeated rows and null document ids each give a row of their own.
    ``with_decoded`` adds ``decoded``, the bytes that the ids stand for: the
    ids of each distinct word are decoded once and put in place like the ids.
    """
    spark = docs.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Blocks are stored by number, so only words and ids are shuffled, not the positions.
    blocks = stage_by_key(split_documents(docs, shares, id_col, text_col), "word-blocks", "block", shares)
    words = blocks.select("block", F.posexplode("words").alias("share", "words")).filter("words IS NOT NULL")
    coded = encode_words(words.repartition(shares, "share"), ranks)
    made = ["ids", "decoded"] if with_decoded else ["ids"]
    schema = T.StructType([docs.schema[id_col], *(T.StructField(name, T.BinaryType()) for name in made)])

    def place(key: tuple, found: pa.Table, block: pa.Table) -> pa.Table:
        share = unpack_numbers(block["share"][0].as_py())
        ids = np.empty(len(share), object)
        order, at = np.argsort(share, kind="stable"), 0
        for packed in found.sort_by("share")["ids"]:
            part = unpack(packed.as_py())
            ids[order[at:at + len(part)]] = np.fromiter(part, object, len(part))
            at += len(part)
        codes, counts = (unpack_numbers(block[c][0].as_py()) for c in ("codes", "counts"))
        documents = np.split(codes, np.cumsum(counts)[:-1])
        columns = [pa.array([b"".join(ids[c]) for c in documents], pa.binary())]
        if with_decoded:
            words = np.fromiter(map(token_table(ranks).decode, ids), object, len(ids))
            columns.append(pa.array([b"".join(words[c]) for c in documents], pa.binary()))
        return pa.table([block["ids"].combine_chunks().flatten(), *columns], names=schema.names)

    stored = blocks.select("block", "ids", "counts", "codes", "share")
    return coded.groupBy("block").cogroup(stored.groupBy("block")).applyInArrow(place, schema)


def decode_documents(coded: DataFrame, ranks: str, keep: Sequence[str], ids_col: str = "ids") -> DataFrame:
    """``keep`` columns and the bytes that each row's token ids stand for, in ``decoded``.

    The table of token bytes is no larger than the vocabulary, so it is
    joined where the rows are and nothing is shuffled. Null ids decode to
    no bytes; an id outside the vocabulary raises.
    """
    schema = T.StructType([*(coded.schema[c] for c in keep), T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [token_table(ranks).decode(ids.as_py() or b"") for ids in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], names=schema.names)

    return coded.select(*keep, F.col(ids_col).alias("_ids")).mapInArrow(run, schema)
