"""Token ids on disk: each document compressed on its own with a shared dictionary.

A store is a folder of two Parquet tables. ``shards`` has one row per run of
documents in id order: the compressed documents back to back in ``data``,
their ids and end offsets as the index, and the hash of the dictionary they
need. ``dictionary`` holds the zstandard dictionary under that hash. A short
document is read by its offsets, without touching its neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.byte_tokens import byte_tokens
from adlens.llm.texts import map_texts

DICTIONARY_BYTES, SAMPLE_DOCS = 64 * 1024, 2_000
SHARD_BYTES, RANGE_DOCS, MAX_RANGES = 4 << 20, 1_000, 10_000
SHARD_SCHEMA = (
    "range int, shard int, dictionary_hash string, width int, first_id long, last_id long, n_tokens long, "
    "doc_ids array<long>, ends array<long>, data binary"
)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of serialized id arrays; of too few samples to train on, simply their last bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_token_store(
    docs: DataFrame, description: str, end_id: int, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, end it with ``end_id`` and write the store to a new folder ``path``.

    The ids of ``id_col`` are integers, not null. A null or empty text is
    ``end_id`` alone; documents with the same id stay apart. Ids take two
    bytes each when the vocabulary allows. The dictionary is trained on the
    documents of SAMPLE_DOCS ids, picked by hash; it affects only the size.
    """
    spark = docs.sparkSession
    encoder = byte_tokens(description)
    width = 2 if max(len(encoder.begins_with_space) - 1, end_id) < 1 << 16 else 4

    def load():
        encode, end = byte_tokens(description).encode, np.array([end_id], "<u4").tobytes()
        return lambda texts: [[np.frombuffer(i + end, "<u4").astype(f"<u{width}").tobytes() for i in encode(texts)]]

    ids = T.StructField("ids", T.BinaryType())
    chosen = docs.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_DOCS)
    sample = docs.join(F.broadcast(chosen.distinct()), id_col, "left_semi")  # SAMPLE_DOCS ids at most
    content = train_dictionary([r.ids for r in map_texts(sample, [], text_col, load, [ids]).collect()])
    mark = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(mark, content)], "hash string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    ranges = min(MAX_RANGES, max(1, docs.count() // RANGE_DOCS))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = docs.agg(F.percentile_approx(F.col(id_col).cast("long"), shares, 20 * ranges)).first()[0] if shares else []
    bounds = np.unique(np.array(bounds or [], np.int64))

    def load_frames():
        encode_all, packer = load(), zstandard.ZstdCompressor(level=3, dict_data=_dictionary(content))

        def apply(texts: list[str], kept: list[pa.Array]):
            arrays = encode_all(texts)[0]
            ids = kept[0].fill_null(np.iinfo(np.int64).min).to_numpy()
            return [packer.compress(a) for a in arrays], [len(a) // width for a in arrays], np.searchsorted(bounds, ids)

        return apply

    fields = [T.StructField("frame", T.BinaryType()), T.StructField("n", T.LongType()), T.StructField("range", T.LongType())]
    with_long_id = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("_text"))
    dealt = map_texts(with_long_id, [id_col], "_text", load_frames, fields, with_kept=True)
    ordered = dealt.repartition("range").sortWithinPartitions("range", id_col)
    ordered.mapInArrow(lambda batches: _shards(batches, mark, width), SHARD_SCHEMA).write.parquet(f"{path}/shards")


def _shards(batches: Iterator[pa.RecordBatch], mark: str, width: int) -> Iterator[pa.RecordBatch]:
    """Shard rows of documents sorted by range and id; a shard ends with its range or at SHARD_BYTES."""
    schema = pa.schema(
        [("range", pa.int32()), ("shard", pa.int32()), ("dictionary_hash", pa.string()), ("width", pa.int32())]
        + [(n, pa.int64()) for n in ("first_id", "last_id", "n_tokens")]
        + [("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.binary())]
    )
    at = shard = size = n_tokens = 0
    ids: list[int | None] = []
    frames: list[bytes] = []

    def close() -> pa.RecordBatch:
        known = [i for i in ids if i is not None] or [None]
        row = (at, shard, mark, width, known[0], known[-1], n_tokens, ids, np.cumsum([*map(len, frames)]).tolist(), b"".join(frames))
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema=schema)

    for batch in batches:
        for doc_id, frame, n, bucket in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if ids and (bucket != at or size >= SHARD_BYTES):
                yield close()
                shard = shard + 1 if bucket == at else 0
                ids, frames, size, n_tokens = [], [], 0, 0
            at = bucket
            ids.append(doc_id)
            frames.append(frame)
            size, n_tokens = size + len(frame), n_tokens + n
    if ids:
        yield close()


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    """The store's one dictionary by its hash, checked against its content."""
    found = {r.hash: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    if any(hashlib.sha256(c).hexdigest() != h for h, c in found.items()):
        raise ValueError(f"the dictionary in {path} does not match its hash")
    return found


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """``range``, ``shard`` and ``shard_start``: how many ids the store holds before each shard."""
    sizes = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards").select("range", "shard", "n_tokens")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over MAX_RANGES rows at most
    ranges = sizes.groupBy("range").agg(F.sum("n_tokens").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("range_start")
    )
    inside = Window.partitionBy("range").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(ranges, "range")
        .select("range", "shard", (F.col("range_start") + F.col("inside")).alias("shard_start"))
    )


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: ``doc_id``, ``range``, ``shard``, ``start`` in the shard and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. With ``doc_ids``
    only shards whose id span holds one of them are read, and of these only
    the wanted documents are decompressed.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        spans = [F.lit(i).between(F.col("first_id"), F.col("last_id")) for i in sorted(wanted)]
        shards = shards.filter(F.exists(F.array(*spans), lambda hit: hit)) if spans else shards.limit(0)
    contents = _dictionaries(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {h: zstandard.ZstdDecompressor(dict_data=_dictionary(c)) if c else zstandard.ZstdDecompressor() for h, c in contents.items()}
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {n: batch.column(n)[row] for n in batch.schema.names}
                data, unpack = shard["data"].as_buffer(), readers[shard["dictionary_hash"].as_py()].decompress
                width, begin, start = shard["width"].as_py(), 0, 0
                made = []
                for doc_id, end in zip(shard["doc_ids"].as_py(), shard["ends"].as_py(), strict=True):
                    frame, begin = data[begin:end], end
                    if wanted is None or doc_id in wanted:
                        made.append((doc_id, start, np.frombuffer(unpack(frame), f"<u{width}").astype("<u4").tobytes()))
                    start += zstandard.frame_content_size(frame) // width
                ids, starts, arrays = zip(*made, strict=True) if made else ((), (), ())
                place = [pa.array([shard[n].as_py()] * len(made), pa.int32()) for n in ("range", "shard")]
                columns = [pa.array(ids, pa.int64()), *place, pa.array(starts, pa.int64()), pa.array(arrays, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "range", "shard", "start", "ids"])

    return shards.mapInArrow(run, "doc_id long, range int, shard int, start long, ids binary")
