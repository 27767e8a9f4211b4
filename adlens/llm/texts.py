"""Run a text function over a DataFrame in Arrow batches.

Only the columns asked for travel to Python, the kept ones pass through
untouched (any type, nulls included), and results go back in small slices, so
a task's memory does not grow with its partition.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_CHARS = 4_000_000
SLICE_ROWS = 512

TextFunction = Callable[..., Sequence[Sequence]]


def slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of row runs of at most SLICE_ROWS rows and about SLICE_CHARS characters."""
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and (i - start == SLICE_ROWS or chars + len(text) > SLICE_CHARS):
            yield start, i
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text_col: str,
    load: Callable[[], TextFunction],
    fields: Sequence[T.StructField],
    with_kept: bool = False,
) -> DataFrame:
    """``keep`` columns plus ``fields`` computed from each row's whole text.

    ``load`` runs once per task and returns a function from a list of texts
    to one list of values per field; with ``with_kept`` the function also gets
    the kept columns as Arrow arrays. A null text counts as an empty one.
    """
    schema = T.StructType([*(docs.schema[c] for c in keep), *fields])
    types = [_arrow_type(f.dataType) for f in fields]
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = load()
        for batch in batches:
            texts = [t or "" for t in batch.column(len(keep)).to_pylist()]
            for start, end in slices(texts):
                kept = [batch.column(i).slice(start, end - start) for i in range(len(keep))]
                values = apply(texts[start:end], kept) if with_kept else apply(texts[start:end])
                made = [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=names)

    text = F.col(text_col).cast("string").alias(fresh_name(docs, "text_in"))
    return docs.select(*keep, text).mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    simple = {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(),
        T.StringType: pa.string(), T.BinaryType: pa.binary(), T.BooleanType: pa.bool_(),
    }
    return simple[type(kind)]


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, or the first of base_1, base_2, ... that no column of df has."""
    taken = {c.lower() for c in df.columns}
    name, n = base, 0
    while name.lower() in taken:
        n += 1
        name = f"{base}_{n}"
    return name


def split_remainder(id_col: str, folds: int) -> Column:
    """Which of ``folds`` folds a row belongs to: crc32 of its id as text, modulo folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR), read where the job starts.

    The content travels with the tasks, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
