"""Train small models on an executor, so that samples never reach the job's driver."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

MAX_SAMPLE_BYTES = 256_000_000


def in_one_task(
    sample: DataFrame, work: Callable[[list[tuple]], Any], order: list[str], max_bytes: int = MAX_SAMPLE_BYTES
) -> Any:
    """What ``work`` makes of the rows of a bounded ``sample``, run in one task.

    Rows come by ``order`` and end where they pass ``max_bytes``, so that a
    sample of very long documents fits the task too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            if size > max_bytes:
                break
            size += batch.nbytes
            rows += zip(*(c.to_pylist() for c in batch.columns), strict=True)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(work(rows))], pa.binary())], names=["made"])

    ordered = sample.repartition(1).sortWithinPartitions(*order)
    found = ordered.mapInArrow(run, "made binary").first()
    return pickle.loads(found.made) if found else work([])  # Spark runs no task for an empty table
