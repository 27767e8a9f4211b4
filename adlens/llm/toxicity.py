"""Toxicity scores learnt from confirmed toxic documents and unlabelled text.

Unlabelled text holds toxic documents too, so it cannot stand for the clean
class. The training risk corrects for them with the class prior: the clean
risk is that of the unlabelled sample less the prior's share of the toxic
sample, and it is kept from going below zero, where it would only overfit
(non-negative positive-unlabelled learning).

The model is linear in the words and word stems that toxic documents hold
clearly more often than unlabelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.hashed_features import word_stems
from adlens.llm.staging import stage
from adlens.llm.texts import map_texts
from adlens.llm.training import in_one_task

MAX_POSITIVE, BLOCK_ROWS = 3_000, 8_000
MIN_DOCUMENTS, MIN_Z, MAX_FEATURES = 4, 4.0, 4_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the score of a text with none of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        found = word_stems(text)
        at = np.searchsorted(self.features, found)
        at[at == len(self.features)] = 0
        z = self.bias + float(self.weights[at[self.features[at] == found]].sum()) if len(self.features) else self.bias
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, n_features: int, steps: int = 400, rate: float = 0.05
) -> np.ndarray:
    """Weights of the features and the bias; documents are arrays of distinct feature numbers.

    ``prior`` is the toxic share of unlabelled text.
    """
    docs = [*positive, *unlabelled]
    row, col = np.repeat(np.arange(len(docs)), [len(d) for d in docs]), np.concatenate(docs).astype(np.int64)
    n_pos, n_unl = len(positive), len(unlabelled)
    weights, bias = np.zeros(n_features), float(np.log(prior / (1 - prior)))
    moment, spread = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(row, weights[col], minlength=len(docs))
        toxic = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        clean_risk = as_clean[n_pos:].mean() - prior * as_clean[:n_pos].mean()
        # Gradients of the two risks by z; a negative clean risk is pushed back up alone.
        of_clean = np.concatenate((-prior / n_pos * toxic[:n_pos], toxic[n_pos:] / n_unl))
        of_toxic = np.concatenate((prior / n_pos * (toxic[:n_pos] - 1), np.zeros(n_unl)))
        by_z = of_toxic + of_clean if clean_risk >= 0 else -of_clean
        grad = np.append(np.bincount(col, by_z[row], minlength=n_features) + 1e-5 * weights, by_z.sum())
        moment = 0.9 * moment + 0.1 * grad
        spread = 0.999 * spread + 0.001 * grad**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return np.append(weights, bias)


def toxic_sample(
    docs: DataFrame, labels: DataFrame, may_train: Column, id_col: str, text_col: str, label_col: str, max_positive: int
) -> tuple[DataFrame, float]:
    """Feature hashes of at most ``max_positive`` toxic documents, and the toxic share of all labels.

    Documents are taken by a hash of their ids among labels for which
    ``may_train`` holds. Labels that are null, or name no document, are left
    out first.
    """
    usable = labels.filter(may_train & F.col(label_col).isNotNull()).join(docs.select(id_col), id_col, "left_semi")
    prior = usable.agg(F.avg(F.col(label_col).cast("double"))).first()[0] or 0.0
    toxic = usable.filter(F.col(label_col) == 1).select(id_col).distinct()
    # At most max_positive ids, so a broadcast is safe; rows are limited again, as ids may repeat.
    chosen = toxic.orderBy(F.xxhash64(id_col), id_col).limit(max_positive)
    texts = docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col)
    keyed = texts.select(F.xxhash64(id_col, "_text").alias("by"), "_text")
    field = T.StructField("stems", T.BinaryType())
    rows = map_texts(keyed, ["by"], "_text", lambda: lambda texts: [[word_stems(t).tobytes() for t in texts]], [field])
    return stage(rows.orderBy("by", "stems").limit(max_positive), "toxic-sample"), float(prior)


def _common_stems(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes that several toxic documents hold, in how many, and the number of documents."""
    if not rows:
        return np.empty(0, np.uint32), np.empty(0, np.int64), 0
    found, count = np.unique(np.concatenate([np.frombuffer(r[1], np.uint32) for r in rows]), return_counts=True)
    return found[count >= MIN_DOCUMENTS], count[count >= MIN_DOCUMENTS], len(rows)


def _numbers(stems: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in ascending ``known`` of those ``stems`` that it holds."""
    at = np.searchsorted(known, stems)
    at[at == len(known)] = 0
    return at[known[at] == stems].astype(np.uint32) if len(known) else at[:0].astype(np.uint32)


def _telling(marked: DataFrame, in_toxic: np.ndarray, n_toxic: int, n_docs: int) -> np.ndarray:
    """Numbers of the stems that toxic documents hold more often than all documents, far beyond chance."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(in_toxic), np.int64)
        for batch in batches:
            for stems in batch.column(0):
                seen[np.frombuffer(stems.as_py(), np.uint32)] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(in_toxic[at]), pa.array(seen[at])], ["stem", "toxic", "n"])

    counted = marked.mapInArrow(count, "stem long, toxic long, n long").groupBy("stem", "toxic").agg(F.sum("n").alias("n"))
    p, u = F.col("toxic") / n_toxic, F.col("n") / n_docs
    pooled = (F.col("toxic") + F.col("n")) / (n_toxic + n_docs)
    z = (p - u) / F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_docs) + 1e-12)
    best = counted.withColumn("z", z).filter(F.col("z") >= MIN_Z).orderBy(F.desc("z"), "stem").limit(MAX_FEATURES)
    return np.sort(np.array([r.stem for r in best.collect()], np.int64))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    may_train: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_positive: int = MAX_POSITIVE,
    block_rows: int = BLOCK_ROWS,
) -> ToxicityModel:
    """Learn from at most ``max_positive`` toxic documents and from every document as unlabelled text.

    Only rows for which ``may_train`` holds take part. The MAX_FEATURES stems
    that tell toxic text best become features. Blocks of about
    ``block_rows`` documents are trained on beside all toxic ones, each in
    its own task, and the model is the mean of theirs by size. Without
    toxic examples every text scores the class prior.
    """
    toxic, prior = toxic_sample(docs, labels, may_train, id_col, text_col, label_col, max_positive)
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    known, in_toxic, n_toxic = in_one_task(toxic, _common_stems, ["by", "stems"])
    if not n_toxic:
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), float(np.log(prior / (1 - prior))))
    field = T.StructField("stems", T.BinaryType())

    def mark(texts: list[str]) -> list[list[bytes]]:
        return [[_numbers(word_stems(t), known).tobytes() for t in texts]]

    marked = stage(map_texts(docs.filter(may_train), [], text_col, lambda: mark, [field]), "toxicity-stems", "zstd")
    n_docs = marked.count()
    features = known[_telling(marked, in_toxic, n_toxic, n_docs)]
    positive = in_one_task(toxic, lambda rows: [_numbers(np.frombuffer(r[1], np.uint32), features) for r in rows], ["by", "stems"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_numbers(known[np.frombuffer(s.as_py(), np.uint32)], features) for b in batches for s in b.column(0)]
        if found:
            made = train(positive, found, prior, len(features)) * len(found)
            yield pa.RecordBatch.from_arrays([pa.array([made], pa.list_(pa.float64()))], ["parts"])

    blocks = marked.repartition(-(-n_docs // block_rows))
    models = stage(blocks.mapInArrow(learn, "parts array<double>"), "toxicity-models")
    sums = models.select(F.posexplode("parts").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("sum"))
    model = np.array([r["sum"] for r in sums.orderBy("at").collect()]) / n_docs  # MAX_FEATURES + 1 at most
    return ToxicityModel(features, model[:-1], float(model[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """``keep`` columns and each whole text's toxicity score, from 0 to 1.

    Null and empty texts get the score of a text without toxic words.
    """
    field = T.StructField(score_col, T.DoubleType())
    return map_texts(docs, keep, text_col, lambda: lambda texts: [[model.score(t) for t in texts]], [field])
