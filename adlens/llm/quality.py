"""Document quality scores from supervised subword embeddings.

Every token and every short character run in it has a learnt vector, found by
hash. A document is the mean of its vectors; a softmax over that mean gives
the probability that the document is good. Vectors and output layer are
trained together by stochastic gradient descent, one document a step, with
per-vector step sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.hashed_features import token_features
from adlens.llm.staging import stage
from adlens.llm.texts import map_texts
from adlens.llm.training import in_one_task

BITS, DIMENSIONS, MAX_LABELLED = 18, 8, 6_000


@dataclass(frozen=True)
class QualityModel:
    """What each hashed feature's vector adds to the log-odds of good over bad.

    The softmax layer is linear before its output, so it is applied to the
    vectors once, after training, rather than to each document's mean.
    """

    log_odds: np.ndarray
    bias: float
    bits: int = BITS

    def score(self, text: str) -> float:
        found = token_features(text, self.bits)
        z = self.bias + (float(self.log_odds[found].mean()) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(
    docs: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, bits: int = BITS, epochs: int = 6, rate: float = 0.3
) -> QualityModel:
    """Fit on each document's distinct buckets and their counts.

    With one class only, or none, every text scores the share of good labels
    (0.5 without labels).
    """
    share = float(good.mean()) if len(good) else 0.5
    base = float(np.log(max(share, 1e-4) / max(1 - share, 1e-4)))
    if share in (0.0, 1.0) or not len(good):
        return QualityModel(np.zeros(1 << bits, np.float32), base, bits)
    draw = np.random.default_rng(7)
    vectors = draw.uniform(-0.5, 0.5, (1 << bits, DIMENSIONS)).astype(np.float32)
    output = draw.uniform(-0.5, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.array([0.0, base], np.float32)
    seen, seen_out = np.full(1 << bits, 1e-8, np.float32), 1e-8
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(len(docs)):
            buckets, counts = docs[i]
            if not len(buckets):
                continue
            part = counts / np.float32(counts.sum(dtype=np.float32))
            rows = vectors[buckets]
            mean = part @ rows
            z = mean @ output + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[int(good[i])] -= 1
            back = output @ p
            seen[buckets] += part * part * np.float32(back @ back)
            seen_out += float(p @ p)
            vectors[buckets] = rows - (step * part / np.sqrt(seen[buckets]))[:, None] * back
            output -= np.float32(step / np.sqrt(seen_out)) * np.outer(mean, p)
            bias -= np.float32(step / np.sqrt(seen_out)) * p
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]), bits)


def counted(text: str, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = np.unique(token_features(text, bits), return_counts=True)
    return buckets.astype(np.uint32), counts.astype(np.float32)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    may_train: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """At most ``max_labelled`` labelled documents as feature counts, taken by a hash of their ids.

    Columns: ``doc_id``, ``good``, ``by`` (the order of the sample),
    ``buckets`` and ``counts``. Only labels for which ``may_train`` holds are
    used; null labels and labels without a document are left out.
    """
    usable = labels.filter(may_train & F.col(label_col).isNotNull())
    chosen = (
        usable.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("good"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good")
        .limit(max_labelled)
    )
    # At most max_labelled small rows, so a broadcast is safe.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").withColumn("by", F.xxhash64("doc_id", "_text"))
    fields = [T.StructField("buckets", T.BinaryType()), T.StructField("counts", T.BinaryType())]

    def apply(texts: list[str]):
        made = [counted(t) for t in texts]
        return [b.tobytes() for b, _ in made], [c.astype(np.uint32).tobytes() for _, c in made]

    made = map_texts(sample, ["doc_id", "good", "by"], "_text", lambda: apply, fields)
    # Ids may repeat, so rows are limited again.
    return stage(made.orderBy("by", "good", "buckets").limit(max_labelled), "quality-sample")


def _train_on(rows: list[tuple]) -> QualityModel:
    rows.sort(key=lambda r: (str(r[0]), r[1], r[3]))  # the same model whatever order rows come in
    found = [(np.frombuffer(b, np.uint32), np.frombuffer(c, np.uint32).astype(np.float32)) for *_, b, c in rows]
    return train(found, np.array([r[1] for r in rows], dtype=np.int64))


def fit_quality(docs: DataFrame, labels: DataFrame, may_train: Column, **options) -> QualityModel:
    """Learn from a ``labelled_sample`` of the documents, which takes the ``options``.

    Training runs on an executor; only the model, one number a feature, comes back.
    """
    sample = labelled_sample(docs, labels, may_train, **options)
    return in_one_task(sample, _train_on, ["by", "good", "buckets"])


def score_quality(
    docs: DataFrame, model: QualityModel, keep: list[str], text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """``keep`` columns and the probability, from 0 to 1, that each whole text is good.

    Null and empty texts get the score that the output layer's bias gives.
    """
    field = T.StructField(score_col, T.DoubleType())
    return map_texts(docs, keep, text_col, lambda: lambda texts: [[model.score(t) for t in texts]], [field])
