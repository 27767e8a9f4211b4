"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes a session, the documents its
predecessor kept and the input folder, and returns documents with the same
columns; the last returns the packed pieces. ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import jobs, packing, quality, secret_scan, simhash, toxicity
from adlens.llm.staging import stage
from adlens.llm.texts import fresh_name, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, jobs.read_table(spark, folder, "labels"))
    score = fresh_name(docs, "score")
    scored = quality.score_quality(docs, model, docs.columns, score_col=score)
    return scored.filter(F.col(score) >= jobs.GOOD_FROM).drop(score)


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = jobs.toxicity_model(docs, jobs.read_table(spark, folder, "labels"))
    score = fresh_name(docs, "score")
    scored = toxicity.score_toxicity(docs, model, docs.columns, score_col=score)
    return scored.filter(F.col(score) < jobs.TOXIC_FROM).drop(score)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, whatever the ids."""
    return simhash.distinct_documents(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask and correct the texts' lengths."""
    model = secret_scan.fit_random_strings(docs)
    clean = fresh_name(docs, "clean")
    masked = secret_scan.mask_secrets(docs, model, "text", clean)
    text = F.when(F.col("text").isNotNull(), F.col(clean))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(text == F.col("text"), F.col("n_chars")).otherwise(length)
    return masked.withColumns(changed).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences; each piece comes with its token ids."""
    return packing.pack_documents(docs, tokenizer_file(jobs.BYTE_BPE), jobs.SEQUENCE_END, with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_distinct),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents`` in the input folder, writing each one's result for the next."""
    docs = jobs.read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name)
    return docs
