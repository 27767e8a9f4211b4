"""The operators run over the tables of an input folder.

Each job takes a session and a folder holding ``documents``, ``labels`` and
``embeddings`` as ``<name>.parquet``, and returns one compact row per
document or vector. Token ids and texts are reported as digests; the
operators themselves return them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    bpe,
    nearest,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    token_store,
    toxicity,
    vector_duplicates,
    whitening,
    word_shuffle_bpe,
)
from adlens.llm.staging import stage
from adlens.llm.texts import split_remainder, tokenizer_file
from adlens.session import scratch_path

TOXIC_FROM, GOOD_FROM = 0.3, 0.5
TOXICITY_FOLDS, TOXICITY_TEST_FOLD = 4, 2
QUALITY_FOLDS, QUALITY_TEST_FOLD = 3, 1
QUERY_EVERY, NEIGHBOURS, SAME_VECTOR = 100, 10, 0.93
SEQUENCE_END, DOCUMENT_END = 0, 2
WORD_BPE, BYTE_BPE, BYTE_RANKS = "word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
FIXED_POINT, WHITE_COMPONENTS = 256, 4


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, test_fold: int) -> Column:
    return split_remainder("doc_id", folds) == test_fold


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the word-level merge table and decode it again."""
    coded = bpe.encode_documents(read_table(spark, folder, "documents"), tokenizer_file(WORD_BPE))
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The model learnt outside the test fold."""
    return toxicity.fit_toxicity(docs, labels, ~_held_out(TOXICITY_FOLDS, TOXICITY_TEST_FOLD))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The model learnt outside the test fold."""
    return quality.fit_quality(docs, labels, ~_held_out(QUALITY_FOLDS, QUALITY_TEST_FOLD))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that has not seen the test fold's labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id",
        _held_out(TOXICITY_FOLDS, TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and group those within a few bits of each other."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a model that has not seen the test fold's labels."""
    docs = read_table(spark, folder, "documents")
    model = quality_model(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model, ["doc_id"]).select(
        "doc_id",
        _held_out(QUALITY_FOLDS, QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document, plain and disguised."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("plain_spans", 256).alias("base_sha256"), "spans")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into as few training sequences as possible."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(BYTE_BPE), SEQUENCE_END)


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document, by their shape and by their randomness."""
    docs = read_table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.fit_random_strings(docs))
    counts = [f"n_{kind}" for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2("known_spans", 256).alias("base_sha256"), "spans")


def run_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a compressed store and report what is read back."""
    path = scratch_path(spark, "token-store")
    token_store.write_token_store(read_table(spark, folder, "documents"), tokenizer_file(BYTE_BPE), DOCUMENT_END, path)
    stored = token_store.read_token_store(spark, path).select(
        "doc_id",
        "range",
        "shard",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return stored.join(token_store.shard_starts(spark, path), ["range", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest vectors of every hundredth vector among all others."""
    asks = F.col("vec_id") % QUERY_EVERY == 0
    return nearest.nearest_vectors(read_table(spark, folder, "embeddings"), asks, NEIGHBOURS)


def run_vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate vectors of the same label."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, folder, "embeddings"), SAME_VECTOR)


def run_byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level ranks, each distinct word once, and decode the ids again."""
    ranks = tokenizer_file(BYTE_RANKS)
    docs = read_table(spark, folder, "documents")
    return word_shuffle_bpe.encode_documents(docs, ranks, with_decoded=True).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fixed_point(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Vectors as whole numbers in column ``x``: each entry in units of 1/256, rounded down.

    Vectors that are null or hold null or non-finite entries are left out,
    as are those of another length than most.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    usable = vectors.filter(F.col(vector_col).isNotNull() & finite)
    length = usable.agg(F.mode(F.size(vector_col), True)).first()[0]
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * FIXED_POINT))
    return usable.filter(F.size(vector_col) == F.lit(length)).withColumn("x", x)


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten every vector along the directions in which the distinct vectors vary most.

    Entries are taken in fixed point, so that sums and distances are exact.
    """
    rows = fixed_point(read_table(spark, folder, "embeddings"))
    fit_list = stage(rows.select("x").distinct(), "distinct-vectors")
    model = whitening.fit_whitening(fit_list, "x", WHITE_COMPONENTS)
    explained = F.array(*(F.lit(float(v / model.total)) for v in model.variances))
    return whitening.whiten(rows, model, ["vec_id"], "x").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained.cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(fit_list, model, "x")).alias("identity_error"),
    )
