"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from adlens.session import scratch_path


def stage(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it as read back.

    What follows then neither computes ``df`` again nor depends on the
    executors that made it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_by_key(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """As ``stage``, with the files dealt into ``buckets`` by a hash of ``key``.

    Spark then joins and groups the rows by that key where they are read. The
    files are not removed with the table entry, which only serves to read them.
    """
    spark, table = df.sparkSession, f"staged_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").option("path", scratch_path(spark, name)).option("compression", "zstd")
    writer.bucketBy(buckets, key).saveAsTable(table)
    staged = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return staged
