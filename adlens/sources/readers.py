"""Scans of the four raw sources with declared schemas.

Nothing is inferred: Parquet inputs must store exactly the declared column
types (a mismatch raises instead of silently widening or producing NULLs), and
CSV inputs are parsed with the declared schema in FAILFAST mode, binding
columns by header name.  Extra stored columns are ignored, so only the
declared columns reach the scan (column pruning starts here).
"""

from __future__ import annotations

import os
from functools import cached_property, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from adlens import schemas


class SchemaMismatchError(ValueError):
    """A stored column is missing or has another type than declared."""


def _check_stored_schema(stored: StructType, declared: StructType, path: str) -> None:
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"{field.name}: missing")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{path} does not match its declared schema: " + "; ".join(problems))


def _checked_parquet_source(spark: SparkSession, path: str, schema: StructType) -> None:
    """Compare the types stored in every part file with the declared ones.

    Spark merges the files' footers in tasks; part files that disagree with
    each other cannot be merged and fail here too. Merging takes the widest
    of several decimals, so narrower ones are looked for apart.
    """
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path)
        stored = merged.schema
    except (PySparkException, Py4JJavaError) as error:
        if "MERGE" not in str(error).upper():
            raise
        raise SchemaMismatchError(f"{path}: its part files store different types: {error}") from error
    _check_stored_schema(stored, schema, path)
    if len(merged.inputFiles()) > 1 and (narrower := _narrower_decimal(spark, path, schema)):
        raise SchemaMismatchError(f"{path} does not match its declared schema: {narrower}")


def _narrower_decimal(spark: SparkSession, path: str, schema: StructType) -> str | None:
    """A decimal column that some part file stores with less precision than declared, and that file.

    Asked for one digit less than declared, Spark can read only such files
    and skips the others as soon as it has opened them.
    """
    probes = [
        spark.read.schema(StructType([StructField(f.name, DecimalType(f.dataType.precision - 1, f.dataType.scale))]))
        .option("ignoreCorruptFiles", True)
        .parquet(path)
        .select(F.lit(f.name).alias("column"), F.col("_metadata.file_path").alias("file"), F.col(f.name).isNull().alias("read"))
        for f in schema.fields
        if isinstance(f.dataType, DecimalType)
    ]
    found = reduce(DataFrame.unionAll, probes).first() if probes else None
    return f"{found['column']}: {found['file']} stores a narrower decimal" if found else None


def read_source(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one source with its declared schema.

    ``fmt`` is ``parquet`` (the types stored in every part file are checked
    against ``schema`` on each read; the scan then uses the declared schema,
    so no type is inferred or widened) or ``csv`` (headered, comma separated,
    doubled quotes inside quoted text, ISO dates, text kept with its spaces,
    FAILFAST on bad values).
    """
    if fmt == "parquet":
        _checked_parquet_source(spark, path, schema)
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    raise ValueError(f"unsupported source format {fmt!r}")


def read_campaigns(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The campaign dimension: id, name, channel, type, region, dates, budget."""
    return read_source(spark, path, schemas.CAMPAIGNS, fmt)


def read_ad_performance(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Daily delivery per ad: impressions, clicks, spend and arrival time."""
    return read_source(spark, path, schemas.AD_PERFORMANCE, fmt)


def read_conversions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Daily orders and revenue attributed to a campaign."""
    return read_source(spark, path, schemas.CONVERSIONS, fmt)


def read_audience_segments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Audience segments a campaign targets (loaded and counted only)."""
    return read_source(spark, path, schemas.AUDIENCE_SEGMENTS, fmt)


class Sources(NamedTuple):
    """The four raw sources of one run, as lazy scans."""

    campaigns: DataFrame
    ad_performance: DataFrame
    conversions: DataFrame
    audience_segments: DataFrame


def source_path(directory: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(directory, f"{name}.{fmt}")


def extract(spark: SparkSession, directory: str, fmt: str = "parquet") -> Sources:
    """Load the four sources of a directory holding ``<name>.<fmt>`` each."""
    return Sources(
        campaigns=read_campaigns(spark, source_path(directory, "campaigns", fmt), fmt),
        ad_performance=read_ad_performance(spark, source_path(directory, "ad_performance", fmt), fmt),
        conversions=read_conversions(spark, source_path(directory, "conversions", fmt), fmt),
        audience_segments=read_audience_segments(
            spark, source_path(directory, "audience_segments", fmt), fmt
        ),
    )


class SourceFolder:
    """The sources of a directory, each read when it is first used."""

    def __init__(self, spark: SparkSession, directory: str, fmt: str = "parquet"):
        self._spark, self._directory, self._fmt = spark, directory, fmt

    def _path(self, name: str) -> str:
        return source_path(self._directory, name, self._fmt)

    @cached_property
    def campaigns(self) -> DataFrame:
        return read_campaigns(self._spark, self._path("campaigns"), self._fmt)

    @cached_property
    def ad_performance(self) -> DataFrame:
        return read_ad_performance(self._spark, self._path("ad_performance"), self._fmt)

    @cached_property
    def conversions(self) -> DataFrame:
        return read_conversions(self._spark, self._path("conversions"), self._fmt)

    @cached_property
    def audience_segments(self) -> DataFrame:
        return read_audience_segments(self._spark, self._path("audience_segments"), self._fmt)
