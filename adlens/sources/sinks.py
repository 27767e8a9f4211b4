"""Writers and readers of the campaign master: headered CSV and a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens import schemas
from adlens.functions.rounding import exact_decimal
from adlens.session import scratch_path


class MasterTypeError(ValueError):
    """A master value does not fit the typed table."""


# CSV dialect of the master: RFC 4180 quoting (a quote inside a value is
# doubled), an empty cell for NULL, an empty string written as "", and text
# kept exactly, spaces included.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_master_csv(master: DataFrame, path: str) -> None:
    """Write the master as one headered CSV data set, replacing earlier output.

    Earlier output is removed before the new files are committed, so an
    interrupted write can leave neither; ``_SUCCESS`` marks a complete one.
    """
    master.select(*schemas.MASTER_COLUMNS).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a master CSV data set back with the declared master schema.

    An empty cell is NULL and a quoted empty text is an empty text, as written.
    """
    return (
        spark.read.schema(schemas.MASTER)
        .options(**_CSV_OPTIONS)
        # With any null marker that never occurs, only unquoted empty cells are NULL.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .csv(path)
    )


def _type_error(message: str):
    return F.raise_error(F.lit(message))


def to_master_table_types(
    master: DataFrame, types: tuple[tuple[str, str], ...] = schemas.MASTER_TABLE_TYPES
) -> DataFrame:
    """Convert the master to the stored table's types.

    Numbers round half away from zero to the column scale; a text longer
    than its column, a number too large for its type, or a NULL or repeated
    campaign_id fails the job, whatever the session's ANSI setting.
    """
    ordered = master.select(*schemas.MASTER_COLUMNS)
    exact = {"ctr": 4, "cvr": 4, "cpc": 2, "cpa": 2, "roas": 2, "roi_pct": 1, "cpm": 2, "revenue_per_click": 2}
    columns = []
    for name, sql_type in types:
        col = F.col(name)
        upper = sql_type.upper()
        if upper.startswith("VARCHAR"):
            limit = int(upper[len("VARCHAR(") : -1])
            col = F.when(
                F.length(col) > limit,
                _type_error(f"{name} is longer than {limit} characters"),
            ).otherwise(col)
            columns.append(col.cast("string").alias(name))
            continue
        if name in exact:
            # A KPI double stands for an exact decimal; recover it first.
            col = exact_decimal(col, exact[name])
        converted = col.try_cast(sql_type.lower())
        fits = F.when(
            col.isNotNull() & converted.isNull(), _type_error(f"{name} does not fit {sql_type}")
        ).otherwise(converted)
        columns.append(fits.cast(sql_type.lower()).alias(name))
    typed = ordered.select(*columns)
    per_id = Window.partitionBy("campaign_id")
    checked = typed.withColumn(
        "_id_rows",
        F.when(F.col("campaign_id").isNull(), _type_error("campaign_id is NULL"))
        .when(F.count(F.lit(1)).over(per_id) > 1, _type_error("campaign_id is repeated"))
        .otherwise(F.lit(1)),
    )
    return checked.filter(F.col("_id_rows").isNotNull()).drop("_id_rows")


def master_table_ddl(
    name: str, location: str | None = None, types: tuple[tuple[str, str], ...] = schemas.MASTER_TABLE_TYPES
) -> str:
    cols = ",\n  ".join(f"`{c}` {t}" for c, t in types)
    where = f"\nLOCATION '{location}'" if location else ""
    return f"CREATE TABLE IF NOT EXISTS {name} (\n  {cols}\n) USING parquet{where}"


def save_master_table(
    spark: SparkSession,
    master: DataFrame,
    name: str = "campaign_master",
    location: str | None = None,
    types: tuple[tuple[str, str], ...] = schemas.MASTER_TABLE_TYPES,
) -> DataFrame:
    """Create the typed table if absent and replace its rows with the master.

    The converted rows are first written to a staging folder under the
    shared checkpoint root; only when that job succeeds are the table's rows
    replaced, so a value that does not fit leaves the table as it was.
    """
    spark.sql(master_table_ddl(name, location, types))
    staging = scratch_path(spark, "master-table-staging")
    to_master_table_types(master, types).write.mode("errorifexists").parquet(staging)
    spark.read.parquet(staging).write.insertInto(name, overwrite=True)
    return spark.table(name)
