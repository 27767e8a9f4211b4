"""The six output checks of the campaign master.

All checks are evaluated in one aggregate pass; only the six-row report
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType


class ValidationError(AssertionError):
    """At least one output check failed."""


CHECK_NAMES = (
    "No negative spend",
    "No negative revenue",
    "CTR between 0 and 1",
    "CVR between 0 and 1",
    "No duplicate campaigns",
    "ROAS is numeric",
)


def _not_negative_violations(col: str):
    # A NULL total fails the check, as a missing value is not ">= 0".
    return F.count_if(~F.coalesce(F.col(col) >= 0, F.lit(False)))


def _out_of_unit_range(col: str):
    # NULL rates are ignored; bounds are included.
    return F.count_if((F.col(col) < 0) | (F.col(col) > 1))


def roas_is_numeric(master: DataFrame) -> bool:
    dtype = master.schema["roas"].dataType
    return isinstance(dtype, (DoubleType, FloatType, DecimalType))


def validation_report(master: DataFrame) -> DataFrame:
    """One row per check: ``check``, ``status`` (PASS/FAIL), ``violations``."""
    roas_violations = 0 if roas_is_numeric(master) else 1
    distinct_ids = F.countDistinct("campaign_id") + F.max(F.col("campaign_id").isNull().cast("int"))
    counts = master.agg(
        _not_negative_violations("total_spend").alias("c0"),
        _not_negative_violations("total_revenue").alias("c1"),
        _out_of_unit_range("ctr").alias("c2"),
        _out_of_unit_range("cvr").alias("c3"),
        (F.count(F.lit(1)) - F.coalesce(distinct_ids, F.lit(0))).alias("c4"),
        F.lit(roas_violations).cast("long").alias("c5"),
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("check"), F.col(f"c{i}").cast("long").alias("violations"))
                for i, name in enumerate(CHECK_NAMES)
            ]
        )
    ).alias("r")
    exploded = counts.select(rows).select("r.check", "r.violations")
    return exploded.select(
        "check",
        F.when(F.col("violations") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        "violations",
    )


def validate(master: DataFrame, on_failure: str = "raise", log=print) -> list[tuple[str, str, int]]:
    """Evaluate the checks, log ``[PASS]``/``[FAIL]`` per check, and raise
    ``ValidationError`` when any fails and ``on_failure`` is ``raise``.

    ``on_failure='report'`` only logs and returns the results.
    """
    if on_failure not in ("raise", "report"):
        raise ValueError("on_failure must be 'raise' or 'report'")
    order = {name: i for i, name in enumerate(CHECK_NAMES)}
    rows = sorted(validation_report(master).collect(), key=lambda r: order[r["check"]])
    results = [(r["check"], r["status"], int(r["violations"])) for r in rows]
    for name, status, violations in results:
        suffix = "" if status == "PASS" else f" ({violations} rows)"
        log(f"[{status}] {name}{suffix}")
    failed = [name for name, status, _ in results if status != "PASS"]
    if failed and on_failure == "raise":
        raise ValidationError("Validation failed: " + ", ".join(failed))
    return results
