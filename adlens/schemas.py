"""Declared schemas of the four raw sources and of the campaign master."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CAMPAIGNS = _struct(
    ("campaign_id", StringType()),
    ("campaign_name", StringType()),
    ("channel", StringType()),
    ("campaign_type", StringType()),
    ("region", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("budget_usd", MONEY),
)

AD_PERFORMANCE = _struct(
    ("campaign_id", StringType()),
    ("ad_id", LongType()),
    ("date", DateType()),
    ("impressions", LongType()),
    ("clicks", LongType()),
    ("spend_usd", MONEY),
    ("loaded_at", TimestampType()),
)

CONVERSIONS = _struct(
    ("campaign_id", StringType()),
    ("date", DateType()),
    ("conversions", LongType()),
    ("revenue_usd", MONEY),
    ("avg_order_value", MONEY),
    ("loaded_at", TimestampType()),
)

AUDIENCE_SEGMENTS = _struct(
    ("campaign_id", StringType()),
    ("segment", StringType()),
    ("audience_size", LongType()),
    ("targeted_spend", MONEY),
)

SOURCE_SCHEMAS = {
    "campaigns": CAMPAIGNS,
    "ad_performance": AD_PERFORMANCE,
    "conversions": CONVERSIONS,
    "audience_segments": AUDIENCE_SEGMENTS,
}

# The 30 columns of the campaign master, in output order.
MASTER = _struct(
    *[(f.name, f.dataType) for f in CAMPAIGNS.fields],
    ("duration_days", IntegerType()),
    ("total_impressions", LongType()),
    ("total_clicks", LongType()),
    ("total_spend", MONEY_TOTAL),
    ("avg_daily_ctr", DoubleType()),
    ("active_days", LongType()),
    ("total_conversions", LongType()),
    ("total_revenue", MONEY_TOTAL),
    ("avg_order_value", DoubleType()),
    ("ctr", DoubleType()),
    ("cvr", DoubleType()),
    ("cpc", DoubleType()),
    ("cpa", DoubleType()),
    ("roas", DoubleType()),
    ("roi_pct", DoubleType()),
    ("cpm", DoubleType()),
    ("revenue_per_click", DoubleType()),
    ("flag_low_ctr", BooleanType()),
    ("flag_low_cvr", BooleanType()),
    ("flag_low_roas", BooleanType()),
    ("underperforming_flags", IntegerType()),
    ("performance_tier", StringType()),
)

MASTER_COLUMNS = [f.name for f in MASTER.fields]

# Types of the stored master table: fixed decimal scales and text lengths.
# Names have no limit, as delivered ones run to hundreds of characters.
# Each entry is (column, SQL type).
MASTER_TABLE_TYPES: tuple[tuple[str, str], ...] = (
    ("campaign_id", "VARCHAR(20)"),
    ("campaign_name", "STRING"),
    ("channel", "VARCHAR(30)"),
    ("campaign_type", "VARCHAR(30)"),
    ("region", "VARCHAR(20)"),
    ("start_date", "DATE"),
    ("end_date", "DATE"),
    ("budget_usd", "DECIMAL(12,2)"),
    ("duration_days", "INT"),
    ("total_impressions", "BIGINT"),
    ("total_clicks", "BIGINT"),
    ("total_spend", "DECIMAL(12,2)"),
    ("avg_daily_ctr", "DECIMAL(8,4)"),
    ("active_days", "INT"),
    ("total_conversions", "INT"),
    ("total_revenue", "DECIMAL(12,2)"),
    ("avg_order_value", "DECIMAL(10,2)"),
    ("ctr", "DECIMAL(8,4)"),
    ("cvr", "DECIMAL(8,4)"),
    ("cpc", "DECIMAL(10,2)"),
    ("cpa", "DECIMAL(10,2)"),
    ("roas", "DECIMAL(8,2)"),
    ("roi_pct", "DECIMAL(8,1)"),
    ("cpm", "DECIMAL(10,2)"),
    ("revenue_per_click", "DECIMAL(10,2)"),
    ("flag_low_ctr", "BOOLEAN"),
    ("flag_low_cvr", "BOOLEAN"),
    ("flag_low_roas", "BOOLEAN"),
    ("underperforming_flags", "INT"),
    ("performance_tier", "VARCHAR(20)"),
)

# The same table with labels of any length too.
MASTER_STORE_TYPES: tuple[tuple[str, str], ...] = tuple(
    (name, "STRING" if sql_type.startswith("VARCHAR") else sql_type) for name, sql_type in MASTER_TABLE_TYPES
)
