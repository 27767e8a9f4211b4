"""Readers of the raw sources and writers/readers of the campaign master."""

from adlens.sources.readers import (
    Sources,
    SchemaMismatchError,
    extract,
    read_ad_performance,
    read_audience_segments,
    read_campaigns,
    read_conversions,
    read_source,
)
from adlens.sources.sinks import (
    MasterTypeError,
    read_master_csv,
    save_master_table,
    to_master_table_types,
    write_master_csv,
)

__all__ = [
    "MasterTypeError",
    "SchemaMismatchError",
    "Sources",
    "extract",
    "read_ad_performance",
    "read_audience_segments",
    "read_campaigns",
    "read_conversions",
    "read_master_csv",
    "read_source",
    "save_master_table",
    "to_master_table_types",
    "write_master_csv",
]
