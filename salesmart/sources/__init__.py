"""Readers and writers for the three storage zones of the mart.

- raw: the extracts as they land (Parquet or CSV files, one per table),
- staging: cleaned tables as Parquet,
- output: the published fact table and daily aggregate as CSV folders.
"""

from salesmart.sources.raw import (
    DEFAULT_RATES,
    RAW_SCHEMAS,
    read_raw_table,
    read_rates,
    read_region_map_text,
)
from salesmart.sources.locations import MartLocations, mart_locations, shared_dir

__all__ = [
    "DEFAULT_RATES",
    "RAW_SCHEMAS",
    "read_raw_table",
    "read_rates",
    "read_region_map_text",
    "MartLocations",
    "mart_locations",
    "shared_dir",
]
