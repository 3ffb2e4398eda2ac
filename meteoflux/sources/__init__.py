"""Readers and writers: parquet tables, JDBC scans, raw-file ingestion and published marts."""

from meteoflux.sources.tables import (
    read_locations,
    read_raw,
    read_zone_limits,
    shared_dir,
    table_path,
)

__all__ = ["read_locations", "read_raw", "read_zone_limits", "shared_dir", "table_path"]
