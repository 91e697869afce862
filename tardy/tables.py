"""Locations of the raw tables inside a folder of Parquet tables."""

from __future__ import annotations

UPDATE_LOG = "stop_update_log"
REGISTRY = "transit_stops"
SNAPSHOTS = "feed_snapshots"
FRAMES = "delay_frames"
RESULT_LOG = "stop_delay_log"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
