"""Joining results to the stop registry, with a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.schemas import REGISTRY_RESULT_COLUMNS, STOP_DELAY_COLUMNS

# A side is broadcast only when a bounded scan proves it below both limits.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def measure(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """Row count and payload bytes of ``df``, reading at most ``max_rows + 1`` rows."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0))
             for c in df.columns]
    payload = sizes[0] if len(sizes) == 1 else sum(sizes[1:], sizes[0])
    row = (df.limit(max_rows + 1)
             .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(payload), F.lit(0)).alias("b"))
             .first())
    return int(row["n"]), int(row["b"])


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if it is proven small, else leave it as is.

    Beyond the limits the planner falls back to a shuffle (sort-merge)
    join, which scales with the data instead of failing on the driver.
    """
    rows, size = measure(df, max_rows)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df


def registry_lookup(registry: DataFrame) -> DataFrame:
    """The registry columns a stop-delay result copies, keyed by stop_id."""
    return registry.select("stop_id", *REGISTRY_RESULT_COLUMNS)


def join_registry(groups: DataFrame, registry: DataFrame, key: str = "stopId") -> DataFrame:
    """Inner equi-join of per-stop results to every registry row of the stop.

    Ids compare exactly (case, blanks and code points matter); NULL and
    unknown ids vanish; repeated registry ids repeat the result row.
    Runs after aggregation, so the probe side is already one row per stop
    and window.
    """
    lookup = bounded_broadcast(registry_lookup(registry))
    joined = groups.join(lookup, groups[key] == lookup["stop_id"], "inner")
    return joined.select(
        F.col(key).alias("stopId"),
        *[lookup[c] for c in REGISTRY_RESULT_COLUMNS],
        "avg_departure_delay", "avg_arrival_delay", "window_start", "window_end")


def stop_delay_rows(df: DataFrame) -> DataFrame:
    return df.select(*STOP_DELAY_COLUMNS)
