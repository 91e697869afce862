"""Data-quality checks over the registry, the update log and snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.geo import on_map, plain_decimal
from tardy.operators.enrich import bounded_broadcast
from tardy.schemas import REGISTRY_COLUMNS


def registry_duplicates(raw_registry: DataFrame) -> DataFrame:
    """Stop ids with two or more registry rows and their distinct variants."""
    row = F.struct(*[F.col(c) for c in REGISTRY_COLUMNS])
    return (raw_registry.groupBy("stop_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("n_variants"))
            .where(F.col("n_rows") >= 2))


def unmatched_updates(records: DataFrame, raw_registry: DataFrame) -> DataFrame:
    """Records whose stop id finds no registry row, per stop id.

    The registry ids are a bounded dimension and are broadcast after a size
    check; the left-anti join keeps NULL ids (they never match).
    """
    ids = bounded_broadcast(raw_registry.select("stop_id").distinct())
    unmatched = records.join(ids, records["stopId"] == ids["stop_id"], "left_anti")
    return (unmatched.groupBy("stopId")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def silent_stops(registry_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Registry ids that no record mentions, with their registry row count."""
    ids = registry_rows.groupBy("stop_id").agg(F.count(F.lit(1)).alias("n_registry_rows"))
    mentioned = records.where(F.col("stopId").isNotNull()).select("stopId").distinct()
    return ids.join(mentioned, ids["stop_id"] == mentioned["stopId"], "left_anti")


def coordinate_problem(lat_text: Column, lon_text: Column) -> Column:
    """Why a registry row cannot be drawn: missing, unparsable or off_map."""
    lat, lon = plain_decimal(lat_text), plain_decimal(lon_text)
    missing = (lat_text.isNull() | lon_text.isNull() | (lat_text == "") | (lon_text == ""))
    return (F.when(missing, F.lit("missing"))
            .when(lat.isNull() | lon.isNull(), F.lit("unparsable"))
            .when(~on_map(lat, lon), F.lit("off_map")))


def bad_coordinates(registry_rows: DataFrame) -> DataFrame:
    """Registry rows whose coordinates drop them from the map views."""
    return (registry_rows
            .select("stop_id", "stop_lat", "stop_lon",
                    coordinate_problem(F.col("stop_lat"), F.col("stop_lon")).alias("problem"))
            .where(F.col("problem").isNotNull()))


def repeated_payloads(df: DataFrame, keys: list[str], payload: str, first_order: list[str]) -> DataFrame:
    """Groups of rows equal on ``keys`` and ``payload`` that occur twice or more.

    One scan and one shuffle, in which repeats are combined before they are
    sent.  Returns the group columns, the copy count and the smallest
    ``first_order`` tuple of each group.
    """
    return (df.groupBy(*keys, payload)
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min(F.struct(*first_order)).alias("_first"))
            .where(F.col("n_copies") >= 2))
