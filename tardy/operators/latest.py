"""Latest result per stop, and the frame-ordered keyed upsert.

Both are expressed as one aggregation with ``max_by`` over an ordering key
(Spark sorts for it, as the rows kept are structs), so they combine map-side (a hot stop costs one row per task before
the shuffle) and do not depend on how the input is split or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.schemas import STOP_DELAY_COLUMNS

RESULT_FIELDS = STOP_DELAY_COLUMNS


def pick_per_stop(results: DataFrame, order_key, extra: list[str] | tuple = (),
                  key: str = "stopId") -> DataFrame:
    """Per non-null ``key``, the row with the greatest ``order_key``.

    Returns the result fields plus the ``extra`` columns (e.g. the ordering
    columns, kept when the output is stored state that later merges need).
    """
    cols = RESULT_FIELDS + [c for c in extra if c not in RESULT_FIELDS]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), order_key)
    return (results.where(F.col(key).isNotNull())
            .groupBy(key).agg(winner.alias("w"))
            .select(*[F.col(f"w.{c}").alias(c) for c in cols]))


def latest_order_key():
    """Greatest window_start first, then the smallest offset.

    Frame id and array position only make the pick deterministic when the
    same result was delivered twice.
    """
    return F.struct(F.col("window_start"), (-F.col("offset")).alias("o"),
                    (-F.col("frame_id")).alias("f"), (-F.col("position")).alias("p"))


def latest_per_stop(results: DataFrame) -> DataFrame:
    """One row per non-null stopId: its result with the latest window.

    ``results`` are unpacked frame rows (with frame_id, position, offset).
    """
    return pick_per_stop(results, latest_order_key())


LATEST_ORDER_COLUMNS = ["offset", "frame_id", "position"]
UPSERT_ORDER_COLUMNS = ["received_at", "frame_id", "position"]


def upsert_order_key():
    """Later frames win (received_at, then frame_id); inside a frame the first row."""
    return F.struct(F.col("received_at"), F.col("frame_id"), (-F.col("position")).alias("p"))


def keyed_upsert(results: DataFrame) -> DataFrame:
    """State after folding frames in order, each replacing the stops it lists.

    Folding frame by frame, where a frame's first row per stop replaces the
    stored row, leaves for every stop the first-listed row of the last frame
    that lists it.  That is a per-stop maximum, so it is computed in one
    aggregation instead of a sequential loop.
    """
    return pick_per_stop(results, upsert_order_key())
