"""Mean delays per key and tumbling event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.delays import truncated_mean

DEFAULT_WINDOW = "30 seconds"


def _mean(total: str, count: str, truncate: bool):
    if truncate:
        return truncated_mean(F.col(total), F.col(count))
    return F.when(F.col(count) > 0, F.col(total) / F.col(count)).cast("double")


def window_means(updates: DataFrame, window: str = DEFAULT_WINDOW, truncate: bool = True,
                 key: str = "stopId", time_col: str = "ts") -> DataFrame:
    """Mean arrival/departure delay and record count per key and window.

    ``updates`` carries ``key``, ``time_col``, ``arrival_delay`` and
    ``departure_delay``.  Windows are epoch-aligned and half-open; empty
    windows give no row; a NULL key is its own group.  Means skip NULL
    delays; ``truncate`` selects the integer mean (truncated toward zero)
    instead of the exact one.  Aggregation is partial-then-final around one
    shuffle on (key, window), so a hot stop is combined map-side first.
    """
    groups = (updates
              .groupBy(F.col(key), F.window(F.col(time_col), window).alias("window"))
              .agg(F.sum("departure_delay").alias("_sum_dep"),
                   F.count("departure_delay").alias("_n_dep"),
                   F.sum("arrival_delay").alias("_sum_arr"),
                   F.count("arrival_delay").alias("_n_arr"),
                   F.count(F.lit(1)).alias("update_count")))
    return finish_means(groups, truncate, key)


def finish_means(groups: DataFrame, truncate: bool = True, key: str = "stopId") -> DataFrame:
    """Means from grouped sums and counts (columns ``_sum_*``, ``_n_*``, ``window``)."""
    return groups.select(
        F.col(key),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        _mean("_sum_dep", "_n_dep", truncate).alias("avg_departure_delay"),
        _mean("_sum_arr", "_n_arr", truncate).alias("avg_arrival_delay"),
        F.col("update_count"))
