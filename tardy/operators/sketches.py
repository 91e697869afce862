"""Distinct counts, quantiles and heavy hitters that stay cheap at any scale.

All of them are mergeable aggregates (HyperLogLog++ or counts) that Spark
computes partially per task and merges after the shuffle, so a stop holding
a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardy.session import checkpoint_root

# Relative standard deviation of the distinct-count sketch (2^14 registers);
# small counts are counted almost exactly by its sparse/linear-count mode.
DISTINCT_RSD = 0.01


def distinct_per_window(records: DataFrame, key: str = "stopId", window: str = "30 seconds",
                        time_col: str = "ts", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact record count and approximate distinct non-null keys per window."""
    g = records.groupBy(F.window(F.col(time_col), window).alias("window")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct(F.col(key), rsd).alias("approx_stops"))
    return g.select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "n_records", "approx_stops")


def quantiles_per_key(values: DataFrame, key: str, value: str, quantiles=(0.5, 0.9)) -> DataFrame:
    """Exact count and quantiles per key: the least value that a share of the values do not exceed.

    Equal values are counted first, combined before the shuffle.  Ranks then
    come from running totals over the distinct values of a key, so a key with
    a third of all rows costs no more than its distinct values.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_count"))
    own = Window.partitionBy(key)
    ranked = (counts.withColumn("_upto", F.sum("_count").over(
                  own.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("n", F.sum("_count").over(own)))
    return ranked.groupBy(key).agg(F.first("n").alias("n"), *[
        F.min(F.when(F.col("_upto") >= F.col("n") * q, F.col(value))).alias(f"q{i}")
        for i, q in enumerate(quantiles)])


def heavy_hitters(keys: DataFrame, key: str, support: float = 0.01) -> DataFrame:
    """Keys holding at least ``support`` of all rows, with counts and share.

    Counting per key is a partial-then-final hash aggregation whose output is
    bounded by the number of distinct keys.  That small result is
    checkpointed (reliable checkpoint in the session's checkpoint folder), so
    the input is scanned and parsed once; the total is the sum of the
    counts.  The counts are exact, which satisfies any approximate-frequency
    bound.
    """
    checkpoint_root(keys.sparkSession)
    counts = (keys.groupBy(key).agg(F.count(F.lit(1)).alias("est_records"))
              .checkpoint(eager=True))
    total = counts.agg(F.sum("est_records").alias("n")).first()["n"] or 0
    if not total:
        return counts.where(F.lit(False)).withColumn("share", F.lit(None).cast("double"))
    return (counts.where(F.col("est_records") >= F.lit(support * total))
            .withColumn("share", F.col("est_records") / F.lit(float(total))))
