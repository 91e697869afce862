"""The delivered-result history and merges into stored state tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy import fs
from tardy.schemas import STOP_DELAY_COLUMNS, STOP_DELAY_SCHEMA


def distinct_results(results: DataFrame) -> DataFrame:
    """Distinct delivered results (all ten fields equal, NULL equal to NULL)."""
    return (results.where(F.col("stopId").isNotNull() & F.col("window_start").isNotNull())
            .select(*STOP_DELAY_COLUMNS).dropDuplicates(STOP_DELAY_COLUMNS))


def with_day(results: DataFrame) -> DataFrame:
    """Add ``window_date``, the partition column of stored histories."""
    return results.withColumn("window_date", F.to_date("window_start"))


def read_history(spark: SparkSession, path: str, *folders: str) -> DataFrame:
    """Results stored below ``path``, or only those in some of its partition folders.

    The schema is given: a history without results yet has no files to infer it from.
    """
    return (spark.read.schema(STOP_DELAY_SCHEMA).option("basePath", path).parquet(*(folders or [path]))
            .select(*STOP_DELAY_COLUMNS))


def stored_days(path: str, results: DataFrame, before_batch: int | None = None) -> DataFrame | None:
    """The stored results of the days that ``results`` has, None if there are none.

    Only these days' folders are listed.  With ``before_batch``, results that a
    stream stored in this batch or later are left out.
    """
    spark = results.sparkSession
    days = [f"{path}/window_date={r[0]}" for r in results.select("window_date").distinct().collect()]
    folders = [day for day in days if fs.exists(spark, day)]
    if before_batch is not None:
        folders = [f"{day}/batch_id={batch}" for day in folders for batch in fs.versions(spark, day, "batch_id=")
                   if batch < before_batch]
    return read_history(spark, path, *folders) if folders else None


def new_results(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Results not yet in ``history`` (null-safe comparison of all fields).

    The join is an equi-join on stop and window plus null-safe equality of
    the other fields, so it shuffles on (stopId, window_start) and prunes
    history partitions by window when the table is partitioned by day.
    """
    cond = reduce(lambda a, b: a & b,
                  [candidates[c].eqNullSafe(history[c]) for c in STOP_DELAY_COLUMNS])
    return candidates.join(history.select(*STOP_DELAY_COLUMNS), cond, "left_anti")


def merge_latest(state: DataFrame, increment: DataFrame, order_key, key: str = "stopId") -> DataFrame:
    """Merge keyed rows: per key keep the row with the greatest ``order_key``.

    Both inputs carry the result fields plus the ordering columns; the merge
    is associative, so folding increments one by one equals one pass.
    """
    both = state.unionByName(increment)
    cols = both.columns
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), order_key)
    return both.groupBy(key).agg(winner.alias("w")).select(*[F.col(f"w.{c}").alias(c) for c in cols])


def changes_between_windows(per_window: DataFrame, key: str = "stopId") -> DataFrame:
    """Each window's value next to the previous window's value of the same key.

    ``per_window`` has one row per key and window.  The window function
    partitions by key; each partition holds one row per delivered window of
    one stop, bounded by the history's time span rather than by data volume.
    """
    w = Window.partitionBy(key).orderBy("window_start")
    return (per_window
            .withColumn("prev_window_start", F.lag("window_start").over(w))
            .withColumn("prev_avg_arrival_delay", F.lag("avg_arrival_delay").over(w))
            .withColumn("delay_change", F.col("avg_arrival_delay") - F.col("prev_avg_arrival_delay"))
            .withColumn("seconds_since_prev",
                        F.unix_timestamp("window_start") - F.unix_timestamp("prev_window_start")))


def rolling_trend(per_window: DataFrame, n_windows: int, key: str = "stopId") -> DataFrame:
    """Rolling mean of ``avg_arrival_delay`` over a key's last ``n_windows`` rows.

    The frame counts delivered windows (rows), not clock time, so gaps in
    delivery do not empty it.  NULL delays are skipped by the mean.
    """
    w = (Window.partitionBy(key).orderBy("window_start")
         .rowsBetween(-(n_windows - 1), Window.currentRow))
    return (per_window
            .withColumn("rolling_mean_arrival_delay", F.avg("avg_arrival_delay").over(w))
            .withColumn("rolling_windows", F.count(F.lit(1)).over(w))
            .withColumn("trend", F.col("avg_arrival_delay") - F.col("rolling_mean_arrival_delay")))
