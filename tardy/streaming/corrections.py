"""Stop delays that late records correct, instead of being dropped.

A window's result is published when event time closes it.  Records that arrive
later change it: the job replaces the result and logs what changed.

Each micro-batch appends the sums and counts of its records by stop and window,
those of late records apart.  Means come from all sums of a window together, so
they don't depend on how the log is cut into micro-batches.  The tables are
parted by day; a micro-batch reads back only the days of its own windows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardy.functions.delays import event_object, truncated_mean
from tardy.operators.windows import DEFAULT_WINDOW
from tardy.plans.update_log import closed_before
from tardy.schemas import UPDATE_LOG_SCHEMA
from tardy.session import new_run_dir
from tardy.sources import update_log as ul
from tardy.streaming.common import VersionedTable, run_until_done, table_stream, with_trigger
from tardy.streaming.update_log_streams import DEFAULT_LATENESS, interval_seconds, with_all_prior_event_time
from tardy.tables import UPDATE_LOG

KEY = ["stopId", "window_start"]
EVENTS = ["departure", "arrival"]
SUMS_DDL = ("stopId STRING, window_start TIMESTAMP, n BIGINT, n_late BIGINT, "
            + ", ".join(f"{kind}_{event}{late} BIGINT" for event in EVENTS for kind in ("sum", "count")
                        for late in ("", "_late")) + ", batch_id BIGINT, window_date DATE")


def placed_updates(log: DataFrame) -> DataFrame:
    """Place, event time, stop and delays of every log row; all but the first two are NULL for unreadable ones."""
    parsed = ul.with_record(log)
    valid = F.col("is_record")
    return ul.with_delays(parsed.select("topic_partition", "log_offset", "ts", F.when(valid, ul.record_stop_id()).alias("stopId"),
                                        *[F.when(valid, event_object(e)).alias(e) for e in ("arrival", "departure")]))


def window_sums(updates: DataFrame, window: str, lateness_seconds: int) -> DataFrame:
    """Sums and counts of delays by stop and window, those of late records apart."""
    placed = updates.where("stopId IS NOT NULL").withColumn("w", F.window("ts", window))
    marked = placed.withColumn("late", closed_before(F.col("w.end"), lateness_seconds))
    parts = [kind(F.when(F.col("late") == late, F.col(f"{event}_delay"))).alias(f"{name}_{event}{'_late' * late}")
             for event in EVENTS for name, kind in (("sum", F.sum), ("count", F.count)) for late in (False, True)]
    return marked.groupBy("stopId", F.col("w.start").alias("window_start")).agg(
        F.count("*").alias("n"), F.count_if("late").alias("n_late"), *parts)


def corrected_means(sums: DataFrame, first: Column | None = None) -> DataFrame:
    """First and corrected means of every stop and window in ``sums``, and the number of late records.

    First means cover the records that were not late; they are NULL if all were.
    ``first`` selects rows of ``sums`` whose late records count as published too.
    """
    published = F.lit(False) if first is None else first

    def total(name: str, everything: bool) -> Column:
        late = F.col(f"{name}_late") if everything else F.when(published, F.col(f"{name}_late"))
        return F.sum(F.coalesce(F.col(name), F.lit(0)) + F.coalesce(late, F.lit(0)))

    means = [truncated_mean(total(f"sum_{event}", everything), total(f"count_{event}", everything)).alias(f"{when}_{event}_delay")
             for when, everything in (("first", False), ("corrected", True)) for event in EVENTS]
    n_late = F.sum(F.when(published, 0).otherwise(F.col("n_late")))
    return sums.groupBy(*KEY).agg(*means, n_late.alias("n_late"), (F.sum("n") == n_late).alias("all_late"))


def only_corrections(means: DataFrame) -> DataFrame:
    """Windows whose result late records changed, or that only late records gave a result."""
    changed = [~F.col(f"first_{e}_delay").eqNullSafe(F.col(f"corrected_{e}_delay")) for e in EVENTS]
    return means.where((F.col("n_late") > 0) & (changed[0] | changed[1] | F.col("all_late"))).drop("all_late")


def correction_writer(spark: SparkSession, out_dir: str, window: str = DEFAULT_WINDOW, lateness: str = DEFAULT_LATENESS):
    """``foreachBatch`` function that keeps results corrected.

    Below ``out_dir``, each with a folder for every micro-batch: ``sums``;
    ``results``, the means of the windows that it touched; and ``changes``, what
    its late records changed.  ``max_ts`` has the greatest event time of each log partition.
    """
    seen = VersionedTable(spark, f"{out_dir}/max_ts", keep=3)
    seconds = interval_seconds(lateness)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = placed_updates(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ordered, newest = with_all_prior_event_time(rows, seen.read_before(batch_id))
            sums = window_sums(ordered, window, seconds).withColumn("window_date", F.to_date("window_start"))
            sums.write.mode("overwrite").partitionBy("window_date").parquet(f"{out_dir}/sums/batch_id={batch_id}")
            seen.write(newest, batch_id)
        finally:
            rows.unpersist()
        known = read_sums(spark, out_dir).where(F.col("batch_id") <= batch_id)
        own = known.where(F.col("batch_id") == batch_id)
        days = [r[0] for r in own.select("window_date").distinct().collect()]
        touched = known.where(F.col("window_date").isin(days)).join(own.select(*KEY), KEY, "left_semi")
        means = corrected_means(touched, first=F.col("batch_id") < batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            means.select(*KEY, *[F.col(f"corrected_{e}_delay").alias(f"avg_{e}_delay") for e in EVENTS]).write.mode(
                "overwrite").parquet(f"{out_dir}/results/batch_id={batch_id}")
            only_corrections(means).write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")
        finally:
            means.unpersist()
    return process


def start_late_corrections(spark: SparkSession, log_stream: DataFrame, out_dir: str, checkpoint: str,
                           trigger: dict | None = None, window: str = DEFAULT_WINDOW,
                           lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Keep the stop delays of the update log corrected; a micro-batch that runs again replaces its own output."""
    writer = (log_stream.writeStream.foreachBatch(correction_writer(spark, out_dir, window, lateness))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def read_sums(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SUMS_DDL).parquet(f"{out_dir}/sums")


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result table: means of every stop and window as last corrected."""
    means = [f"avg_{e}_delay" for e in EVENTS]
    stored = spark.read.schema(f"stopId STRING, window_start TIMESTAMP, {' DOUBLE, '.join(means)} DOUBLE, batch_id BIGINT")
    return stored.parquet(f"{out_dir}/results").groupBy(*KEY).agg(
        F.max_by(F.struct(*means), "batch_id").alias("last")).select(*KEY, "last.*")


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and corrected delays of every stop and window that late records changed."""
    run = new_run_dir(spark, "late_corrections")
    run_until_done(start_late_corrections(spark, table_stream(spark, tables_dir, UPDATE_LOG, UPDATE_LOG_SCHEMA),
                                          f"{run}/out", f"{run}/checkpoint"))
    return only_corrections(corrected_means(read_sums(spark, f"{run}/out")))
