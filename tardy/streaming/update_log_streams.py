"""Continuous jobs over the update log.

The log is read as a stream from its first record.  A 20 s watermark on the
event time ``ts`` is set on the raw records, before any parsing or
filtering, so every record -- quarantined or from an unknown stop --
advances it.  Windowed aggregations run in append mode: each window is
emitted once, after the watermark passes its end, and is never revised.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardy.functions.json_forms import stop_delay_json
from tardy.operators import sketches
from tardy.operators.enrich import join_registry, stop_delay_rows
from tardy.operators.windows import DEFAULT_WINDOW, window_means
from tardy.plans.update_log import arrivals, closed_before, hourly_rollup, with_prior_max_event_time
from tardy.schemas import UPDATE_LOG_SCHEMA
from tardy.session import new_run_dir
from tardy.sources import frames as fr
from tardy.sources import registry as reg
from tardy.sources import update_log as ul
from tardy.streaming.common import VersionedTable, run_until_done, table_stream, with_trigger
from tardy.tables import REGISTRY, UPDATE_LOG, table_path

log = logging.getLogger(__name__)

DEFAULT_LATENESS = "20 seconds"
LATE_RECORD_DDL = ("topic_partition INT, log_offset BIGINT, ts TIMESTAMP, stopId STRING, window_start TIMESTAMP, "
                   "window_end TIMESTAMP, prior_max_ts TIMESTAMP")


def watermarked_log(log_stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    return log_stream.withWatermark("ts", lateness)


# --- the continuous stop-delay job ------------------------------------------

def stop_delays_stream_frame(log_stream: DataFrame, raw_registry: DataFrame,
                             window: str = DEFAULT_WINDOW, lateness: str = DEFAULT_LATENESS,
                             truncate: bool = True, missing_default: int | None = 0) -> DataFrame:
    """Closed-window stop delays, joined (stream-static) to the registry."""
    updates = ul.stop_updates(watermarked_log(log_stream, lateness), missing_default)
    means = window_means(updates, window=window, truncate=truncate)
    return stop_delay_rows(join_registry(means, raw_registry))


def start_stop_delays_stream(spark: SparkSession, log_stream: DataFrame, registry_path: str,
                             result_log_path: str, checkpoint: str, trigger: dict | None = None,
                             **params) -> StreamingQuery:
    """Append each closed window's results to the JSON result log (exactly once)."""
    raw_registry = reg.read_raw_registry(spark, registry_path)
    rows = stop_delays_stream_frame(log_stream, raw_registry, **params)
    writer = (rows.select(stop_delay_json().alias("value")).writeStream
              .format("text").option("path", result_log_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, trigger).start()


def stop_delays_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the continuous stop-delay job over the whole log; return the result log rows.

    Late records are kept and counted beside it.
    """
    run = new_run_dir(spark, "stop_delays_stream")
    late = start_late_record_stream(spark, table_stream(spark, tables_dir, UPDATE_LOG, UPDATE_LOG_SCHEMA),
                                    f"{run}/late_records", f"{run}/late_checkpoint")
    q = start_stop_delays_stream(
        spark, table_stream(spark, tables_dir, UPDATE_LOG, UPDATE_LOG_SCHEMA),
        table_path(tables_dir, REGISTRY), f"{run}/result_log", f"{run}/checkpoint")
    run_until_done(q)
    run_until_done(late)
    log.info("%d late records", read_late_records(spark, f"{run}/late_records").count())
    return fr.parse_result_log(spark.read.text(f"{run}/result_log"))


# --- other windowed roll-ups -----------------------------------------------

def start_parquet_append(df: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with Spark's exactly-once file sink."""
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, trigger).start()


def window_means_stream_frame(log_stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    return window_means(ul.stop_updates(watermarked_log(log_stream, lateness)))


def hourly_stream_frame(log_stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    return hourly_rollup(ul.stop_updates(watermarked_log(log_stream, lateness)))


def distinct_stream_frame(log_stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    return sketches.distinct_per_window(ul.update_records(watermarked_log(log_stream, lateness)))


def _run_rollup(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    run = new_run_dir(spark, name)
    q = start_parquet_append(build(table_stream(spark, tables_dir, UPDATE_LOG, UPDATE_LOG_SCHEMA)),
                        f"{run}/out", f"{run}/checkpoint", None)
    run_until_done(q)
    return spark.read.parquet(f"{run}/out")


def stream_window_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated window means per stop id, emitted once per closed window."""
    return _run_rollup(spark, tables_dir, "stream_window_means", window_means_stream_frame)


def stream_hourly_stop_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly arrival-delay roll-up per stop, emitted once per closed hour."""
    return _run_rollup(spark, tables_dir, "stream_hourly", hourly_stream_frame)


def stream_distinct_stops_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting stops per closed 30 s window."""
    return _run_rollup(spark, tables_dir, "stream_distinct", distinct_stream_frame)


# --- quarantine beside the main stream ---------------------------------------

def start_quarantine_stream(log_stream: DataFrame, quarantine_path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Append unparsable records to the quarantine table; no watermark applies."""
    return start_parquet_append(ul.quarantined_records(log_stream), quarantine_path, checkpoint, trigger)


def stream_update_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparsable update-log records routed continuously to a quarantine table."""
    run = new_run_dir(spark, "stream_quarantine")
    q = start_quarantine_stream(table_stream(spark, tables_dir, UPDATE_LOG, UPDATE_LOG_SCHEMA),
                                f"{run}/quarantine", f"{run}/checkpoint")
    run_until_done(q)
    return spark.read.parquet(f"{run}/quarantine")


# --- late records -----------------------------------------------------------

def with_all_prior_event_time(rows: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """``rows`` of a micro-batch with ``prior_max_ts`` over the whole log so far.

    ``before`` has the greatest event time (``max_ts``) that earlier
    micro-batches saw in each log partition.  Also returns the same table after
    these rows, for the next micro-batch.
    """
    newest = rows.groupBy("topic_partition").agg(F.max("ts").alias("max_ts"))
    ordered = with_prior_max_event_time(rows)
    if before is not None:
        before = before.withColumnRenamed("topic_partition", "of")
        ordered = (ordered.join(before, ordered["topic_partition"].eqNullSafe(before["of"]), "left")
                   .withColumn("prior_max_ts", F.greatest("prior_max_ts", "max_ts")).drop("of", "max_ts"))
        newest = (newest.unionByName(before.withColumnRenamed("of", "topic_partition"))
                  .groupBy("topic_partition").agg(F.max("max_ts").alias("max_ts")))
    return ordered, newest


def late_record_writer(spark: SparkSession, out_dir: str, window: str = DEFAULT_WINDOW,
                       lateness: str = DEFAULT_LATENESS):
    """``foreachBatch`` function keeping the records that arrive after their window has closed.

    Lateness is judged by arrival order: a record is late if an earlier record
    of its log partition has an event time at least ``lateness`` past the end of
    its window.  So the records found do not depend on how the log is cut into
    increments.  The delay job drops the late records that it reads in a later
    increment than the one that closed their window; those of the same
    increment it still counts.

    Late records go to ``<out_dir>/late/batch_id=N``, and the greatest event
    time of each log partition to ``<out_dir>/max_ts``, one row each.
    """
    seen = VersionedTable(spark, f"{out_dir}/max_ts", keep=3)
    lateness_s = interval_seconds(lateness)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = arrivals(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ordered, newest = with_all_prior_event_time(rows, seen.read_before(batch_id))
            late = (ordered.where("is_record").withColumn("w", F.window("ts", window))
                    .where(closed_before(F.col("w.end"), lateness_s))
                    .select("topic_partition", "log_offset", "ts", "stopId", F.col("w.start").alias("window_start"),
                            F.col("w.end").alias("window_end"), "prior_max_ts"))
            late.write.mode("overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}")
            seen.write(newest, batch_id)
        finally:
            rows.unpersist()
    return process


def read_late_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The late records found so far; their number is the job's count of late data."""
    return spark.read.schema(LATE_RECORD_DDL).parquet(f"{out_dir}/late")


def interval_seconds(text: str) -> int:
    amount, unit = text.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    return int(amount) * scale[unit.lower()]


def start_late_record_stream(spark: SparkSession, log_stream: DataFrame, out_dir: str,
                             checkpoint: str, trigger: dict | None = None, window: str = DEFAULT_WINDOW,
                             lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    writer = (log_stream.writeStream.foreachBatch(late_record_writer(spark, out_dir, window, lateness))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def stream_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that arrived after their window had closed, with what had closed it."""
    run = new_run_dir(spark, "stream_late_records")
    q = start_late_record_stream(spark, table_stream(spark, tables_dir, UPDATE_LOG, UPDATE_LOG_SCHEMA),
                                 f"{run}/out", f"{run}/checkpoint")
    run_until_done(q)
    return read_late_records(spark, f"{run}/out")
