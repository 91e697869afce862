"""Queries over the update log: the stop-delay job and its companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy import sinks
from tardy.operators import quality, sketches
from tardy.operators.enrich import join_registry, stop_delay_rows
from tardy.functions.delays import event_object
from tardy.operators.windows import DEFAULT_WINDOW, finish_means, window_means
from tardy.session import new_run_dir, staged
from tardy.sources import registry as reg
from tardy.sources import update_log as ul
from tardy.tables import REGISTRY, UPDATE_LOG, table_path


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ul.read_update_log(spark, table_path(tables_dir, UPDATE_LOG))


def _raw_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.read_registry_table(spark, table_path(tables_dir, REGISTRY))


# --- the stop-delay job -----------------------------------------------------

def compute_stop_delays(log: DataFrame, raw_registry: DataFrame, window: str = DEFAULT_WINDOW,
                        truncate: bool = True, missing_default: int | None = 0) -> DataFrame:
    """Mean delays per stop and window, joined to every matching registry row.

    Aggregates first (one shuffle on stop and window, combined map-side),
    then joins the much smaller result to the registry.  Registry values are
    copied unchanged.
    """
    updates = ul.stop_updates(log, missing_default)
    means = window_means(updates, window=window, truncate=truncate)
    return stop_delay_rows(join_registry(means, raw_registry))


def grouped_with_quarantine(log: DataFrame, window: str = DEFAULT_WINDOW,
                            missing_default: int | None = 0) -> DataFrame:
    """One pass over the log: delay sums per stop and window, plus bad records.

    Records that are not JSON objects become groups of their own, keyed by
    their partition, offset, event time and text (a NULL key for every valid
    record).  Both outputs of the delay job then come from one parse of the
    log, and the aggregation buffers stay fixed-width, so it remains a hash
    aggregation combined map-side.
    """
    parsed = ul.with_record(log)
    valid = F.col("is_record")
    records = parsed.select(
        "ts",
        F.when(valid, ul.record_stop_id()).alias("stopId"),
        F.when(valid, event_object("arrival")).alias("arrival"),
        F.when(valid, event_object("departure")).alias("departure"),
        F.when(~valid, F.struct("topic_partition", "log_offset", "ts", "value")).alias("bad"))
    updates = ul.with_delays(records, missing_default)
    return (updates.groupBy("stopId", F.window("ts", window).alias("window"), "bad")
            .agg(F.sum("departure_delay").alias("_sum_dep"),
                 F.count("departure_delay").alias("_n_dep"),
                 F.sum("arrival_delay").alias("_sum_arr"),
                 F.count("arrival_delay").alias("_n_arr"),
                 F.count(F.lit(1)).alias("update_count")))


def means_from_groups(groups: DataFrame, truncate: bool = True) -> DataFrame:
    """Window means of the valid groups of ``grouped_with_quarantine``."""
    return finish_means(groups.where(F.col("bad").isNull()), truncate)


def quarantine_from_groups(groups: DataFrame) -> DataFrame:
    return groups.where(F.col("bad").isNotNull()).select("bad.*")


def run_stop_delay_job(spark: SparkSession, log_path: str, registry_path: str, out_dir: str,
                       window: str = DEFAULT_WINDOW, truncate: bool = True,
                       missing_default: int | None = 0) -> dict[str, str]:
    """The batch stop-delay job.

    Reads the update log with its declared record schema and the registry
    by position.  The log is parsed once: grouped sums and the records that
    are not JSON objects are staged together in ``<out_dir>/groups``.  From
    there the job writes the bad records to ``<out_dir>/quarantine``, the
    stop-delay table to ``<out_dir>/stop_delays`` and every result row as
    flat JSON to the result log ``<out_dir>/result_log``.
    """
    log = ul.read_update_log(spark, log_path)
    raw_registry = reg.read_raw_registry(spark, registry_path)
    paths = {k: f"{out_dir}/{k}" for k in ("groups", "quarantine", "stop_delays", "result_log")}
    sinks.write_table(grouped_with_quarantine(log, window, missing_default), paths["groups"])
    groups = spark.read.parquet(paths["groups"])
    sinks.write_table(quarantine_from_groups(groups), paths["quarantine"])
    result = stop_delay_rows(join_registry(means_from_groups(groups, truncate), raw_registry))
    sinks.write_table(result, paths["stop_delays"])
    sinks.append_result_log(spark.read.parquet(paths["stop_delays"]), paths["result_log"],
                            sinks.run_key(log_path, registry_path, window, truncate, missing_default))
    return paths


def stop_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival/departure delay per stop per 30 s window, with registry data."""
    out = new_run_dir(spark, "stop_delays")
    paths = run_stop_delay_job(spark, table_path(tables_dir, UPDATE_LOG),
                               table_path(tables_dir, REGISTRY), out)
    return spark.read.parquet(paths["stop_delays"])


def stop_delays_exact_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-delay job with exact (untruncated) means."""
    out = new_run_dir(spark, "stop_delays_exact")
    paths = run_stop_delay_job(spark, table_path(tables_dir, UPDATE_LOG),
                               table_path(tables_dir, REGISTRY), out, truncate=False)
    return spark.read.parquet(paths["stop_delays"])


def stop_delays_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-delay results as the result log's flat JSON records."""
    out = new_run_dir(spark, "stop_delays_json")
    paths = run_stop_delay_job(spark, table_path(tables_dir, UPDATE_LOG),
                               table_path(tables_dir, REGISTRY), out)
    return sinks.read_result_log(spark, paths["result_log"])


# --- record-level views -----------------------------------------------------

def update_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed update records: stop id, raw event objects and event time."""
    return ul.update_records(_log(spark, tables_dir))


def update_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update-log rows that are not JSON objects, written to a quarantine table."""
    out = new_run_dir(spark, "update_quarantine") + "/quarantine"
    sinks.write_table(ul.quarantined_records(_log(spark, tables_dir)), out)
    return spark.read.parquet(out)


def delay_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer arrival and departure delay of every record."""
    recs = ul.with_delays(ul.update_records(_log(spark, tables_dir)))
    return recs.select("topic_partition", "log_offset", "arrival_delay", "departure_delay")


def window_means_truncated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean delays and update count per stop id and 30 s window."""
    return window_means(ul.stop_updates(_log(spark, tables_dir)), truncate=True)


def window_means_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean delays and update count per stop id and 30 s window."""
    return window_means(ul.stop_updates(_log(spark, tables_dir)), truncate=False)


# --- history and distributions ----------------------------------------------

def hourly_rollup(updates: DataFrame) -> DataFrame:
    """Per stop and UTC hour: records, arrival count, mean, min and max."""
    g = (updates.where(F.col("stopId").isNotNull())
         .groupBy("stopId", F.window("ts", "1 hour").alias("hour"))
         .agg(F.count(F.lit(1)).alias("n_records"),
              F.count("arrival_delay").alias("n_arrivals"),
              F.avg("arrival_delay").alias("mean_arrival_delay"),
              F.min("arrival_delay").alias("min_arrival_delay"),
              F.max("arrival_delay").alias("max_arrival_delay")))
    return g.select("stopId", F.col("hour.start").alias("hour_start"), "n_records", "n_arrivals",
                    "mean_arrival_delay", "min_arrival_delay", "max_arrival_delay")


def hourly_stop_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly arrival-delay roll-up per stop id."""
    return hourly_rollup(ul.stop_updates(_log(spark, tables_dir)))


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of arrival and departure delays per one-minute bucket."""
    upd = ul.stop_updates(_log(spark, tables_dir))

    def bucket(c: str):
        return (F.floor(F.col(c) / F.lit(60)) * F.lit(60)).cast("bigint")

    pairs = upd.select(F.explode(F.array(
        F.struct(bucket("arrival_delay").alias("b"), F.lit(1).alias("a"), F.lit(0).alias("d")),
        F.struct(bucket("departure_delay").alias("b"), F.lit(0).alias("a"), F.lit(1).alias("d")),
    )).alias("p")).where(F.col("p.b").isNotNull())
    return (pairs.groupBy(F.col("p.b").alias("bucket_start"))
            .agg(F.sum("p.a").cast("bigint").alias("n_arrival"),
                 F.sum("p.d").cast("bigint").alias("n_departure")))


def stop_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of arrival delay per stop."""
    upd = ul.stop_updates(_log(spark, tables_dir)).where(F.col("stopId").isNotNull())
    q = sketches.quantiles_per_key(upd, "stopId", "arrival_delay", (0.5, 0.9))
    return q.select("stopId", F.col("n").alias("n_arrivals"),
                    F.col("q0").alias("p50_arrival_delay"), F.col("q1").alias("p90_arrival_delay"))


def distinct_stops_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and approximate distinct reporting stops per 30 s window."""
    return sketches.distinct_per_window(ul.update_records(_log(spark, tables_dir)))


def heavy_hitter_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop ids holding at least 1% of all records (skew planning)."""
    recs = ul.update_records(_log(spark, tables_dir)).where(F.col("stopId").isNotNull())
    return sketches.heavy_hitters(recs.select("stopId"), "stopId", support=0.01)


# --- data quality -----------------------------------------------------------

def unmatched_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per stop id that find no registry row (they vanish from results)."""
    return quality.unmatched_updates(ul.update_records(_log(spark, tables_dir)),
                                     _raw_registry(spark, tables_dir))


def silent_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry stops that no update record mentions."""
    rows = reg.without_header(_raw_registry(spark, tables_dir))
    return quality.silent_stops(rows, ul.update_records(_log(spark, tables_dir)))


def repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records appended more than once with the same event time and payload."""
    rep = quality.repeated_payloads(_log(spark, tables_dir), ["ts"], "value",
                                    ["topic_partition", "log_offset"])
    return rep.select("ts", "value", "n_copies",
                      F.col("_first.topic_partition").alias("first_partition"),
                      F.col("_first.log_offset").alias("first_offset"))


# --- arrival order ----------------------------------------------------------

LATENESS_SECONDS = 20


OFFSET_BLOCK = 1 << 20


def with_prior_max_event_time(rows: DataFrame, block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``prior_max_ts``: the greatest ``ts`` among earlier records (lower
    ``log_offset``) of the same ``topic_partition``.

    A log partition can hold a third of all records, so the prefix maximum is
    not a window over the partition.  Offsets are cut into blocks of
    ``block_size`` consecutive offsets; each block takes the prefix maximum of
    its own rows (a window bounded by the block size), and the maximum of all
    earlier blocks of the same log partition -- one row per block, a small
    table -- is carried in through a size-checked broadcast join.  Blocks come
    from the offsets themselves, so every branch of the plan agrees on them.
    Other columns ride along.
    """
    from pyspark.sql import Window

    from tardy.operators.enrich import bounded_broadcast

    blocked = rows.withColumn("_block", F.floor(F.col("log_offset") / F.lit(block_size)).cast("bigint"))
    earlier = (Window.partitionBy("topic_partition", "_block").orderBy("log_offset")
               .rowsBetween(Window.unboundedPreceding, -1))
    local = blocked.withColumn("_local_max", F.max("ts").over(earlier))
    block_max = blocked.groupBy("topic_partition", "_block").agg(F.max("ts").alias("_block_max"))
    before = (Window.partitionBy("topic_partition").orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = bounded_broadcast(block_max.withColumn("_carry", F.max("_block_max").over(before))
                              .select("topic_partition", "_block", "_carry"))
    return (local.join(carry, ["topic_partition", "_block"], "left")
            .withColumn("prior_max_ts", F.greatest("_local_max", "_carry"))
            .drop("_block", "_local_max", "_carry"))


def arrivals(log: DataFrame) -> DataFrame:
    """Place in the log, event time, stop and validity of every log row."""
    return ul.with_record(log).select("topic_partition", "log_offset", "ts", "is_record",
                                      F.when(F.col("is_record"), ul.record_stop_id()).alias("stopId"))


def closed_before(window_end, lateness_seconds: int = LATENESS_SECONDS):
    """True if ``prior_max_ts`` had closed a window before the record arrived."""
    return F.coalesce(window_end <= F.col("prior_max_ts") - F.expr(f"INTERVAL {lateness_seconds} SECONDS"),
                      F.lit(False))


def late_record_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of update records appended after their 30 s window had closed.

    A window counts as closed for a record when an earlier record of the same
    log partition (lower offset) already carried an event time at least 20 s
    past the window's end -- the point at which a 20 s watermark would drop
    it.  Every record moves event time forward; only JSON-object records are
    counted.  Per window: records, late records and their share, to show how
    much data a given lateness setting loses.  The log is scanned and parsed
    once, into a staged table of a few numbers per record.
    """
    rows = staged(arrivals(_log(spark, tables_dir)), "arrivals")
    flagged = with_prior_max_event_time(rows).where("is_record")
    g = (flagged.groupBy(F.window("ts", DEFAULT_WINDOW).alias("w"))
         .agg(F.count(F.lit(1)).alias("n_records"),
              F.sum(F.when(closed_before(F.window("ts", DEFAULT_WINDOW).end), 1).otherwise(0)).cast("bigint").alias("n_late")))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_records", "n_late", (F.col("n_late") / F.col("n_records")).alias("late_share"))


def utc_day(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def stop_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stop and UTC day, the share of active 30 s windows in which it reported.

    A window is active when the log has any record in it.  Stops whose
    updates go missing show a low share.  Both counts come from the (stop,
    window) groups of one aggregation, which are staged: the log is parsed
    once, and a hot stop is combined map-side.
    """
    recs = ul.update_records(_log(spark, tables_dir)).select(
        "stopId", F.window("ts", DEFAULT_WINDOW).start.alias("window_start"))
    per_window = staged(recs.distinct(), "reported_windows")
    active = (per_window.select("window_start").distinct()
              .groupBy(utc_day(F.col("window_start")).alias("day"))
              .agg(F.count(F.lit(1)).alias("windows_active")))
    reported = (per_window.where(F.col("stopId").isNotNull())
                .groupBy("stopId", utc_day(F.col("window_start")).alias("day"))
                .agg(F.count(F.lit(1)).alias("windows_reported")))
    return (reported.join(active, "day")
            .select("stopId", "day", "windows_reported", "windows_active",
                    (F.col("windows_reported") / F.col("windows_active")).alias("reporting_share")))
