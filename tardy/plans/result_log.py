"""Reports over the result log, the history that the delay service keeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy import sinks
from tardy.functions.json_forms import parse_result_time
from tardy.operators.latest import latest_per_stop
from tardy.session import new_run_dir, staged
from tardy.sources.frames import read_frames, unpack_frames
from tardy.tables import FRAMES, RESULT_LOG, table_path

RESULT_DDL = "ARRAY<STRUCT<stopId: STRING, window_start: STRING, avg_arrival_delay: DOUBLE>>"


def past_results(log: DataFrame, *more: str) -> DataFrame:
    """``stopId``, ``window_start`` and ``avg_arrival_delay`` of the results in the log.

    Records that are no single JSON object, or lack a text ``stopId``, a window
    start or a numeric delay, are ignored.  Results may repeat.  The columns
    ``more`` of the log follow.
    """
    wrapped = F.concat(F.lit("["), F.col("value"), F.lit("]"))
    return (log.where(F.col("value").rlike(r'"stopId"\s*:\s*"'))
            .select(F.from_json(wrapped, RESULT_DDL).alias("results"), *more).where("size(results) = 1")
            .select(F.explode("results").alias("r"), *more)
            .select("r.stopId", parse_result_time(F.col("r.window_start")).alias("window_start"),
                    "r.avg_arrival_delay", *more)
            .where("stopId IS NOT NULL AND avg_arrival_delay IS NOT NULL AND window_start IS NOT NULL"))


def hour_of_day(time: Column) -> Column:
    """The UTC hour of a timestamp, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(time) / 3600), F.lit(24)).cast("int")


def least_not_exceeded(share: float) -> Column:
    """The least delay that ``share`` of a group's results do not exceed."""
    return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY avg_arrival_delay)")


def delay_baseline(log: DataFrame) -> DataFrame:
    """Typical arrival delay per stop and hour of day (UTC), over all days of the log.

    Results equal in stop, window and delay count once.  Half of the results do
    not exceed ``typical_arrival_delay``, and 90% not ``p90_arrival_delay``.
    """
    return (past_results(log).distinct().groupBy("stopId", hour_of_day(F.col("window_start")).alias("hour_of_day"))
            .agg(F.count("*").alias("n_results"), least_not_exceeded(0.5).alias("typical_arrival_delay"),
                 least_not_exceeded(0.9).alias("p90_arrival_delay")))


def stop_delay_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the baseline table of the serving views."""
    path = f"{new_run_dir(spark, 'stop_delay_baseline')}/baseline"
    sinks.write_table(delay_baseline(spark.read.parquet(table_path(tables_dir, RESULT_LOG))), path)
    return spark.read.parquet(path)


def compare_with_history(current: DataFrame, log: DataFrame) -> DataFrame:
    """Each stop's current arrival delay beside its own history at that hour of day.

    ``current`` has one row per ``stopId``, with ``window_start`` and
    ``avg_arrival_delay``.  ``share_lower`` is the share of past results with a
    lower delay: near 1, the delay is unusual for the stop.  Only results of
    the hours at hand are compared; a stop without any has NULLs.
    """
    now = current.select(F.col("stopId").alias("stop"), hour_of_day(F.col("window_start")).alias("hour"),
                         F.col("avg_arrival_delay").alias("delay"))
    past = past_results(log)
    past = past.join(now, (past["stopId"] == now["stop"]) & (hour_of_day(past["window_start"]) == now["hour"]))
    lower = F.when(F.col("delay").isNotNull(), (F.col("avg_arrival_delay") < F.col("delay")).cast("int"))
    stats = (past.select("stop", "window_start", "avg_arrival_delay", "delay").distinct()
             .groupBy("stop").agg(F.count("*").alias("n"), least_not_exceeded(0.5).alias("typical_arrival_delay"),
                                  F.avg(lower).alias("share_lower")))
    return (current.join(stats, current["stopId"] == stats["stop"], "left")
            .select("stopId", "window_start", "avg_arrival_delay", F.coalesce("n", F.lit(0)).alias("n_history"),
                    "typical_arrival_delay", "share_lower"))


def unusual_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivered delay of every stop, compared with the stop's history at that hour."""
    results = unpack_frames(read_frames(spark, table_path(tables_dir, FRAMES)))
    current = staged(latest_per_stop(results).select("stopId", "window_start", "avg_arrival_delay"), "current")
    return compare_with_history(current, spark.read.parquet(table_path(tables_dir, RESULT_LOG)))
