"""Alerts for stops that stop reporting.

The records of a stop that follow each other closely form a session; when
event time has passed its end, the stop has fallen silent.  State is one open
session for each reporting stop, kept in the checkpoint, so a restarted job
remembers when each stop last reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardy.schemas import UPDATE_LOG_SCHEMA
from tardy.session import new_run_dir
from tardy.sources import update_log as ul
from tardy.streaming.common import run_until_done, table_stream
from tardy.streaming.update_log_streams import DEFAULT_LATENESS, start_parquet_append, watermarked_log
from tardy.tables import UPDATE_LOG

DEFAULT_SILENCE = "90 seconds"


def silent_stops_frame(log_stream: DataFrame, silence: str = DEFAULT_SILENCE,
                       lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """``stopId`` and ``silent_since``, the time of its last record before each silence.

    A stop is silent if no record comes within ``silence`` after one, a record
    exactly then included.  The alert is due once the log's event time is
    ``lateness`` past that.  One silence gives one alert, however long it lasts.
    """
    records = ul.update_records(watermarked_log(log_stream, lateness)).where("stopId IS NOT NULL")
    sessions = records.groupBy("stopId", F.session_window("ts", silence).alias("session")).agg(F.max("ts").alias("last"))
    return sessions.select("stopId", F.col("last").alias("silent_since"))


def start_silent_stop_alerts(log_stream: DataFrame, alerts_path: str, checkpoint: str, trigger: dict | None = None,
                             silence: str = DEFAULT_SILENCE, lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Append every alert once to the table at ``alerts_path``."""
    return start_parquet_append(silent_stops_frame(log_stream, silence, lateness), alerts_path, checkpoint, trigger)


def silent_stop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time that a stop fell silent, watching the whole update log."""
    run = new_run_dir(spark, "silent_stop_alerts")
    run_until_done(start_silent_stop_alerts(table_stream(spark, tables_dir, UPDATE_LOG, UPDATE_LOG_SCHEMA),
                                            f"{run}/alerts", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/alerts")
