"""The whole service in one: from the update log to what riders see.

The stop-delay job runs continuously over the log.  Every closed window goes
to the result log and, in the same micro-batch, into the latest-per-stop table
and the reports made from it.  Beside it run the quarantine of unreadable
records and the record of late ones.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardy import sinks
from tardy.schemas import UPDATE_LOG_SCHEMA
from tardy.session import new_run_dir
from tardy.sources import registry as reg
from tardy.streaming.common import run_until_done, table_stream, with_trigger
from tardy.streaming.serving_stream import ServingState, refuse_foreign_state, undelivered
from tardy.streaming.update_log_streams import (DEFAULT_LATENESS, read_late_records, start_late_record_stream,
                                                start_quarantine_stream, stop_delays_stream_frame)
from tardy.tables import REGISTRY, UPDATE_LOG, table_path


def start_delay_service(spark: SparkSession, log_stream: DataFrame, registry_path: str, out_dir: str,
                        checkpoint: str, trigger: dict | None = None, lateness: str = DEFAULT_LATENESS,
                        **options) -> tuple[list[StreamingQuery], ServingState]:
    """Start the service; returns its queries and the serving state they keep.

    Below ``out_dir``: ``result_log`` (JSON), ``latest``, ``reports`` (top ten with the
    delay in words, heat grid, coverage), ``quarantine`` and ``late_records``.
    ``options`` are ``zoom`` and ``max_intensity`` of the heat grid.  A micro-batch
    that runs again after a failure replaces its own output.
    """
    state = ServingState(spark, out_dir, {"reports"}, **options)
    refuse_foreign_state(state, f"{checkpoint}/delays")

    def process(closed: DataFrame, batch_id: int) -> None:
        closed = closed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sinks.append_result_log(closed, f"{out_dir}/result_log", f"batch_id={batch_id}")
            state.fold(undelivered(closed), batch_id)
        finally:
            closed.unpersist()

    delays = stop_delays_stream_frame(log_stream, reg.read_raw_registry(spark, registry_path), lateness=lateness)
    writer = (delays.writeStream.foreachBatch(process).outputMode("append")
              .option("checkpointLocation", f"{checkpoint}/delays"))
    return [
        with_trigger(writer, trigger).start(),
        start_quarantine_stream(log_stream, f"{out_dir}/quarantine", f"{checkpoint}/quarantine", trigger),
        start_late_record_stream(spark, log_stream, f"{out_dir}/late_records", f"{checkpoint}/late_records", trigger,
                                 lateness=lateness),
    ], state


def late_record_count(spark: SparkSession, out_dir: str) -> int:
    """Records that have arrived after their window had closed, since the service first started."""
    return read_late_records(spark, f"{out_dir}/late_records").count()


def delay_board(state: ServingState) -> DataFrame:
    """The latest delay of every stop, with its place among the ten most delayed stops."""
    top = state.report("leaderboard").select(F.col("stopId").alias("top_stop"), F.col("rank").alias("top_rank"))
    latest = state.latest_table()
    return latest.join(top, latest["stopId"] == top["top_stop"], "left").select(
        "stopId", "stop_name", "stop_lat", "stop_lon", "vehicle_type", "avg_departure_delay", "avg_arrival_delay",
        "window_start", "window_end", "top_rank")


def live_delay_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the service over the whole update log and return the board it ends with."""
    run = new_run_dir(spark, "delay_service")
    running, state = start_delay_service(
        spark, table_stream(spark, tables_dir, UPDATE_LOG, UPDATE_LOG_SCHEMA), table_path(tables_dir, REGISTRY),
        f"{run}/out", f"{run}/checkpoint")
    for query in running:
        run_until_done(query)
    return delay_board(state)
