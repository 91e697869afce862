"""Continuous serving state from delivered frames or from the result log.

One ``foreachBatch`` job folds every micro-batch of results into:

* ``latest``   -- latest result per stop (greatest window, then smallest offset)
* ``upsert``   -- frame-ordered keyed state (last frame wins, first row in a frame)
* ``reports``  -- leaderboard, heat grid and coverage, rewritten per batch
* ``history``  -- every distinct delivered result, appended idempotently

Per-stop tables are rewritten as a new version per batch id (bounded by the
number of stops).  Both folds are maxima over an ordering key, so the final
state does not depend on how frames are grouped into increments, and a
replayed batch recomputes exactly the version it had written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardy import fs
from tardy.operators import grid, history
from tardy.operators import latest as lt
from tardy.plans.serving import coverage_report, leaderboard_report
from tardy.schemas import FRAMES_SCHEMA, STOP_DELAY_COLUMNS
from tardy.session import new_run_dir
from tardy.sources import frames as fr
from tardy.streaming.common import VersionedTable, run_until_done, table_stream, with_trigger
from tardy.tables import FRAMES

ALL_OUTPUTS = frozenset({"latest", "upsert", "reports", "history"})


class ServingState:
    """Folder layout and per-batch fold of the serving tables."""

    def __init__(self, spark: SparkSession, out_dir: str, outputs=ALL_OUTPUTS,
                 zoom: int = grid.DEFAULT_ZOOM, max_intensity: float = grid.DEFAULT_MAX_INTENSITY):
        self.zoom, self.max_intensity = zoom, max_intensity
        self.spark, self.out_dir, self.outputs = spark, out_dir.rstrip("/"), set(outputs)
        if "reports" in self.outputs:
            self.outputs.add("latest")
        self.latest = VersionedTable(spark, f"{self.out_dir}/latest")
        self.upsert = VersionedTable(spark, f"{self.out_dir}/upsert")
        self.reports = {name: VersionedTable(spark, f"{self.out_dir}/reports/{name}")
                        for name in ("leaderboard", "heat_grid", "coverage")}
        self.history_path = f"{self.out_dir}/history"

    def _fold(self, table: VersionedTable, increment: DataFrame, order_key, batch_id: int) -> None:
        prev = table.read_before(batch_id)
        merged = increment if prev is None else history.merge_latest(prev, increment, order_key)
        table.write(merged, batch_id)

    def _append_history(self, results: DataFrame, batch_id: int) -> None:
        fresh = history.with_day(history.distinct_results(results))
        stored = history.stored_days(self.history_path, fresh, before_batch=batch_id)
        if stored is not None:
            fresh = history.new_results(fresh, stored)
        (fresh.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("window_date", "batch_id")
         .parquet(self.history_path))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Fold a micro-batch of frames."""
        self.fold(fr.unpack_frames(batch), batch_id)

    def process_log(self, batch: DataFrame, batch_id: int) -> None:
        """Fold a micro-batch of result-log records."""
        self.fold(undelivered(fr.parse_result_log(batch)), batch_id)

    def fold(self, results: DataFrame, batch_id: int) -> None:
        results = results.where(F.col("stopId").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if "latest" in self.outputs:
                self._fold(self.latest, lt.pick_per_stop(results, lt.latest_order_key(),
                                                         lt.LATEST_ORDER_COLUMNS),
                           lt.latest_order_key(), batch_id)
            if "upsert" in self.outputs:
                self._fold(self.upsert, lt.pick_per_stop(results, lt.upsert_order_key(),
                                                         lt.UPSERT_ORDER_COLUMNS),
                           lt.upsert_order_key(), batch_id)
            if "reports" in self.outputs:
                current = self.spark.read.parquet(self.latest.path(batch_id)).select(*STOP_DELAY_COLUMNS)
                self.reports["leaderboard"].write(leaderboard_report(current), batch_id)
                self.reports["heat_grid"].write(
                    grid.heat_grid(grid.heat_points(current), self.zoom, self.max_intensity), batch_id)
                self.reports["coverage"].write(coverage_report(current), batch_id)
            if "history" in self.outputs:
                self._append_history(results, batch_id)
        finally:
            results.unpersist()

    # readers of the current state
    def latest_table(self) -> DataFrame:
        return self.latest.read_latest().select(*STOP_DELAY_COLUMNS)

    def upsert_table(self) -> DataFrame:
        return self.upsert.read_latest().select(*STOP_DELAY_COLUMNS)

    def report(self, name: str) -> DataFrame:
        return self.reports[name].read_latest()

    def history_table(self) -> DataFrame:
        return history.read_history(self.spark, self.history_path)

    def versions(self) -> list[int]:
        """Batch ids whose state is stored."""
        return sorted({v for table in (self.latest, self.upsert) for v in fs.versions(self.spark, table.base)})


def undelivered(results: DataFrame) -> DataFrame:
    """Results that come straight from the delay job, with the frame columns that the folds order by."""
    return results.select("*", F.lit(0).cast("bigint").alias("frame_id"), F.lit(0).alias("position"),
                          F.lit(0).cast("bigint").alias("offset"), F.col("window_end").alias("received_at"))


def start_serving_stream(spark: SparkSession, frames_stream: DataFrame, out_dir: str,
                         checkpoint: str, outputs=ALL_OUTPUTS, trigger: dict | None = None,
                         **options) -> tuple[StreamingQuery, ServingState]:
    """Keep the serving state of ``frames_stream``: frames, or result-log records (one column ``value``).

    ``options`` are those of ``ServingState``.  A stream that starts anew counts
    its batches from 0, so it is refused over the state of an earlier one.
    """
    state = ServingState(spark, out_dir, outputs, **options)
    refuse_foreign_state(state, checkpoint)
    process = state.process if "payload" in frames_stream.columns else state.process_log
    writer = frames_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(), state


def refuse_foreign_state(state: ServingState, checkpoint: str) -> None:
    if state.versions() and not fs.exists(state.spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{state.out_dir} holds the state of a stream with another checkpoint than {checkpoint}; "
                         "use that checkpoint, or a new output folder")


def _run(spark: SparkSession, tables_dir: str, name: str, outputs) -> ServingState:
    run = new_run_dir(spark, name)
    q, state = start_serving_stream(spark, table_stream(spark, tables_dir, FRAMES, FRAMES_SCHEMA),
                                    f"{run}/state", f"{run}/checkpoint", outputs)
    run_until_done(q)
    return state


def latest_stops_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest result per stop, maintained continuously from arriving frames."""
    return _run(spark, tables_dir, "latest_stops_stream", {"latest"}).latest_table()


def stream_keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame-ordered per-stop state, merged per increment."""
    return _run(spark, tables_dir, "stream_keyed_upsert", {"upsert"}).upsert_table()


def stream_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-most-delayed-stops report, rewritten after every increment."""
    return _run(spark, tables_dir, "stream_leaderboard", {"reports"}).report("leaderboard")


def stream_heat_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zoom-6 heat grid of latest results, rewritten after every increment."""
    return _run(spark, tables_dir, "stream_heat_grid", {"reports"}).report("heat_grid")


def stream_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covered stops and the oldest latest window, rewritten after every increment."""
    return _run(spark, tables_dir, "stream_coverage", {"reports"}).report("coverage")


def stream_result_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct delivered results appended as frames arrive (idempotent)."""
    return _run(spark, tables_dir, "stream_result_history", {"history"}).history_table()
