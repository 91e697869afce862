"""Serving views over delivered result frames.

The frames carry stop-delay results as JSON.  From them the jobs keep the
latest result of every stop and derive the leaderboard, the map heat grid
and coverage figures, plus a de-duplicated history of everything delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy import fs, sinks
from tardy.functions.labels import capped_intensity, delay_in_words, heat_weight, vehicle_label
from tardy.operators import grid, history, latest, ranking
from tardy.schemas import STOP_DELAY_COLUMNS
from tardy.session import new_run_dir, staged
from tardy.sources import frames as fr
from tardy.tables import FRAMES, table_path

LEADERBOARD_SIZE = 10


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.unpack_frames(fr.read_frames(spark, table_path(tables_dir, FRAMES)))


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_per_stop(_results(spark, tables_dir))


# --- building blocks over the latest-per-stop table -------------------------

def leaderboard_report(latest_rows: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The k stops with the greatest arrival delay (NULL as 0), ties by stopId."""
    order = [F.coalesce(F.col("avg_arrival_delay"), F.lit(0.0)).desc(), F.col("stopId").asc()]
    top = ranking.top_k(latest_rows, order, k)
    return top.select("rank", "stopId", "stop_name", "avg_arrival_delay",
                      delay_in_words(F.col("avg_arrival_delay")).alias("delay_text"),
                      vehicle_label(F.col("vehicle_type")).alias("vehicle"))


def coverage_report(latest_rows: DataFrame) -> DataFrame:
    """Number of stops and the oldest window among their latest results."""
    window = F.struct("window_start", "window_end")
    oldest = F.min(F.when(F.col("window_start").isNotNull(), window))
    return latest_rows.agg(F.count(F.lit(1)).alias("n_stops"), oldest.alias("o")).select(
        "n_stops", F.col("o.window_start").alias("oldest_window_start"),
        F.col("o.window_end").alias("oldest_window_end"))


def labels_report(latest_rows: DataFrame, max_intensity: float = 1000.0) -> DataFrame:
    return latest_rows.select(
        "stopId", vehicle_label(F.col("vehicle_type")).alias("vehicle"),
        delay_in_words(F.col("avg_arrival_delay")).alias("delay_text"),
        capped_intensity(heat_weight(F.col("avg_arrival_delay")), max_intensity).alias("intensity"))


# --- queries ----------------------------------------------------------------

def run_envelope_job(spark: SparkSession, frames_path: str, out_dir: str) -> dict[str, str]:
    """Unpack frames into typed rows and count skipped messages per frame."""
    messages = staged(fr.parsed_messages(fr.read_frames(spark, frames_path)), "messages")
    paths = {"results": f"{out_dir}/results", "unparsable": f"{out_dir}/unparsable_messages"}
    sinks.write_table(fr.message_results(messages), paths["results"])
    sinks.write_table(fr.unparsable_messages(messages), paths["unparsable"])
    return paths


def result_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed stop-delay rows of every parsable message, with frame and offset."""
    paths = run_envelope_job(spark, table_path(tables_dir, FRAMES), new_run_dir(spark, "envelope"))
    return spark.read.parquet(paths["results"])


def latest_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivered result of every stop, written as the latest-stops table."""
    out = new_run_dir(spark, "latest_stops") + "/latest"
    sinks.write_table(_latest(spark, tables_dir), out)
    return spark.read.parquet(out)


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most delayed stops by latest arrival delay, written as a report."""
    out = new_run_dir(spark, "leaderboard") + "/leaderboard"
    sinks.write_table(leaderboard_report(_latest(spark, tables_dir)), out)
    return spark.read.parquet(out)


def heat_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weighted map point per stop from its latest result."""
    return grid.heat_points(_latest(spark, tables_dir))


def heat_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoom-6 heat grid of the latest results, written as the grid table."""
    out = new_run_dir(spark, "heat_grid") + "/grid"
    sinks.write_table(grid.heat_grid(grid.heat_points(_latest(spark, tables_dir))), out)
    return spark.read.parquet(out)


def heat_grid_zooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heat grid at zoom levels 4 to 10."""
    return grid.heat_grid_zooms(grid.heat_points(_latest(spark, tables_dir)))


def heat_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zoom-6 heat grid of the latest results, smoothed over neighbouring cells."""
    return grid.heat_surface(grid.heat_points(_latest(spark, tables_dir)))


def delay_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas of the map in which delays concentrate, written as the hotspot table."""
    out = new_run_dir(spark, "delay_hotspots") + "/hotspots"
    cells = grid.heat_grid(grid.heat_points(_latest(spark, tables_dir)), grid.HOTSPOT_ZOOM)
    sinks.write_table(grid.hotspots(cells), out)
    return spark.read.parquet(out)


def coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stops have a latest result, and the oldest such window."""
    return coverage_report(_latest(spark, tables_dir))


def stop_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle label, delay in words and heat intensity of every stop."""
    return labels_report(_latest(spark, tables_dir))


def run_keyed_upsert_job(spark: SparkSession, frames_path: str, state_dir: str) -> str:
    """Merge all frames into the stored per-stop state; returns the new version.

    The state table keeps each row's frame order so later merges stay
    correct; each run writes a new version folder and never rewrites the
    one it reads.
    """
    rows = fr.unpack_frames(fr.read_frames(spark, frames_path)).where(F.col("stopId").isNotNull())
    increment = latest.pick_per_stop(rows, latest.upsert_order_key(), latest.UPSERT_ORDER_COLUMNS)
    versions = fs.versions(spark, state_dir)
    if versions:
        state = spark.read.parquet(f"{state_dir}/v={versions[-1]}")
        increment = history.merge_latest(state, increment, latest.upsert_order_key())
    target = f"{state_dir}/v={versions[-1] + 1 if versions else 0}"
    sinks.write_table(increment, target)
    return target


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stop state after folding the frames in delivery order."""
    target = run_keyed_upsert_job(spark, table_path(tables_dir, FRAMES),
                                  new_run_dir(spark, "keyed_upsert") + "/state")
    return spark.read.parquet(target).select(*STOP_DELAY_COLUMNS)


def run_history_job(spark: SparkSession, frames_path: str, history_path: str) -> None:
    """Merge delivered results into the history table; re-running adds nothing.

    The table is partitioned by the day of the window, and only the days that
    the frames hold results of are read to find what is new.
    """
    results = history.with_day(history.distinct_results(fr.unpack_frames(fr.read_frames(spark, frames_path))))
    results = staged(results, "delivered")
    stored = history.stored_days(history_path, results)
    if stored is not None:
        results = history.new_results(results, stored)
    sinks.write_table(results, history_path, mode="append", partition_by=["window_date"])


def result_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct delivered result, kept as an idempotent history table."""
    out = new_run_dir(spark, "result_history") + "/history"
    run_history_job(spark, table_path(tables_dir, FRAMES), out)
    return history.read_history(spark, out)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.distinct_results(_results(spark, tables_dir))


def most_delayed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most delayed stop-window results of the delivered history."""
    h = _history(spark, tables_dir).where(F.col("avg_arrival_delay").isNotNull())
    order = [F.col("avg_arrival_delay").desc(), F.col("stopId").asc(),
             F.col("window_start").asc(), F.col("stop_name").asc_nulls_first()]
    return ranking.top_k(h, order, LEADERBOARD_SIZE).select(
        "rank", "stopId", "stop_name", "window_start", "window_end", "avg_arrival_delay")


def vehicle_type_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delivered arrival delay per vehicle label and window."""
    h = _history(spark, tables_dir).withColumn("vehicle", vehicle_label(F.col("vehicle_type")))
    return (h.groupBy("vehicle", "window_start")
            .agg(F.min("window_end").alias("window_end"),
                 F.count(F.lit(1)).alias("n_results"),
                 F.count("avg_arrival_delay").alias("n_with_arrival"),
                 F.avg("avg_arrival_delay").alias("mean_arrival_delay")))


def stop_delay_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each stop's delivered arrival delay from one window to the next.

    Per stop and window the first-delivered result (smallest offset) counts;
    each row pairs it with the stop's previous delivered window.
    """
    return history.changes_between_windows(first_delivered_per_window(_results(spark, tables_dir)))


TREND_WINDOWS = 10


def first_delivered_per_window(results: DataFrame) -> DataFrame:
    """Per stop and window, the first-delivered result (smallest offset)."""
    res = results.where(F.col("stopId").isNotNull() & F.col("window_start").isNotNull())
    first = F.min_by(F.struct("window_end", "avg_arrival_delay"),
                     F.struct("offset", "frame_id", "position"))
    return (res.groupBy("stopId", "window_start").agg(first.alias("r"))
            .select("stopId", "window_start", F.col("r.window_end").alias("window_end"),
                    F.col("r.avg_arrival_delay").alias("avg_arrival_delay")))


def stop_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling mean of each stop's delivered arrival delay over its last ten windows.

    ``trend`` is the window's delay minus that rolling mean: positive when a
    stop is getting later than its recent past, negative when recovering.
    """
    per_window = first_delivered_per_window(_results(spark, tables_dir))
    return history.rolling_trend(per_window, TREND_WINDOWS)
