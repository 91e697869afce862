"""Queries over landed feed snapshots.

Snapshots are decoded once per query into per-entity rows; everything
after that -- unnesting stop-time updates, counting, windowing, joining
-- is ordinary Spark work.  Snapshots that cannot feed the update log are
quarantined with their bytes and a reason instead of being dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy import fs, sinks
from tardy.functions.json_forms import log_payload, stop_time_update_json
from tardy.functions.labels import delay_in_words
from tardy.operators import ranking
from tardy.operators.enrich import join_registry, stop_delay_rows
from tardy.operators.windows import DEFAULT_WINDOW, window_means
from tardy.session import new_run_dir, staged
from tardy.sources import registry as reg
from tardy.sources import snapshots as snap
from tardy.tables import REGISTRY, SNAPSHOTS, table_path


def _snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Snapshots from a table (``*.parquet``) or a folder of landed files."""
    if source.endswith(".parquet"):
        return snap.read_snapshot_table(spark, source)
    return snap.read_snapshot_files(spark, source)


def _decoded(spark: SparkSession, tables_dir: str, with_updates: bool = True) -> DataFrame:
    return snap.decode_entities(
        snap.read_snapshot_table(spark, table_path(tables_dir, SNAPSHOTS)), with_updates)


def usable_updates(decoded: DataFrame) -> DataFrame:
    """Stop-time updates of snapshots that decode and carry a header time."""
    ok = decoded.where(F.col("decodable") & F.col("feed_timestamp").isNotNull())
    return snap.stop_time_updates(ok)


def quarantined_snapshots(decoded: DataFrame) -> DataFrame:
    """Snapshots the ingest sets aside: path, length, reason and bytes."""
    return (snap.snapshot_rows(decoded)
            .withColumn("reason", snap.quarantine_reason())
            .where(F.col("reason").isNotNull())
            .select("path", "length", "reason", F.col("bad_content").alias("content")))


# --- inventory and quality --------------------------------------------------

def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, decodability, header time and entity/update counts per snapshot."""
    d = _decoded(spark, tables_dir, with_updates=False)

    def count_if(c: str):
        return F.sum(F.when(F.col(c), 1).otherwise(0)).cast("bigint")

    g = d.groupBy("path").agg(
        F.first("length").alias("length"), F.first("decodable").alias("decodable"),
        F.first("feed_ts").alias("feed_ts"),
        F.count("entity_index").alias("n_entities"),
        count_if("has_trip_update").alias("n_trip_updates"),
        count_if("has_vehicle").alias("n_vehicles"),
        count_if("has_alert").alias("n_alerts"),
        F.coalesce(F.sum("n_stop_updates"), F.lit(0)).cast("bigint").alias("n_stop_updates"))

    def if_ok(c: str):
        return F.when(F.col("decodable"), F.col(c)).alias(c)

    return g.select("path", "length", "decodable", if_ok("feed_ts"), if_ok("n_entities"),
                    if_ok("n_trip_updates"), if_ok("n_vehicles"), if_ok("n_alerts"),
                    if_ok("n_stop_updates"))


def run_feed_quarantine_job(spark: SparkSession, source: str, out_dir: str) -> str:
    """Write quarantined snapshots (path, length, reason, bytes) to a folder."""
    decoded = snap.decode_entities(_snapshots(spark, source), with_updates=False)
    sinks.write_table(quarantined_snapshots(decoded), out_dir)
    return out_dir


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots that cannot feed the update log, with the reason."""
    out = run_feed_quarantine_job(spark, table_path(tables_dir, SNAPSHOTS),
                                  new_run_dir(spark, "feed_quarantine") + "/quarantine")
    return spark.read.parquet(out).select("path", "length", "reason")


def repeated_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose bytes repeat an earlier landed snapshot.

    Content is compared through its length and SHA-256 digest: the contents
    are read once, for a staged table of digests.  The first member (earliest
    landing, then smallest path) is found with an aggregation and the other
    members are joined to it.
    """
    snaps = snap.read_snapshot_table(spark, table_path(tables_dir, SNAPSHOTS))
    keyed = staged(snaps.select("path", "modificationTime", "length",
                                F.sha2(F.col("content"), 256).alias("digest")), "snapshot_digests")
    firsts = (keyed.groupBy("length", "digest")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.min(F.struct("modificationTime", "path")).alias("first"))
              .where(F.col("n") >= 2)
              .select("length", "digest", F.col("first.path").alias("first_path")))
    return (keyed.join(firsts, ["length", "digest"])
            .where(F.col("path") != F.col("first_path"))
            .select("path", "modificationTime", "first_path"))


def snapshot_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lag and refresh gap of every usable snapshot, per feed folder.

    The gap reaches back to the latest earlier header time of the feed.  It is
    looked up within the day; only a day's first snapshot takes it from the
    greatest time of the days before, so no task sorts a whole feed.
    """
    d = snap.snapshot_rows(_decoded(spark, tables_dir, with_updates=False))
    s = staged(d.where(F.col("decodable") & F.col("feed_timestamp").isNotNull())
               .select("path", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("feed"),
                       "feed_ts", F.col("modificationTime").alias("landed_at"), "feed_timestamp",
                       F.floor(F.col("feed_timestamp") / 86400).alias("day")), "snapshot_times")
    in_day = (Window.partitionBy("feed", "day").orderBy("feed_timestamp")
              .rangeBetween(Window.unboundedPreceding, -1))
    days = s.groupBy("feed", "day").agg(F.max("feed_timestamp").alias("last"))
    carried = days.select("feed", "day", F.lag("last").over(
        Window.partitionBy("feed").orderBy("day")).alias("carried"))
    before = F.coalesce("in_day", "carried")
    return (s.withColumn("in_day", F.max("feed_timestamp").over(in_day)).join(carried, ["feed", "day"])
            .select("path", "feed", "feed_ts", "landed_at",
                    ((F.unix_micros("landed_at") - F.unix_micros("feed_ts")) / F.lit(1e6)).alias("lag_seconds"),
                    (F.col("feed_timestamp") - before).cast("double").alias("gap_seconds")))


# --- unnested views ---------------------------------------------------------

def feed_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entity of every decodable snapshot, with its kind."""
    d = _decoded(spark, tables_dir, with_updates=False)
    kind = (F.when(F.col("has_trip_update"), F.lit("trip_update"))
            .when(F.col("has_vehicle"), F.lit("vehicle"))
            .when(F.col("has_alert"), F.lit("alert")).otherwise(F.lit("none")))
    return (d.where(F.col("decodable") & F.col("entity_index").isNotNull())
            .select("path", "entity_index", "entity_id", "is_deleted", kind.alias("kind"),
                    "feed_ts"))


def trip_update_rows(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("decodable") & F.col("has_trip_update"))
            .select("path", "entity_index", "feed_ts", "entity_id",
                    F.col("trip.trip_id").alias("trip_id"), F.col("trip.route_id").alias("route_id"),
                    F.col("trip.direction_id").alias("direction_id"),
                    F.col("trip.start_date").alias("start_date"),
                    F.col("trip.start_time").alias("start_time"),
                    F.col("trip.schedule_relationship").alias("trip_relationship"),
                    F.col("trip_vehicle.id").alias("vehicle_id"),
                    "trip_timestamp", "trip_delay", "n_stop_updates"))


def trip_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip update, keeping the trip identity."""
    return trip_update_rows(_decoded(spark, tables_dir, with_updates=False))


def flat_updates(decoded: DataFrame) -> DataFrame:
    u = snap.stop_time_updates(decoded.where(F.col("decodable")))
    return u.select(
        "path", "entity_index", F.col("update_index").cast("int").alias("update_index"),
        F.col("feed_ts").alias("ts"), "trip_id", "route_id",
        F.col("u.stop_sequence").alias("stop_sequence"), F.col("u.stop_id").alias("stop_id"),
        F.col("u.arrival.delay").alias("arrival_delay"),
        F.col("u.arrival.time").alias("arrival_time"),
        F.col("u.departure.delay").alias("departure_delay"),
        F.col("u.departure.time").alias("departure_time"),
        F.col("u.schedule_relationship").alias("schedule_relationship"))


def run_flatten_job(spark: SparkSession, source: str, out_path: str) -> str:
    """Decode snapshots and write the flattened stop-time update table."""
    sinks.write_table(flat_updates(snap.decode_entities(_snapshots(spark, source))), out_path)
    return out_path


def stop_time_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per stop-time update, with snapshot time and trip identity."""
    out = run_flatten_job(spark, table_path(tables_dir, SNAPSHOTS),
                          new_run_dir(spark, "stop_time_updates") + "/updates")
    return spark.read.parquet(out)


def trip_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and their stop updates per snapshot and trip schedule relationship."""
    t = trip_update_rows(_decoded(spark, tables_dir, with_updates=False))
    return (t.groupBy("path", "trip_relationship")
            .agg(F.first("feed_ts").alias("feed_ts"), F.count(F.lit(1)).alias("n_trips"),
                 F.sum("n_stop_updates").cast("bigint").alias("n_stop_updates"))
            .select("path", "trip_relationship", "feed_ts", "n_trips", "n_stop_updates"))


# --- delays straight from snapshots -----------------------------------------

def _event_delay(event: str):
    """NULL without the event, 0 when the event has no delay, else the delay."""
    ev = F.col(f"u.{event}")
    return F.when(ev.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(ev["delay"], F.lit(0)))


def snapshot_updates_with_delays(decoded: DataFrame) -> DataFrame:
    u = usable_updates(decoded)
    return u.select(F.col("u.stop_id").alias("stopId"), "route_id",
                    F.col("feed_ts").alias("ts"),
                    _event_delay("arrival").alias("arrival_delay"),
                    _event_delay("departure").alias("departure_delay"))


def route_window_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean arrival delay per route and 30 s window."""
    u = snapshot_updates_with_delays(_decoded(spark, tables_dir))
    g = (u.groupBy("route_id", F.window("ts", DEFAULT_WINDOW).alias("w"))
         .agg(F.count(F.lit(1)).alias("n_updates"), F.count("arrival_delay").alias("n_arrivals"),
              F.sum("arrival_delay").alias("s")))
    return g.select("route_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n_updates", "n_arrivals",
                    F.when(F.col("n_arrivals") > 0, F.call_function("div", F.col("s"), F.col("n_arrivals")))
                    .cast("double").alias("avg_arrival_delay"))


ROUTE_BOARD_SIZE = 10


def route_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten routes with the greatest mean arrival delay in their latest window.

    Per route, the latest 30 s window with any arrival delay counts; routes
    rank by that window's truncated mean, ties by route id.
    """
    per_window = route_window_delays(spark, tables_dir).where(
        F.col("route_id").isNotNull() & F.col("avg_arrival_delay").isNotNull())
    latest = (per_window.groupBy("route_id")
              .agg(F.max_by(F.struct("window_start", "window_end", "n_updates", "avg_arrival_delay"),
                            "window_start").alias("w"))
              .select("route_id", "w.*"))
    order = [F.col("avg_arrival_delay").desc(), F.col("route_id").asc()]
    return ranking.top_k(latest, order, ROUTE_BOARD_SIZE).select(
        "rank", "route_id", "window_start", "window_end", "n_updates", "avg_arrival_delay",
        delay_in_words(F.col("avg_arrival_delay")).alias("delay_text"))


def compute_snapshot_stop_delays(decoded: DataFrame, raw_registry: DataFrame,
                                 window: str = DEFAULT_WINDOW, truncate: bool = True) -> DataFrame:
    means = window_means(snapshot_updates_with_delays(decoded), window=window, truncate=truncate)
    return stop_delay_rows(join_registry(means, raw_registry))


def run_snapshot_delay_job(spark: SparkSession, source: str, registry_path: str,
                           out_dir: str, window: str = DEFAULT_WINDOW) -> dict[str, str]:
    """Stop delays straight from snapshots; quarantine unusable snapshots."""
    decoded = staged(snap.decode_entities(_snapshots(spark, source)), "decoded")
    paths = {"quarantine": f"{out_dir}/quarantine", "stop_delays": f"{out_dir}/stop_delays"}
    sinks.write_table(quarantined_snapshots(decoded), paths["quarantine"])
    raw_registry = reg.read_raw_registry(spark, registry_path)
    sinks.write_table(compute_snapshot_stop_delays(decoded, raw_registry, window), paths["stop_delays"])
    return paths


def snapshots_to_stop_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop delays per 30 s window computed directly from binary snapshots."""
    paths = run_snapshot_delay_job(spark, table_path(tables_dir, SNAPSHOTS),
                                   table_path(tables_dir, REGISTRY),
                                   new_run_dir(spark, "snapshot_delays"))
    return spark.read.parquet(paths["stop_delays"])


# --- ingest: snapshots to the update log ------------------------------------

# Folder of the log that lists the snapshots taken; Spark skips such names when it reads the log.
INGESTED = "_ingested"


def update_log_records(decoded: DataFrame) -> DataFrame:
    """Update-log records: snapshot path, header time and the update's JSON form."""
    u = usable_updates(decoded)
    return u.select("path", F.col("feed_ts").alias("ts"),
                    F.col("u.stop_sequence").alias("stop_sequence"),
                    F.col("u.arrival").alias("arrival"), F.col("u.departure").alias("departure"),
                    F.col("u.stop_id").alias("stop_id"),
                    F.col("u.schedule_relationship").alias("schedule_relationship")
                    ).select("path", "ts", stop_time_update_json().alias("value"))


def ingested_paths(spark: SparkSession, log_path: str, quarantine_path: str) -> DataFrame | None:
    """Paths of the snapshots that earlier ingests took; None before the first.

    Every run lists its snapshots below ``<log_path>/_ingested`` when it is
    done.  Only runs that stopped before that are looked up in their records.
    """
    listed = f"{log_path}/{INGESTED}"
    done = fs.child_names(spark, listed)
    folders = [listed] if done else []
    for table in (log_path, quarantine_path):
        folders += [f"{table}/{run}" for run in fs.child_names(spark, table)
                    if run.startswith("run=") and run not in done]
    if not folders:
        return None
    return (spark.read.schema("path string").option("recursiveFileLookup", "true").parquet(*folders)
            .distinct())


def run_ingest_job(spark: SparkSession, source: str, log_path: str, quarantine_path: str) -> None:
    """Snapshots to the update log.

    Decodes landed snapshots, writes unusable ones (with reason and bytes)
    to ``quarantine_path`` and appends one record per stop-time update to
    the update log at ``log_path``: Parquet with the record time ``ts``, the
    update's JSON ``value`` and a ``payload`` that repeats the time.  Snapshots
    whose path an earlier run has taken are skipped, so a re-run adds only what
    has landed since, and what it added before stays.
    """
    snaps = _snapshots(spark, source)
    known = ingested_paths(spark, log_path, quarantine_path)
    if known is not None:
        snaps = snaps.join(known, "path", "left_anti")
    decoded = staged(snap.decode_entities(snaps), "decoded")
    key = f"run={uuid.uuid4().hex[:16]}"
    sinks.append_table(quarantined_snapshots(decoded), quarantine_path, key)
    records = update_log_records(decoded)
    sinks.append_table(records.select("path", "ts", "value", log_payload().alias("payload")),
                       log_path, key)
    sinks.append_table(decoded.select("path").distinct(), f"{log_path}/{INGESTED}", key)


def read_ingested_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.parquet(log_path).select("path", "ts", "value")


def snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON update-log record per stop-time update of every usable snapshot."""
    out = new_run_dir(spark, "snapshot_ingest")
    run_ingest_job(spark, table_path(tables_dir, SNAPSHOTS), f"{out}/update_log",
                   f"{out}/quarantine")
    return read_ingested_log(spark, f"{out}/update_log")


def trip_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip update: arrival delay at its first and last reported stop.

    Among a trip update's stop-time updates that carry an arrival delay, the
    first and last by position in the update; ``delay_growth`` is last minus
    first, showing where delays build up along a route.  Each trip update is
    one row with its updates as an array, so nothing is shuffled.
    """
    with_arrival = F.filter("stop_time_update", lambda u: u["arrival"]["delay"].isNotNull())
    d = (_decoded(spark, tables_dir).where(F.col("decodable") & F.col("has_trip_update"))
         .withColumn("calls", with_arrival).where(F.size("calls") > 0))
    first, last = F.element_at("calls", 1), F.element_at("calls", -1)
    return d.select("path", "entity_index", F.col("feed_ts").alias("ts"), F.col("trip.trip_id").alias("trip_id"),
                    F.col("trip.route_id").alias("route_id"),
                    F.size("calls").cast("bigint").alias("n_with_arrival"),
                    first["stop_id"].alias("first_stop_id"),
                    first["arrival"]["delay"].alias("first_arrival_delay"),
                    last["stop_id"].alias("last_stop_id"),
                    last["arrival"]["delay"].alias("last_arrival_delay"),
                    (last["arrival"]["delay"] - first["arrival"]["delay"]).alias("delay_growth"))
