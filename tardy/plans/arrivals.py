"""Reports on actual arrivals: how punctual routes are, and where trips lose or regain time.

A snapshot repeats its prediction of an arrival many times.  Only the last
report of each call counts, and only once its arrival time has passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.session import staged
from tardy.sources import snapshots as snap
from tardy.tables import SNAPSHOTS, table_path

TRIP = ["trip_id", "start_date", "start_time"]
LATE_SECONDS = 180


def last_reports(decoded: DataFrame) -> DataFrame:
    """One row per call (a trip at a stop sequence) as last reported, with ``arrived``.

    A call has arrived if its last report has an arrival delay and a time no
    later than the newest snapshot, and neither stop nor trip is dropped.
    """
    usable = decoded.where("decodable AND feed_timestamp IS NOT NULL")
    newest = usable.agg(F.max("feed_timestamp")).first()[0]
    updates = usable.where("has_trip_update AND trip.trip_id IS NOT NULL").select(
        *[f"trip.{c}" for c in TRIP], "trip.route_id", F.col("trip.schedule_relationship").alias("of_trip"),
        "feed_timestamp", "path", "entity_index", F.posexplode("stop_time_update").alias("update_index", "u"))
    last = updates.where("u.stop_sequence IS NOT NULL").groupBy(*TRIP, "u.stop_sequence").agg(F.max_by(
        F.struct("route_id", "of_trip", "u"), F.struct("feed_timestamp", "path", "entity_index", "update_index")).alias("last"))

    def dropped(relationship: Column, name: str) -> Column:
        return relationship.eqNullSafe(F.lit(name))

    arrived = (F.col("last.u.arrival.delay").isNotNull()
               & F.coalesce(F.col("last.u.arrival.time") <= F.lit(newest).cast("long"), F.lit(False))
               & ~dropped(F.col("last.u.schedule_relationship"), "SKIPPED") & ~dropped(F.col("last.of_trip"), "CANCELED"))
    return last.select(*TRIP, "stop_sequence", "last.route_id", F.col("last.u.stop_id").alias("stop_id"),
                       F.col("last.u.arrival.delay").alias("delay"), arrived.alias("arrived"))


def punctuality(reports: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Arrivals, late ones and the mean delay of every route."""
    return reports.where("arrived").groupBy("route_id").agg(
        F.count("*").alias("n_arrivals"), F.count_if(F.col("delay") > late_seconds).alias("n_late"),
        F.avg("delay").alias("mean_arrival_delay"))


def segment_changes(reports: DataFrame) -> DataFrame:
    """How the delay changes between each two neighbouring stops, over all trips that reached both.

    Stops of a trip are neighbours if the feed never listed one between them.
    """
    call = F.struct("stop_id", "delay", "arrived")
    before = F.lag(call).over(Window.partitionBy(*TRIP).orderBy("stop_sequence"))
    runs = reports.withColumn("before", before).where(
        "arrived AND before.arrived AND stop_id IS NOT NULL AND before.stop_id IS NOT NULL")
    return runs.groupBy(F.col("before.stop_id").alias("from_stop_id"), F.col("stop_id").alias("to_stop_id")).agg(
        F.count("*").alias("n_runs"), F.avg(F.col("delay") - F.col("before.delay")).alias("mean_delay_change"))


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshots = snap.read_snapshot_table(spark, table_path(tables_dir, SNAPSHOTS))
    return last_reports(staged(snap.decode_entities(snapshots), "decoded"))


def route_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How punctual each route was, every arrival counted once."""
    return punctuality(_reports(spark, tables_dir))


def segment_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches between neighbouring stops, with the time that trips lose or regain on them."""
    return segment_changes(_reports(spark, tables_dir))
