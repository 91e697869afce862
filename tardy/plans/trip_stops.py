"""The delay of every trip at each of its stops, also those that the feed leaves out.

A feed lists only some stops of a trip.  A listed delay holds for all following
stops up to the next listed one.  Snapshots drop the stops that a trip has
passed, so what was last known of these comes from earlier snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy import sinks
from tardy.plans.feed import quarantined_snapshots
from tardy.session import new_run_dir, staged
from tardy.sources import snapshots as snap
from tardy.tables import SNAPSHOTS, table_path

TRIP = ["trip_id", "start_date", "start_time"]


def _listed_calls() -> Column:
    """The trip update's stops with a sequence number, in its order; of equal numbers the last one."""
    numbered = F.transform("stop_time_update", lambda u, place: F.struct(
        u["stop_sequence"].alias("stop_sequence"), place.alias("place"), u["stop_id"].alias("stop_id"),
        F.coalesce(u["arrival"]["delay"], u["departure"]["delay"]).alias("delay")))
    return F.array_sort(F.filter(numbered, lambda c: c["stop_sequence"].isNotNull()))


def last_trip_states(decoded: DataFrame) -> DataFrame:
    """One row per snapshot and trip: ``ts``, the trip's own delay and its listed ``calls``.

    A snapshot that repeats a trip gives the trip's last entity.  Trips without
    an id cannot be told apart and are left out.
    """
    updates = decoded.where("decodable AND feed_timestamp IS NOT NULL AND has_trip_update AND trip.trip_id IS NOT NULL")
    listed = updates.select("path", *[f"trip.{c}" for c in TRIP], "entity_index", F.struct(
        F.col("feed_ts").alias("ts"), "trip_delay", _listed_calls().alias("listed")).alias("state"))
    last = listed.groupBy("path", *TRIP).agg(F.max_by("state", "entity_index").alias("state")).select(
        "path", *TRIP, "state.*")
    calls = F.filter("listed", lambda c, i: ~F.get("listed", i + 1)["stop_sequence"].eqNullSafe(c["stop_sequence"]))
    return last.select("path", *TRIP, "ts", "trip_delay", calls.alias("calls"))


def delay_at(stop_sequence: Column) -> Column:
    """Delay at a stop by ``calls`` and ``trip_delay`` of a snapshot that covers it.

    The last listed stop up to this one tells, even if it says nothing.  Before
    the first listed delay, the trip's own delay holds.
    """
    first_known = F.get(F.filter("calls", lambda c: c["delay"].isNotNull()), F.lit(0))["stop_sequence"]
    so_far = F.filter("calls", lambda c: c["stop_sequence"] <= stop_sequence)
    return (F.when(first_known.isNull() | (stop_sequence < first_known), F.col("trip_delay"))
            .otherwise(F.element_at(so_far, -1)["delay"]))


def stop_delays_of_trips(states: DataFrame) -> DataFrame:
    """One row per trip and stop, from the latest snapshot that covers the stop.

    ``states`` are those of ``last_trip_states``.  A snapshot covers a trip's
    stops from the lowest that it lists.  Only the latest snapshot of those
    that begin at the same stop can tell about it, so what is put in order for
    a trip has one row per stop, however many snapshots there are.
    """
    call = states.select(*TRIP, "ts", "path", F.col("calls")[0]["stop_sequence"].alias("lowest"), F.explode("calls").alias("c"))
    snapshot = F.struct("ts", "path")
    stops = call.groupBy(*TRIP, F.col("c.stop_sequence").alias("stop_sequence")).agg(
        F.max(F.when(F.col("c.stop_sequence") == F.col("lowest"), snapshot)).alias("begins"),
        F.max(F.when(F.col("c.stop_id").isNotNull(), F.struct("ts", "path", "c.stop_id"))).alias("named"))
    latest = F.max("begins").over(Window.partitionBy(*TRIP).orderBy("stop_sequence"))
    asked = stops.select(*[F.col(c).alias(f"of_{c}") for c in TRIP], "stop_sequence",
                         F.col("named.stop_id").alias("stop_id"), latest["path"].alias("of_path"))
    same = [F.col(f"of_{c}").eqNullSafe(F.col(c)) for c in ("path", *TRIP)]
    return asked.join(states, same).select(
        *TRIP, "stop_sequence", "stop_id", "ts", delay_at(F.col("stop_sequence")).alias("delay_seconds"))


def run_trip_stop_job(snapshots: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the table of trips and stops, and the snapshots that cannot be used with the reason."""
    paths = {"quarantine": f"{out_dir}/quarantine", "trip_stops": f"{out_dir}/trip_stops"}
    decoded = staged(snap.decode_entities(snapshots), "decoded")
    sinks.write_table(quarantined_snapshots(decoded), paths["quarantine"])
    sinks.write_table(stop_delays_of_trips(staged(last_trip_states(decoded), "trip_states")), paths["trip_stops"])
    return paths


def trip_stop_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known delay of every trip at each of its stops."""
    paths = run_trip_stop_job(snap.read_snapshot_table(spark, table_path(tables_dir, SNAPSHOTS)),
                              new_run_dir(spark, "trip_stop_delays"))
    return spark.read.parquet(paths["trip_stops"])
