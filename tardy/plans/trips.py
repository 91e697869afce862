"""Reports that follow trips through the feed snapshots.

A snapshot repeats the current state of every trip.  These jobs compare the
snapshots: what changed between them, how good their predictions were, and
how late the vehicles on the map are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy import sinks
from tardy.plans.feed import quarantined_snapshots, usable_updates
from tardy.session import new_run_dir, staged
from tardy.sources import snapshots as snap
from tardy.tables import SNAPSHOTS, table_path

CALL = ["trip_id", "start_date", "start_time", "stop_sequence", "stop_id"]
STATE = ["arrival_delay", "departure_delay", "schedule_relationship"]


# --- changes between snapshots ------------------------------------------------

def _changes(updates: DataFrame) -> DataFrame:
    states = updates.groupBy(*CALL, "ts").agg(
        F.max_by(F.struct(*STATE), F.struct("path", "entity_index", "update_index")).alias("state"))
    before = F.lag("state").over(Window.partitionBy(*CALL).orderBy("ts"))
    return (states.withColumn("before", before)
            .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("state")))
            .select(*CALL, "ts", *[f"state.{c}" for c in STATE]))


def delay_changes(decoded: DataFrame) -> DataFrame:
    """One row whenever the reported state of a trip's call at a stop changes.

    A call is a trip at a stop (NULL equal to NULL); its state is both delays
    and the schedule relationship.  The first report of a call is a change.
    Of several reports with one header time, the last one of the greatest
    path counts.

    A snapshot lists each trip with an id once, so there is little to combine
    before the shuffle: one shuffle by call serves both steps.  Sorted before
    it, the reports of a call lie together and compress well.  Updates without
    a trip id can pile up on one call.  These are combined first, so the call
    has one row per header time when the calls are put in order.  Both kinds
    of update read ``decoded``, so stage it first.
    """
    updates = usable_updates(decoded).select(
        "path", "entity_index", "update_index", "trip_id", "start_date", "start_time",
        F.col("u.stop_sequence").alias("stop_sequence"), F.col("u.stop_id").alias("stop_id"),
        F.col("feed_ts").alias("ts"),
        F.col("u.arrival.delay").alias("arrival_delay"),
        F.col("u.departure.delay").alias("departure_delay"),
        F.col("u.schedule_relationship").alias("schedule_relationship"))
    with_id = updates.where("trip_id <> ''").sortWithinPartitions(*CALL, "ts").repartition(*CALL)
    without_id = updates.where("trip_id IS NULL OR trip_id = ''")
    return _changes(with_id).unionByName(_changes(without_id))


def run_change_log_job(snapshots: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the change log of ``snapshots``, and those that cannot be used with the reason."""
    paths = {"quarantine": f"{out_dir}/quarantine", "changes": f"{out_dir}/changes"}
    decoded = staged(snap.decode_entities(snapshots), "decoded")
    sinks.write_table(quarantined_snapshots(decoded), paths["quarantine"])
    sinks.write_table(delay_changes(decoded), paths["changes"])
    return paths


def _table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.read_snapshot_table(spark, table_path(tables_dir, SNAPSHOTS))


def delay_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshots reduced to the changes of reported delays between them."""
    paths = run_change_log_job(_table(spark, tables_dir), new_run_dir(spark, "delay_changes"))
    return spark.read.parquet(paths["changes"])


# --- predictions against arrivals ---------------------------------------------

def arrival_errors(decoded: DataFrame) -> DataFrame:
    """Every prediction of an arrival that has since been reported: lead and error in seconds.

    A call has arrived once a snapshot gives it an arrival time that is not
    after the snapshot itself; the latest such snapshot tells the actual time.
    Updates from before the actual time are predictions.  Calls without a trip
    id or stop sequence cannot be followed and are left out; equal updates
    count once.
    """
    call = ["trip_id", "start_date", "start_time", "stop_sequence"]
    updates = (usable_updates(decoded)
               .select("trip_id", "start_date", "start_time", F.col("u.stop_sequence").alias("stop_sequence"),
                       F.col("feed_timestamp").alias("made_at"), F.col("u.arrival.time").alias("arrival"))
               .where("trip_id IS NOT NULL AND stop_sequence IS NOT NULL AND arrival IS NOT NULL")
               .repartition(*call).distinct())  # both steps below share this one shuffle
    arrived = F.max(F.when(F.col("arrival") <= F.col("made_at"), F.struct("made_at", "arrival")))
    return (updates.withColumn("actual", arrived.over(Window.partitionBy(*call))["arrival"])
            .where("made_at < actual")
            .select(*call, (F.col("actual") - F.col("made_at")).alias("lead"),
                    (F.col("arrival").cast("double") - F.col("actual")).alias("error")))


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far predicted arrivals are off, by the minutes they look ahead."""
    errors = arrival_errors(snap.decode_entities(_table(spark, tables_dir)))
    return (errors.groupBy(F.floor(F.col("lead") / 60).alias("lead_minutes"))
            .agg(F.count("*").alias("n_predictions"), F.avg("error").alias("mean_error"),
                 F.avg(F.abs("error")).alias("mean_absolute_error")))


# --- vehicles on the map ------------------------------------------------------

def vehicle_delays(decoded: DataFrame) -> DataFrame:
    """Position of every vehicle of every snapshot, with the delay of its trip.

    The delay is that of the first trip update for the vehicle's trip in the
    same snapshot: at its first stop with an arrival or departure delay, the
    arrival counting before the departure.  A vehicle without a trip id, or
    whose trip reports no delay, has none.
    """
    def delay(u):
        return F.coalesce(u["arrival"]["delay"], u["departure"]["delay"])

    first_delay = delay(F.get(F.filter("stop_time_update", lambda u: delay(u).isNotNull()), F.lit(0)))
    trip = ["trip_id", "start_date", "start_time"]
    vehicle = F.when(F.col("position").isNotNull(), F.struct(
        *[F.col(f"position.{c}").alias(c) for c in trip], F.col("position").alias("vehicle"),
        F.lit(None).cast("int").alias("delay")))
    update = F.when(F.col("has_trip_update"), F.struct(
        *[F.col(f"trip.{c}").alias(c) for c in trip], F.lit(None).cast(decoded.schema["position"].dataType)
        .alias("vehicle"), first_delay.alias("delay")))
    sides = (decoded.where("decodable")
             .select("path", "entity_index", "feed_ts", F.explode(F.array_compact(F.array(vehicle, update))).alias("s"))
             .select("path", "entity_index", "feed_ts", "s.*"))
    first_update = F.min(F.when(F.col("vehicle").isNull(), F.struct("entity_index", "delay")))
    matched = first_update.over(Window.partitionBy("path", *trip))["delay"]
    return (sides.withColumn("matched", matched).where("vehicle IS NOT NULL")
            .select("path", "entity_index", F.col("feed_ts").alias("ts"), "trip_id", "vehicle.route_id",
                    "vehicle.latitude", "vehicle.longitude",
                    F.timestamp_seconds("vehicle.timestamp").alias("measured_at"),
                    F.when(F.col("trip_id").isNotNull(), F.col("matched")).alias("delay_seconds")))


def vehicle_delay_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles of every snapshot on the map, with the current delay of their trips."""
    return vehicle_delays(snap.decode_entities(_table(spark, tables_dir)))
