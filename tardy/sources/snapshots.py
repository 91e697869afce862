"""Landed feed snapshots: binary files, decoded on the executors.

Each snapshot is one serialized feed message (the whole current dataset).
``decode_entities`` turns a DataFrame of snapshots into one row per feed
entity with typed, nullable columns -- unset protobuf fields are NULL, not
their defaults.  A snapshot that does not decode completely, or has no
entities, still gives one row (entity columns NULL), so inventory and
quarantine views see every snapshot.

Decoding runs in ``mapInArrow`` because Spark has no built-in protobuf
reader without an extra package.  The Python side only turns bytes into
rows; unnesting stop-time updates, counting and aggregating stay in Spark.
Output rows are per entity (a few kilobytes), never per snapshot, so a
2.5 MB snapshot does not become one giant row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.schemas import SNAPSHOT_FILE_SCHEMA
from tardy.session import ship_package, spread_small_input

_EVENT = pa.struct([("delay", pa.int32()), ("time", pa.int64()), ("uncertainty", pa.int32())])
_UPDATE = pa.struct([
    ("stop_sequence", pa.int64()), ("stop_id", pa.string()),
    ("arrival", _EVENT), ("departure", _EVENT), ("schedule_relationship", pa.string())])
_TRIP = pa.struct([
    ("trip_id", pa.string()), ("route_id", pa.string()), ("direction_id", pa.int64()),
    ("start_time", pa.string()), ("start_date", pa.string()),
    ("schedule_relationship", pa.string())])
_VEHICLE = pa.struct([("id", pa.string()), ("label", pa.string()), ("license_plate", pa.string())])
_POSITION = pa.struct([
    ("trip_id", pa.string()), ("route_id", pa.string()), ("start_time", pa.string()),
    ("start_date", pa.string()), ("latitude", pa.float32()), ("longitude", pa.float32()),
    ("timestamp", pa.int64())])

ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("length", pa.int64()), ("modified_us", pa.int64()),
    ("decodable", pa.bool_()), ("feed_version", pa.string()), ("incrementality", pa.string()),
    ("feed_timestamp", pa.int64()), ("n_entities", pa.int32()), ("bad_content", pa.binary()),
    ("entity_index", pa.int32()), ("entity_id", pa.string()), ("is_deleted", pa.bool_()),
    ("has_trip_update", pa.bool_()), ("has_vehicle", pa.bool_()), ("has_alert", pa.bool_()),
    ("trip", _TRIP), ("trip_vehicle", _VEHICLE), ("trip_timestamp", pa.int64()),
    ("trip_delay", pa.int32()), ("n_stop_updates", pa.int32()),
    ("position", _POSITION), ("stop_time_update", pa.list_(_UPDATE)),
])

_EVENT_DDL = "STRUCT<delay: INT, time: BIGINT, uncertainty: INT>"
DECODED_DDL = (
    "path STRING, length BIGINT, modified_us BIGINT, decodable BOOLEAN, feed_version STRING, "
    "incrementality STRING, feed_timestamp BIGINT, n_entities INT, bad_content BINARY, "
    "entity_index INT, entity_id STRING, is_deleted BOOLEAN, has_trip_update BOOLEAN, "
    "has_vehicle BOOLEAN, has_alert BOOLEAN, "
    "trip STRUCT<trip_id: STRING, route_id: STRING, direction_id: BIGINT, start_time: STRING, "
    "start_date: STRING, schedule_relationship: STRING>, "
    "trip_vehicle STRUCT<id: STRING, label: STRING, license_plate: STRING>, "
    "trip_timestamp BIGINT, trip_delay INT, n_stop_updates INT, "
    "position STRUCT<trip_id: STRING, route_id: STRING, start_time: STRING, start_date: STRING, "
    "latitude: FLOAT, longitude: FLOAT, timestamp: BIGINT>, "
    f"stop_time_update ARRAY<STRUCT<stop_sequence: BIGINT, stop_id: STRING, arrival: {_EVENT_DDL}, "
    f"departure: {_EVENT_DDL}, schedule_relationship: STRING>>")


def read_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """Snapshots stored as a table laid out like a binary-file scan."""
    return spread_small_input(spark.read.schema(SNAPSHOT_FILE_SCHEMA).parquet(path))


def read_snapshot_files(spark: SparkSession, folder: str, glob: str = "*.pb") -> DataFrame:
    """Snapshot files landed below ``folder`` (Spark's binary-file source)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder))


# --- per-row helpers (run in the Python workers) ----------------------------

def _opt(msg, field):
    return getattr(msg, field) if msg.HasField(field) else None


_ENUM_NAMES: dict[str, dict[int, str]] = {}


def _enum(msg, field, enum):
    if not msg.HasField(field):
        return None
    names = _ENUM_NAMES.get(enum)
    if names is None:
        from tardy.sources.feed_proto import ENUMS
        names = _ENUM_NAMES[enum] = {n: name for name, n in ENUMS[enum]}
    return names.get(getattr(msg, field))


class _Columns:
    """Column buffers for one Arrow batch of decoded entity rows.

    Values are appended column by column and turned into Arrow arrays at
    the end, which is far cheaper than converting nested Python dicts.
    """

    SCALARS = ["path", "length", "modified_us", "decodable", "feed_version", "incrementality",
               "feed_timestamp", "n_entities", "bad_content", "entity_index", "entity_id",
               "is_deleted", "has_trip_update", "has_vehicle", "has_alert", "trip_timestamp",
               "trip_delay", "n_stop_updates"]
    TRIP = ["trip_id", "route_id", "direction_id", "start_time", "start_date",
            "schedule_relationship"]
    VEHICLE = ["id", "label", "license_plate"]
    EVENT = ["delay", "time", "uncertainty"]
    POSITION = [f.name for f in _POSITION]

    def __init__(self):
        self.rows = 0
        self.col = {c: [] for c in self.SCALARS}
        self.trip = {c: [] for c in self.TRIP}
        self.trip_valid: list[bool] = []
        self.vehicle = {c: [] for c in self.VEHICLE}
        self.vehicle_valid: list[bool] = []
        self.position = {c: [] for c in self.POSITION}
        self.position_valid: list[bool] = []
        self.offsets = [0]
        self.updates_valid: list[bool] = []
        self.u = {c: [] for c in ("stop_sequence", "stop_id", "schedule_relationship")}
        self.ev = {side: ({c: [] for c in self.EVENT}, []) for side in ("arrival", "departure")}

    def _add_position(self, vehicle) -> None:
        placed = vehicle is not None and vehicle.HasField("position")
        self.position_valid.append(placed)
        values = dict.fromkeys(self.POSITION)
        if placed:
            values.update({c: _opt(vehicle.trip, c) for c in ("trip_id", "route_id", "start_time", "start_date")},
                          latitude=vehicle.position.latitude, longitude=vehicle.position.longitude)
            measured = _opt(vehicle, "timestamp")
            if measured is not None and measured < END_OF_TIME:
                values["timestamp"] = measured
        for c, value in values.items():
            self.position[c].append(value)

    def add(self, base: dict, trip_update=None, with_updates: bool = True, vehicle=None) -> None:
        self.rows += 1
        for c in self.SCALARS:
            self.col[c].append(base.get(c))
        self._add_position(vehicle)
        tu = trip_update
        has_trip = tu is not None and tu.HasField("trip")
        self.trip_valid.append(has_trip)
        t = tu.trip if has_trip else None
        for c in self.TRIP:
            if c == "schedule_relationship":
                self.trip[c].append(_enum(t, c, "TripScheduleRelationship") if has_trip else None)
            else:
                self.trip[c].append(_opt(t, c) if has_trip else None)
        has_vehicle = tu is not None and tu.HasField("vehicle")
        self.vehicle_valid.append(has_vehicle)
        for c in self.VEHICLE:
            self.vehicle[c].append(_opt(tu.vehicle, c) if has_vehicle else None)
        if tu is None or not with_updates:
            self.updates_valid.append(False)
            self.offsets.append(self.offsets[-1])
            return
        self.updates_valid.append(True)
        seq, sid, rel = self.u["stop_sequence"], self.u["stop_id"], self.u["schedule_relationship"]
        for u in tu.stop_time_update:
            seq.append(u.stop_sequence if u.HasField("stop_sequence") else None)
            sid.append(u.stop_id if u.HasField("stop_id") else None)
            rel.append(_enum(u, "schedule_relationship", "StopScheduleRelationship"))
            for side in ("arrival", "departure"):
                values, valid = self.ev[side]
                if u.HasField(side):
                    e = getattr(u, side)
                    valid.append(True)
                    values["delay"].append(e.delay if e.HasField("delay") else None)
                    values["time"].append(e.time if e.HasField("time") else None)
                    values["uncertainty"].append(e.uncertainty if e.HasField("uncertainty") else None)
                else:
                    valid.append(False)
                    for c in self.EVENT:
                        values[c].append(None)
        self.offsets.append(len(seq))

    @staticmethod
    def _struct(children: dict, struct_type: pa.StructType, valid: list[bool]) -> pa.StructArray:
        arrays = [pa.array(children[f.name], type=f.type) for f in struct_type]
        mask = pa.array([not v for v in valid], type=pa.bool_())
        return pa.StructArray.from_arrays(arrays, fields=list(struct_type), mask=mask)

    def batch(self) -> pa.RecordBatch:
        arrays = {}
        for field in ARROW_SCHEMA:
            if field.name in self.col:
                arrays[field.name] = pa.array(self.col[field.name], type=field.type)
        arrays["trip"] = self._struct(self.trip, _TRIP, self.trip_valid)
        arrays["trip_vehicle"] = self._struct(self.vehicle, _VEHICLE, self.vehicle_valid)
        arrays["position"] = self._struct(self.position, _POSITION, self.position_valid)
        events = {side: self._struct(values, _EVENT, valid) for side, (values, valid) in self.ev.items()}
        updates = pa.StructArray.from_arrays(
            [pa.array(self.u["stop_sequence"], type=pa.int64()), pa.array(self.u["stop_id"], type=pa.string()),
             events["arrival"], events["departure"],
             pa.array(self.u["schedule_relationship"], type=pa.string())],
            fields=list(_UPDATE))
        offsets = pa.array(self.offsets, type=pa.int32())
        lists = pa.ListArray.from_arrays(offsets, updates,
                                         mask=pa.array([not v for v in self.updates_valid]))
        arrays["stop_time_update"] = lists
        return pa.RecordBatch.from_arrays([arrays[f.name] for f in ARROW_SCHEMA], schema=ARROW_SCHEMA)


# Header times from here on (year 10000) are not times; such snapshots count as undecodable.
END_OF_TIME = 253_402_300_800


def _decode_into(cols: _Columns, path, length, modified_us, content, with_updates: bool) -> None:
    from google.protobuf.message import DecodeError

    from tardy.sources.feed_proto import message_classes

    feed = message_classes()["FeedMessage"]()
    try:
        feed.ParseFromString(content)
        ok = feed.IsInitialized()
        ok = ok and feed.header.timestamp < END_OF_TIME
    except (DecodeError, ValueError, RuntimeError):
        ok = False
    base = {"path": path, "length": length, "modified_us": modified_us, "decodable": ok}
    if not ok:
        base["bad_content"] = content
        cols.add(base)
        return
    h = feed.header
    base.update(feed_version=_opt(h, "gtfs_realtime_version"),
                incrementality=_enum(h, "incrementality", "Incrementality"),
                feed_timestamp=_opt(h, "timestamp"), n_entities=len(feed.entity))
    if base["feed_timestamp"] is None:
        base["bad_content"] = content
    if not feed.entity:
        cols.add(base)
        return
    for i, ent in enumerate(feed.entity):
        if i == 1:  # the bytes of an unusable snapshot travel once
            base.pop("bad_content", None)
        row = dict(base, entity_index=i, entity_id=_opt(ent, "id"),
                   is_deleted=_opt(ent, "is_deleted"),
                   has_trip_update=ent.HasField("trip_update"),
                   has_vehicle=ent.HasField("vehicle"), has_alert=ent.HasField("alert"))
        if ent.HasField("trip_update"):
            tu = ent.trip_update
            row.update(trip_timestamp=_opt(tu, "timestamp"), trip_delay=_opt(tu, "delay"),
                       n_stop_updates=len(tu.stop_time_update))
            cols.add(row, tu, with_updates, vehicle=ent.vehicle)
        else:
            cols.add(row, vehicle=ent.vehicle)


def _snapshot_batch(path, length, modified_us, content, with_updates: bool) -> pa.RecordBatch:
    """The rows of one snapshot.

    Text that is not UTF-8 and numbers that do not fit their column show only
    when the columns are built; such a snapshot is undecodable as a whole.
    """
    cols = _Columns()
    try:
        _decode_into(cols, path, length, modified_us, content, with_updates)
        return cols.batch()
    except (pa.ArrowInvalid, OverflowError, UnicodeError):
        cols = _Columns()
        cols.add({"path": path, "length": length, "modified_us": modified_us, "decodable": False,
                  "bad_content": content})
        return cols.batch()


def _decoder(with_updates: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.to_pydict()
            for snapshot in zip(data["path"], data["length"], data["modified_us"], data["content"]):
                yield _snapshot_batch(*snapshot, with_updates)
    return decode


def decode_entities(snapshots: DataFrame, with_updates: bool = True) -> DataFrame:
    """One row per entity of every snapshot (one row for snapshots without any).

    ``with_updates=False`` skips building the stop-time update arrays for
    views that only need counts and trip identity.  The columns
    ``modificationTime`` and ``feed_ts`` are added as timestamps.
    """
    ship_package(snapshots.sparkSession)
    inp = snapshots.select(
        "path", "length",
        F.unix_micros(F.col("modificationTime")).alias("modified_us"), "content")
    decoded = inp.mapInArrow(_decoder(with_updates), DECODED_DDL)
    return (decoded
            .withColumn("modificationTime", F.timestamp_micros("modified_us"))
            .withColumn("feed_ts", F.timestamp_seconds("feed_timestamp")))


def snapshot_rows(decoded: DataFrame) -> DataFrame:
    """One row per snapshot from the decoded entity rows (no shuffle)."""
    return decoded.where(F.col("entity_index").isNull() | (F.col("entity_index") == 0))


def quarantine_reason():
    """Why a snapshot cannot feed the update log (NULL when it can)."""
    return (F.when(~F.col("decodable"), F.lit("undecodable"))
            .when(F.col("feed_timestamp").isNull(), F.lit("no_header_time")))


def stop_time_updates(decoded: DataFrame) -> DataFrame:
    """One row per stop-time update of every trip-update entity.

    Trips without updates give none; ``update_index`` is the 0-based
    position within the trip update.
    """
    trips = decoded.where(F.col("has_trip_update"))
    return trips.select(
        "path", "entity_index", "feed_ts", "feed_timestamp", "decodable",
        F.col("trip.trip_id").alias("trip_id"), F.col("trip.route_id").alias("route_id"),
        F.col("trip.start_date").alias("start_date"), F.col("trip.start_time").alias("start_time"),
        F.posexplode("stop_time_update").alias("update_index", "u"))
