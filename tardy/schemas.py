"""Declared schemas.  Nothing in the jobs is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

# The stop registry file, read by position: 11 text columns in this order.
REGISTRY_COLUMNS = [
    "stop_id", "stop_name", "stop_lat", "stop_lon", "stop_desc", "location_type",
    "parent_station", "wheelchair_boarding", "stop_timezone", "vehicle_type",
    "platform_code",
]
REGISTRY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REGISTRY_COLUMNS])

# Registry columns copied onto every stop-delay result.
REGISTRY_RESULT_COLUMNS = ["stop_name", "stop_lat", "stop_lon", "location_type", "vehicle_type"]

# The update log as stored: one JSON record per stop-time update.
UPDATE_LOG_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The three record fields the delay job declares.  Objects declared as text
# keep their JSON text; the corrupt-record column flags payloads that are
# not a single JSON object.
CORRUPT = "_corrupt_record"
UPDATE_RECORD_DDL = "stopId STRING, arrival STRING, departure STRING"

# One stop-delay result (the sink table of the delay job).
STOP_DELAY_COLUMNS = [
    "stopId", "stop_name", "stop_lat", "stop_lon", "location_type", "vehicle_type",
    "avg_departure_delay", "avg_arrival_delay", "window_start", "window_end",
]
STOP_DELAY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STOP_DELAY_COLUMNS[:6]]
    + [T.StructField("avg_departure_delay", T.DoubleType()),
       T.StructField("avg_arrival_delay", T.DoubleType()),
       T.StructField("window_start", T.TimestampType()),
       T.StructField("window_end", T.TimestampType())])

# A delivered result message: the stop-delay row as flat JSON with the
# window bounds as 'yyyy-MM-dd HH:mm:ss' text.  Averages are declared as text,
# so that one that is no number costs the average, not the whole message.
RESULT_MESSAGE_DDL = (
    "stopId STRING, stop_name STRING, stop_lat STRING, stop_lon STRING, "
    "location_type STRING, vehicle_type STRING, avg_departure_delay STRING, "
    f"avg_arrival_delay STRING, window_start STRING, window_end STRING, {CORRUPT} STRING")

# The result log: one JSON record per line.
RESULT_LOG_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

# A delivered frame: a JSON array of {offset, message}.
ENVELOPE_DDL = "ARRAY<STRUCT<offset: BIGINT, message: STRING>>"

FRAMES_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Landed snapshot files, laid out like Spark's binary-file scan.
SNAPSHOT_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

RESULT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
