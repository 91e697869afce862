"""Delivered result frames: JSON arrays of ``{offset, message}``.

Each message is one stop-delay result as flat JSON.  Frames whose payload
is not a JSON array, and messages that are not JSON objects, are skipped
(and can be counted); everything else becomes a typed result row that
remembers its frame, position and offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.json_forms import parse_result_time
from tardy.functions.parsing import with_parsed
from tardy.session import spread_small_input
from tardy.schemas import CORRUPT, ENVELOPE_DDL, FRAMES_SCHEMA, RESULT_MESSAGE_DDL, STOP_DELAY_COLUMNS

TEXT_FIELDS = STOP_DELAY_COLUMNS[:6]


def number(field: str) -> Column:
    """A message field as a number; NULL if it is none."""
    return F.col(f"m.{field}").try_cast("double").alias(field)


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spread_small_input(spark.read.schema(FRAMES_SCHEMA).parquet(path))


def envelope_elements(frames: DataFrame) -> DataFrame:
    """One row per array element of every parsable frame, with position."""
    # Inside an outer array the payload must be one whole array: a single
    # object or text after the array makes it unreadable.
    wrapped = F.concat(F.lit("["), F.col("payload"), F.lit("]"))
    env = F.from_json(wrapped, f"ARRAY<{ENVELOPE_DDL}>")
    return (with_parsed(frames.select("frame_id", "received_at", "payload"), env, "env")
            .where(F.size("env") == 1)
            .select("frame_id", "received_at",
                    F.posexplode(F.get("env", F.lit(0))).alias("position", "element"))
            .where(F.col("element").isNotNull())
            .select("frame_id", "received_at", "position",
                    F.col("element.offset").alias("offset"),
                    F.col("element.message").alias("message")))


def _parsed(elements: DataFrame) -> DataFrame:
    msg = F.from_json(F.col("message"), RESULT_MESSAGE_DDL,
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return (with_parsed(elements, msg, "m")
            .withColumn("parsable", F.col("m").isNotNull() & F.col(f"m.{CORRUPT}").isNull()))


def parsed_messages(frames: DataFrame) -> DataFrame:
    """Every message of every readable frame, parsed, with the flag ``parsable``."""
    return _parsed(envelope_elements(frames))


def unpack_frames(frames: DataFrame) -> DataFrame:
    """Typed results of every parsable message, in frame and array order.

    Columns: frame_id, received_at, position, offset and the ten result
    fields (text as text, averages as double, windows as UTC timestamps).
    """
    return message_results(parsed_messages(frames))


def message_results(messages: DataFrame) -> DataFrame:
    return (messages.where("parsable")
            .select("frame_id", "received_at", "position", "offset",
                    *[F.col(f"m.{c}").alias(c) for c in TEXT_FIELDS],
                    number("avg_departure_delay"), number("avg_arrival_delay"),
                    parse_result_time(F.col("m.window_start")).alias("window_start"),
                    parse_result_time(F.col("m.window_end")).alias("window_end")))


def unparsable_messages(messages: DataFrame) -> DataFrame:
    """Count of skipped ``parsed_messages`` per frame (only frames with any)."""
    return (messages.where(~F.col("parsable"))
            .groupBy("frame_id").agg(F.count(F.lit(1)).alias("n_unparsable")))


def parse_result_log(log: DataFrame, column: str = "value") -> DataFrame:
    """Typed stop-delay rows from result-log JSON records."""
    msg = F.from_json(F.col(column), RESULT_MESSAGE_DDL,
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return (with_parsed(log.select(column), msg, "m")
            .where(F.col("m").isNotNull() & F.col(f"m.{CORRUPT}").isNull())
            .select(*[F.col(f"m.{c}").alias(c) for c in TEXT_FIELDS],
                    number("avg_departure_delay"), number("avg_arrival_delay"),
                    parse_result_time(F.col("m.window_start")).alias("window_start"),
                    parse_result_time(F.col("m.window_end")).alias("window_end")))
