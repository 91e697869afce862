"""The update log: one JSON record per stop-time update and snapshot.

The log is read with a declared three-field record schema
(``stopId``, ``arrival``, ``departure``); the event objects stay JSON text
and are queried by path later.  Records whose payload is not a single JSON
object are flagged, so the jobs can set them aside instead of silently
averaging garbage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.parsing import with_parsed
from tardy.functions.delays import delay_from_text, delay_text, event_object
from tardy.schemas import UPDATE_LOG_SCHEMA, UPDATE_RECORD_DDL
from tardy.session import spread_small_input

LOG_COLUMNS = [f.name for f in UPDATE_LOG_SCHEMA.fields]


def read_update_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan the stored update log (Parquet) with its declared columns."""
    return spread_small_input(spark.read.schema(UPDATE_LOG_SCHEMA).parquet(path))


def with_record(log: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Add the parsed record as struct column ``rec`` and a validity flag.

    ``is_record`` is true when ``value`` parses as one JSON object.  Arrays,
    scalars, empty text and truncated JSON are not records; they are set
    aside by the jobs.  ``mode="FAILFAST"`` makes the first such record
    fail the job instead.
    """
    options = {"mode": mode.upper(), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # The parser stops after the first complete value.  Inside an array the
    # text must go on with its end, so "{...} trailing" and "{...}{...}" fail.
    wrapped = F.concat(F.lit("["), F.col("value"), F.lit("]"))
    # The parse is the costliest step of every job; keep it to one
    # evaluation per record.
    parsed = with_parsed(log, F.from_json(wrapped, f"ARRAY<STRUCT<{UPDATE_RECORD_DDL}>>", options), "recs")
    single = F.coalesce((F.size("recs") == 1) & F.get("recs", F.lit(0)).isNotNull(), F.lit(False))
    if mode.upper() == "FAILFAST":
        # A filter on the check alone would drop the record silently; fail instead.
        single = F.when(single, F.lit(True)).otherwise(
            F.raise_error(F.lit("malformed update record: not a single JSON object")))
    return (parsed.withColumn("rec", F.get("recs", F.lit(0))).withColumn("is_record", single).drop("recs"))


def is_record() -> Column:
    return F.col("is_record")


def record_stop_id() -> Column:
    """``stopId`` of a parsed record when it is a JSON string, else NULL.

    A field declared as text also receives numbers, booleans, objects and
    arrays as text.  Only ids that look like one of those -- rare -- are
    checked against the member's JSON type; all other rows pay one short
    pattern match.
    """
    sid = F.col("rec.stopId")
    member_type = F.expr("schema_of_variant(variant_get(try_parse_json(value), '$.stopId'))")
    # Text a declared-string field takes for numbers, booleans, objects and
    # arrays; tested on the first character so most ids cost O(1).
    first = F.substring(sid, 1, 1)
    looks_untyped = (first.between("0", "9") | first.isin("-", "{", "[")
                     | sid.isin("true", "false"))
    return F.when(looks_untyped & (F.coalesce(member_type, F.lit("STRING")) != "STRING"),
                  F.lit(None).cast("string")).otherwise(sid)


def update_records(log: DataFrame) -> DataFrame:
    """Typed records: partition, offset, event time, stop id and event JSON.

    ``arrival``/``departure`` hold the JSON text of the members when they
    are objects, else NULL.  Repeated records stay repeated.
    """
    return (with_record(log).where(is_record())
            .select("topic_partition", "log_offset", "ts",
                    record_stop_id().alias("stopId"),
                    event_object("arrival").alias("arrival"),
                    event_object("departure").alias("departure")))


def quarantined_records(log: DataFrame) -> DataFrame:
    """Log rows whose payload is not a single JSON object, unchanged."""
    return with_record(log).where(~is_record()).select(*LOG_COLUMNS)


def with_delays(records: DataFrame, missing_default: int | None = 0) -> DataFrame:
    """Add integer ``arrival_delay`` and ``departure_delay`` to typed records."""
    raw = records.select(*records.columns, delay_text(F.col("arrival")).alias("_arr_raw"),
                         delay_text(F.col("departure")).alias("_dep_raw"))
    return raw.select(
        *records.columns,
        delay_from_text(F.col("arrival"), F.col("_arr_raw"), missing_default).alias("arrival_delay"),
        delay_from_text(F.col("departure"), F.col("_dep_raw"), missing_default).alias("departure_delay"))


def stop_updates(log: DataFrame, missing_default: int | None = 0) -> DataFrame:
    """Records with extracted delays: stopId, ts and both delays."""
    return with_delays(update_records(log), missing_default).select(
        "stopId", "ts", "arrival_delay", "departure_delay")
