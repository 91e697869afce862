"""JSON forms written to and read from the logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardy.schemas import RESULT_TIME_FORMAT, STOP_DELAY_COLUMNS

# Result-log records are flat, keep explicit nulls and print timestamps the
# way the serving side reads them.
RESULT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": RESULT_TIME_FORMAT,
    "timeZone": "UTC",
}


def stop_delay_json(columns: list[str] | None = None) -> Column:
    """One stop-delay row as a flat JSON object (the result-log record)."""
    cols = columns or STOP_DELAY_COLUMNS
    return F.to_json(F.struct(*[F.col(c) for c in cols]), RESULT_JSON_OPTIONS)


def _event_struct(event: str) -> Column:
    ev = F.col(event)
    return F.when(ev.isNotNull(), F.struct(
        ev["delay"].alias("delay"),
        ev["time"].cast("string").alias("time"),
        ev["uncertainty"].alias("uncertainty")))


def stop_time_update_json() -> Column:
    """A decoded stop-time update in the feed's JSON form.

    camelCase keys, only fields set in the message (unset fields are NULL
    and omitted), explicit zeros kept, 64-bit ``time`` as a quoted integer and
    enums by name.  Expects columns ``stop_sequence``, ``arrival``,
    ``departure`` (structs of delay, time, uncertainty), ``stop_id`` and
    ``schedule_relationship``.
    """
    return F.to_json(F.struct(
        F.col("stop_sequence").alias("stopSequence"),
        _event_struct("arrival").alias("arrival"),
        _event_struct("departure").alias("departure"),
        F.col("stop_id").alias("stopId"),
        F.col("schedule_relationship").alias("scheduleRelationship")))


def log_payload() -> Column:
    """The record as one JSON payload that repeats its time.

    A log or broker that keeps the record time only as metadata can lose it
    on the way; the payload carries ``ts`` (ISO-8601, UTC), the snapshot
    path and the members of the update together, so that it reads like a record.
    """
    origin = F.to_json(F.struct("path", "ts"),
                       {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'", "timeZone": "UTC"})
    members = F.regexp_replace("value", r"^\s*\{\s*", "")
    return F.concat(F.regexp_replace(origin, r"\}$", ""), F.when(members.startswith("}"), "").otherwise(","),
                    members)


def parse_result_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text read as a UTC timestamp (NULL if malformed)."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")),
                              F.lit(RESULT_TIME_FORMAT + " Z"))
