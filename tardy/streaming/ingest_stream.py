"""Continuous snapshot ingest: landed snapshot files to the update log.

Snapshot files are read as a stream in landing order (a folder of files
through the binary-file source, or a stored snapshot table).  Each
micro-batch is decoded once; unusable snapshots go to the quarantine with
their reason and bytes, and one update-log record per stop-time update is
written.  Both outputs are written to the folder of the batch id with
overwrite, so a batch replayed after a restart replaces its own output:
nothing is lost and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tardy.functions.json_forms import log_payload
from tardy.plans.feed import quarantined_snapshots, update_log_records
from tardy.schemas import SNAPSHOT_FILE_SCHEMA
from tardy.session import new_run_dir
from tardy.sinks import run_key
from tardy.sources import snapshots as snap
from tardy.sources.kafka import update_records_to_kafka_records
from tardy.streaming.common import file_stream, run_until_done, table_stream, with_trigger
from tardy.tables import SNAPSHOTS


# Snapshots per micro-batch by default (about 640 MB of full-size snapshots),
# which bounds the decoded batch each micro-batch keeps while writing.
DEFAULT_FILES_PER_TRIGGER = 256


def landed_snapshot_stream(spark: SparkSession, landing_folder: str, glob: str = "*.pb",
                           max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Snapshot files below ``landing_folder`` as a stream, oldest first."""
    return file_stream(spark, landing_folder, SNAPSHOT_FILE_SCHEMA, glob=glob, fmt="binaryFile",
                       max_files_per_trigger=max_files_per_trigger)


def snapshot_writer(deliver: Callable[[DataFrame, int], None], quarantine_path: str, stream: str = "stream"):
    """``foreachBatch`` function that decodes snapshots once, quarantines the unusable and delivers the records."""
    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = snap.decode_entities(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (quarantined_snapshots(decoded).write.mode("overwrite")
             .parquet(f"{quarantine_path}/run={stream}-{batch_id}"))
            deliver(update_log_records(decoded), batch_id)
        finally:
            decoded.unpersist()
    return process


def _start(snapshot_stream: DataFrame, process, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return with_trigger(snapshot_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint),
                        trigger).start()


def stream_name(checkpoint: str) -> str:
    """Name for a stream's output: another checkpoint counts its batches anew and must not replace these."""
    return run_key(checkpoint).removeprefix("run=")


def start_ingest_stream(snapshot_stream: DataFrame, log_path: str, quarantine_path: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the records of landed snapshots to the update log at ``log_path``."""
    stream = stream_name(checkpoint)

    def append(records: DataFrame, batch_id: int) -> None:
        (records.withColumn("payload", log_payload())
         .write.mode("overwrite").parquet(f"{log_path}/run={stream}-{batch_id}"))

    return _start(snapshot_stream, snapshot_writer(append, quarantine_path, stream), checkpoint, trigger)


DEFAULT_TOPIC = "trip-updates"


def write_to_files(path: str, stream: str):
    """A publisher that keeps the published records as a table, for consumers without access to a broker."""
    def publish(records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(f"{path}/run={stream}-{batch_id}")
    return publish


def start_publish_stream(snapshot_stream: DataFrame, publish: Callable[[DataFrame, int], None], quarantine_path: str,
                         checkpoint: str, topic: str = DEFAULT_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Publish one record for every stop-time update of landed snapshots to ``topic``.

    ``publish`` gets the records of a micro-batch (``topic``, ``key``, ``value``,
    ``timestamp``) and its number: ``tardy.sources.kafka.write_to_topic`` or
    ``write_to_files``.  After a failure it gets the last micro-batch again, so
    no record is lost; a topic may then hold some twice.
    """
    def deliver(records: DataFrame, batch_id: int) -> None:
        publish(update_records_to_kafka_records(records, topic), batch_id)

    return _start(snapshot_stream, snapshot_writer(deliver, quarantine_path, stream_name(checkpoint)), checkpoint, trigger)


def publish_update_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that the stored snapshots give to the update topic."""
    run = new_run_dir(spark, "publish_update_records")
    checkpoint = f"{run}/checkpoint"
    run_until_done(start_publish_stream(
        table_stream(spark, tables_dir, SNAPSHOTS, SNAPSHOT_FILE_SCHEMA),
        write_to_files(f"{run}/published", stream_name(checkpoint)), f"{run}/quarantine", checkpoint))
    return spark.read.parquet(f"{run}/published").select("topic", "key", "value", "timestamp")


def read_stream_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.parquet(log_path).select("path", "ts", "value")


def snapshot_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the continuous ingest over the stored snapshots; return the update log."""
    run = new_run_dir(spark, "snapshot_ingest_stream")
    q = start_ingest_stream(table_stream(spark, tables_dir, SNAPSHOTS, SNAPSHOT_FILE_SCHEMA),
                            f"{run}/update_log", f"{run}/quarantine", f"{run}/checkpoint")
    run_until_done(q)
    return read_stream_log(spark, f"{run}/update_log")
