"""Adapters between Kafka topics and the log tables.

The jobs work on DataFrames shaped like the stored logs; these functions
map Kafka records to that shape and back, so a deployment can read the
update log from a topic and publish results to one.  They need Spark's
Kafka connector on the classpath (``spark-sql-kafka``); the record
mapping itself is plain DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tardy.functions.json_forms import log_payload, stop_delay_json

PAYLOAD_TIME_FIELDS = "ts STRING"


def kafka_records_to_update_log(records: DataFrame) -> DataFrame:
    """Kafka records (``partition``, ``offset``, ``timestamp``, ``value``) as the update log.

    The record time is taken from the payload when it carries one (field
    ``ts``, ISO-8601) and from the record metadata otherwise, since a broker
    or producer may not keep the metadata time.
    """
    text = F.col("value").cast("string")
    payload_ts = F.try_to_timestamp(F.from_json(text, PAYLOAD_TIME_FIELDS)["ts"])
    return records.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("log_offset"),
        F.coalesce(payload_ts, F.col("timestamp")).alias("ts"),
        text.alias("value"))


def read_update_log_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                          streaming: bool = True, starting_offsets: str = "earliest") -> DataFrame:
    """The update log from a Kafka topic, from its earliest retained record."""
    reader = spark.readStream if streaming else spark.read
    records = (reader.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", topic)
               .option("startingOffsets", starting_offsets)
               .load())
    return kafka_records_to_update_log(records)


def update_records_to_kafka_records(records: DataFrame, topic: str) -> DataFrame:
    """Update-log records (``path``, ``ts``, ``value``) as Kafka records for ``topic``.

    The key is null, so records spread over the topic's partitions.  The value
    holds the update's members beside ``ts`` and ``path``, since a topic may not
    keep the record time that ``timestamp`` states here.
    """
    return records.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
                          log_payload().alias("value"), F.col("ts").alias("timestamp"))


def write_to_topic(bootstrap_servers: str):
    """A publisher for ``start_publish_stream`` that sends each micro-batch to the topic named in its records."""
    def publish(records: DataFrame, batch_id: int) -> None:
        (records.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).save())
    return publish


def stop_delays_to_kafka_records(stop_delays: DataFrame) -> DataFrame:
    """Stop-delay rows as Kafka records: null key, flat JSON value."""
    return stop_delays.select(F.lit(None).cast("binary").alias("key"),
                              stop_delay_json().alias("value"))


def result_topic_writer(stop_delays: DataFrame, bootstrap_servers: str, topic: str,
                        checkpoint: str) -> DataStreamWriter:
    """A streaming writer that appends stop-delay results to a Kafka topic."""
    return (stop_delays_to_kafka_records(stop_delays).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .outputMode("append"))
