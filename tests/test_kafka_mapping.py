"""Kafka record mapping (no broker needed: the records are built by the test)."""

import datetime as dt
import json

from tardy.plans.feed import snapshot_ingest
from tardy.schemas import SNAPSHOT_FILE_SCHEMA
from tardy.sources.kafka import kafka_records_to_update_log, stop_delays_to_kafka_records
from tardy.streaming.common import file_stream, run_until_done
from tardy.streaming.ingest_stream import publish_update_records, start_publish_stream

from .test_trips import event, trip, update
from .wire import encode

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_records_map_to_update_log(spark):
    rows = [
        (b'{"stopId":"A","arrival":{"delay":5}}', 2, 7, T0),
        (b'{"ts":"2024-01-01T00:00:15Z","stopId":"B"}', 0, 8, T0),
        (b'{"stopId":"C","arr', 1, 9, T0),
    ]
    df = spark.createDataFrame(rows, "value binary, partition int, offset bigint, timestamp timestamp")
    got = [(r.topic_partition, r.log_offset, r.ts, r.value)
           for r in kafka_records_to_update_log(df).orderBy("log_offset").collect()]
    naive = T0.replace(tzinfo=None)
    assert got == [(2, 7, naive, '{"stopId":"A","arrival":{"delay":5}}'),
                   (0, 8, naive + dt.timedelta(seconds=15), '{"ts":"2024-01-01T00:00:15Z","stopId":"B"}'),
                   (1, 9, naive, '{"stopId":"C","arr')]


def test_results_map_to_records(spark):
    df = spark.createDataFrame(
        [("A", "Harbour", "59.9", "10.7", "0", "4", None, 15.0, T0, T0 + dt.timedelta(seconds=30))],
        "stopId string, stop_name string, stop_lat string, stop_lon string, location_type string, "
        "vehicle_type string, avg_departure_delay double, avg_arrival_delay double, "
        "window_start timestamp, window_end timestamp")
    rec = stop_delays_to_kafka_records(df).first()
    assert rec.key is None
    assert json.loads(rec.value) == {
        "stopId": "A", "stop_name": "Harbour", "stop_lat": "59.9", "stop_lon": "10.7",
        "location_type": "0", "vehicle_type": "4", "avg_departure_delay": None,
        "avg_arrival_delay": 15.0, "window_start": "2024-01-01 00:00:00",
        "window_end": "2024-01-01 00:00:30"}


def test_snapshot_updates_are_published_once(spark, tmp_path):
    stopped = update(trip("t"), (2, [(1, 4), (2, event(0, 1_772_428_900)), (4, "S"), (5, 1)]), (2, []))
    feeds = {"a": [(1, [(1, "2.0"), (3, 1_772_428_800)]), stopped], "b": [(1, [(1, "2.0")]), stopped]}
    folder, published = str(tmp_path / "landed"), []
    for number, (name, feed) in enumerate(feeds.items()):
        content = encode(feed)
        spark.createDataFrame([(name, T0, len(content), bytearray(content))], SNAPSHOT_FILE_SCHEMA).coalesce(
            1).write.mode("append").parquet(folder)
        run_until_done(start_publish_stream(
            file_stream(spark, folder, SNAPSHOT_FILE_SCHEMA), lambda rows, batch: published.extend(rows.collect()),
            str(tmp_path / "quarantine"), str(tmp_path / "checkpoint"), topic="stops"))
    origin = {"path": "a", "ts": "2026-03-02T05:20:00Z"}
    assert sorted((r.topic, r.key, r.timestamp, json.loads(r.value)) == ("stops", None, dt.datetime(2026, 3, 2, 5, 20), v)
                  for r, v in zip(sorted(published, key=lambda r: len(r.value)), [origin, origin | {
                      "stopSequence": 4, "arrival": {"delay": 0, "time": "1772428900"}, "stopId": "S",
                      "scheduleRelationship": "SKIPPED"}])) == [True, True] and len(published) == 2
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == ["no_header_time"]


def test_published_table_equals_the_ingested_log(spark, data_root):
    tables = f"{data_root}/odd"
    rows = publish_update_records(spark, tables).collect()
    ingested = snapshot_ingest(spark, tables).collect()

    def members(value):
        return json.dumps({k: v for k, v in json.loads(value).items() if k not in ("path", "ts")}, sort_keys=True)

    assert sorted((r.timestamp, members(r.value)) for r in rows) == sorted((r.ts, members(r.value)) for r in ingested)
    assert {(r.topic, r.key) for r in rows} == {("trip-updates", None)}
