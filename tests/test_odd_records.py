"""Malformed input must be set aside, and repeated or empty runs must not lose or block anything."""
import datetime as dt
import shutil

from tardy.functions.geo import plain_decimal
from tardy.plans import feed
from tardy.plans.serving import coverage_report
from tardy.schemas import FRAMES_SCHEMA, UPDATE_LOG_SCHEMA
from tardy.sources import snapshots as snap
from tardy.sources.frames import envelope_elements
from tardy.sources.feed_proto import message_classes
from tardy.sources.update_log import update_records
from tardy.streaming.serving_stream import ServingState

NOON = dt.datetime(2026, 3, 2, 12, 0)


def feed_bytes(timestamp=1_772_452_800, trips=1, stop="S1"):
    message = message_classes()["FeedMessage"]()
    message.header.gtfs_realtime_version = "2.0"
    if timestamp is not None:
        message.header.timestamp = timestamp
    for i in range(trips):
        entity = message.entity.add()
        entity.id = str(i)
        entity.trip_update.trip.trip_id = f"t{i}"
        update = entity.trip_update.stop_time_update.add()
        update.stop_id = stop
        update.arrival.delay = 60
    return message.SerializeToString()


def snapshot_table(spark, contents):
    rows = [(path, NOON, len(content), bytearray(content)) for path, content in contents.items()]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def test_unusable_snapshots_are_quarantined_once(spark):
    no_time = feed_bytes(timestamp=None, trips=3000)
    not_utf8 = feed_bytes(stop="QQQQ").replace(b"QQQQ", b"Q\xff\xfeQ")
    table = snapshot_table(spark, {"good": feed_bytes(), "no_time": no_time, "text": not_utf8,
                                   "far": feed_bytes(timestamp=1 << 62), "beyond": feed_bytes(timestamp=(1 << 64) - 1)})
    decoded = snap.decode_entities(table)
    assert decoded.where("path = 'no_time' AND bad_content IS NOT NULL").count() == 1
    reasons = {r.path: r.reason for r in feed.quarantined_snapshots(decoded).collect()}
    assert reasons == {"no_time": "no_header_time", "text": "undecodable", "far": "undecodable",
                       "beyond": "undecodable"}


def test_ingest_keeps_earlier_records(spark, tmp_path):
    log, bad = f"{tmp_path}/log", f"{tmp_path}/bad"
    for names in (["a", "b"], ["c"], ["c", "b"]):
        snapshot_table(spark, {n: feed_bytes(stop=n) for n in names}).write.mode("overwrite").parquet(
            f"{tmp_path}/landing.parquet")
        feed.run_ingest_job(spark, f"{tmp_path}/landing.parquet", log, bad)
    rows = spark.read.parquet(log).collect()
    assert sorted(r.path for r in rows) == ["a", "b", "c"]
    payloads = spark.createDataFrame([(0, i, r.ts, r.payload) for i, r in enumerate(rows)], UPDATE_LOG_SCHEMA)
    assert sorted((r.stopId, r.arrival) for r in update_records(payloads).collect()) == [
        (n, '{"delay":60}') for n in "abc"]


def test_runs_that_stopped_early_are_not_ingested_twice(spark, tmp_path):
    log, bad, landing = (f"{tmp_path}/{name}" for name in ("log", "bad", "landing.parquet"))
    feeds = {"a": feed_bytes(stop="a"), "empty": feed_bytes(trips=0), "no_time": feed_bytes(timestamp=None)}
    snapshot_table(spark, feeds).write.parquet(landing)
    feed.run_ingest_job(spark, landing, log, bad)
    assert {r.path for r in feed.ingested_paths(spark, log, bad).collect()} == set(feeds)
    # The records of a run that ended before it listed its snapshots.
    stopped = f"{tmp_path}/stopped"
    shutil.copytree(log, stopped, ignore=shutil.ignore_patterns("_ingested"))
    assert {r.path for r in feed.ingested_paths(spark, stopped, bad).collect()} == {"a", "no_time"}
    for table in (log, stopped):
        feed.run_ingest_job(spark, landing, table, bad)
        assert [r.path for r in spark.read.parquet(table).collect()] == ["a"]
    assert spark.read.parquet(bad).count() == 1
    assert feed.ingested_paths(spark, f"{tmp_path}/none", f"{tmp_path}/none") is None


def test_only_single_json_objects_are_records(spark):
    good = '{"stopId": "A"}'
    values = [good, f" {good}\n", good + good, good + " x}", good + "}", "{'stopId':'A'}", '{"x":NaN}', "", "[]",
              "5", good[:-1]]
    log = spark.createDataFrame([(0, i, NOON, v) for i, v in enumerate(values)], UPDATE_LOG_SCHEMA)
    assert [r.log_offset for r in update_records(log).collect()] == [0, 1]


def test_history_starts_with_an_empty_frame(spark, tmp_path):
    message = '{"stopId":"A","avg_arrival_delay":60,"window_start":"2026-03-02 12:00:00"}'
    payload = '[{"offset":1,"message":"' + message.replace('"', '\\"') + '"}]'
    state = ServingState(spark, str(tmp_path), ("history",))
    for number, text in enumerate(["[]", payload, payload]):
        state.process(spark.createDataFrame([(number, NOON, text)], FRAMES_SCHEMA), number)
    assert spark.read.parquet(f"{tmp_path}/history").count() == 1


def test_coverage_ignores_results_without_a_window(spark):
    rows = spark.createDataFrame([("A", None, None), ("B", NOON, NOON)],
                                 "stopId string, window_start timestamp, window_end timestamp")
    assert coverage_report(rows).first().oldest_window_start == NOON


def test_coordinates_do_not_end_in_a_new_line(spark):
    rows = spark.createDataFrame([("59.9\n",), ("59.9",)], "text string")
    assert [r[0] for r in rows.select(plain_decimal(rows.text)).collect()] == [None, 59.9]


def test_only_whole_arrays_are_frames(spark):
    element = '{"offset":1,"message":"{}"}'
    payloads = [f"[{element}]", element, f"[{element}] x", f"[{element}][{element}]", "[]"]
    frames = spark.createDataFrame([(i, NOON, p) for i, p in enumerate(payloads)], FRAMES_SCHEMA)
    assert [r.frame_id for r in envelope_elements(frames).collect()] == [0]
