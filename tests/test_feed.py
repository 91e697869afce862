"""Decoding landed snapshots: hand-built feeds must come back field for field."""

import datetime as dt
import json

import pytest

from tardy.plans import feed as plans

from .wire import encode

T0 = 1772428800  # 2026-03-02 05:20:00 UTC


def header(ts=None):
    h = [(1, "2.0")]
    if ts is not None:
        h.append((3, ts))
    return (1, h)


# Stop-time updates: (1 stop_sequence, 2 arrival, 3 departure, 4 stop_id, 5 relationship);
# events: (1 delay, 2 time, 3 uncertainty).
TRIP_1 = (2, [(1, "e1"), (3, [
    (1, [(1, "t1"), (2, "25:10:00"), (3, "20260302"), (4, 1), (5, "r1"), (6, 1)]),
    (2, [(1, 1), (2, [(1, 10), (2, 1000)]), (3, [(1, 0)]), (4, "A")]),
    (2, [(1, 2), (2, [(2, 2000)]), (4, "B"), (5, 1)]),
    (2, [(2, [(1, -5), (3, 30)]), (4, "C")]),
    (2, [(1, 4)]),
    (3, [(1, "v1")]), (4, T0 - 3), (5, 30)])])
VEHICLE = (2, [(1, "e2"), (4, [(2, [(1, 59.9), (2, 10.7)]), (7, "A")])])
ALERT = (2, [(1, "e3"), (5, [(6, 3)])])
CANCELED = (2, [(1, "e4"), (2, True), (3, [(1, [(1, "t2"), (4, 3), (5, "r2")])])])

GOOD = encode([header(T0), TRIP_1, VEHICLE, ALERT, CANCELED])
SNAPSHOTS = [
    ("feeds/a/1.pb", 2, GOOD),
    ("feeds/a/2.pb", 9, GOOD),                                   # same bytes landed twice
    ("feeds/a/3.pb", 20, GOOD[:len(GOOD) - 7]),                  # truncated
    ("feeds/a/4.pb", 25, encode([header(None), TRIP_1])),        # no header time
    ("feeds/a/5.pb", 40, encode([header(T0 + 30)])),             # no entities
    ("feeds/a/6.pb", 50, encode([header(T0 + 45), (2, [(3, [(1, [(1, "t9")])])])])),  # entity without id
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feeds")
    rows = [(p, dt.datetime.fromtimestamp(T0 + lag, dt.timezone.utc), len(c), bytearray(c))
            for p, lag, c in SNAPSHOTS]
    df = spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
    df.write.parquet(str(folder / "feed_snapshots.parquet"))
    registry = [("A", "Alpha", "59.9", "10.7", None, "0", None, None, None, "3", None),
                ("B", "Beta", "", "10.8", None, "0", None, None, None, "", None),
                ("A", "Alpha 2", "59.8", "10.6", None, "0", None, None, None, "2", None)]
    spark.createDataFrame(registry, ", ".join(
        f"c{i} string" for i in range(11))).write.parquet(str(folder / "transit_stops.parquet"))
    return str(folder)


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def test_inventory(spark, tables):
    got = {r.path: r.asDict() for r in plans.snapshot_inventory(spark, tables).collect()}
    good = dict(decodable=True, feed_ts=ts(T0), n_entities=4, n_trip_updates=2, n_vehicles=1,
                n_alerts=1, n_stop_updates=4)
    assert {k: got["feeds/a/1.pb"][k] for k in good} == good
    assert got["feeds/a/3.pb"]["decodable"] is False and got["feeds/a/3.pb"]["n_entities"] is None
    assert got["feeds/a/4.pb"]["feed_ts"] is None and got["feeds/a/4.pb"]["n_stop_updates"] == 4
    assert got["feeds/a/5.pb"]["n_entities"] == 0 and got["feeds/a/5.pb"]["n_stop_updates"] == 0
    assert got["feeds/a/6.pb"]["decodable"] is False


def test_quarantine(spark, tables):
    got = {(r.path, r.reason) for r in plans.feed_quarantine(spark, tables).collect()}
    assert got == {("feeds/a/3.pb", "undecodable"), ("feeds/a/4.pb", "no_header_time"),
                   ("feeds/a/6.pb", "undecodable")}


def test_entities_and_trips(spark, tables):
    ents = {(r.path, r.entity_index): (r.entity_id, r.is_deleted, r.kind)
            for r in plans.feed_entities(spark, tables).collect()}
    assert ents[("feeds/a/1.pb", 0)] == ("e1", None, "trip_update")
    assert ents[("feeds/a/1.pb", 1)] == ("e2", None, "vehicle")
    assert ents[("feeds/a/1.pb", 2)] == ("e3", None, "alert")
    assert ents[("feeds/a/1.pb", 3)] == ("e4", True, "trip_update")
    assert not any(p in ("feeds/a/3.pb", "feeds/a/5.pb", "feeds/a/6.pb") for p, _ in ents)
    trips = {(r.path, r.entity_index): r.asDict() for r in plans.trip_updates(spark, tables).collect()}
    t1 = trips[("feeds/a/1.pb", 0)]
    assert (t1["trip_id"], t1["route_id"], t1["direction_id"], t1["start_time"], t1["start_date"],
            t1["trip_relationship"], t1["vehicle_id"], t1["trip_timestamp"], t1["trip_delay"],
            t1["n_stop_updates"]) == ("t1", "r1", 1, "25:10:00", "20260302", "ADDED", "v1",
                                      T0 - 3, 30, 4)
    t2 = trips[("feeds/a/1.pb", 3)]
    assert (t2["trip_relationship"], t2["n_stop_updates"], t2["vehicle_id"], t2["trip_delay"]) == (
        "CANCELED", 0, None, None)
    counts = {(r.path, r.trip_relationship): (r.n_trips, r.n_stop_updates)
              for r in plans.trip_status_counts(spark, tables).collect()}
    assert counts[("feeds/a/1.pb", "ADDED")] == (1, 4)
    assert counts[("feeds/a/1.pb", "CANCELED")] == (1, 0)


def test_stop_time_updates(spark, tables):
    rows = plans.stop_time_updates(spark, tables).where("path = 'feeds/a/1.pb'").collect()
    got = {r.update_index: (r.stop_sequence, r.stop_id, r.arrival_delay, r.arrival_time,
                            r.departure_delay, r.departure_time, r.schedule_relationship)
           for r in rows}
    assert got == {0: (1, "A", 10, 1000, 0, None, None),
                   1: (2, "B", None, 2000, None, None, "SKIPPED"),
                   2: (None, "C", -5, None, None, None, None),
                   3: (4, None, None, None, None, None, None)}
    assert all(r.ts == ts(T0) and r.trip_id == "t1" for r in rows)


def test_ingest_json_form(spark, tables):
    rows = plans.snapshot_ingest(spark, tables).collect()
    assert {r.path for r in rows} == {"feeds/a/1.pb", "feeds/a/2.pb"}
    values = sorted((json.loads(r.value) for r in rows if r.path == "feeds/a/1.pb"),
                    key=lambda v: json.dumps(v, sort_keys=True))
    want = sorted([
        {"stopSequence": 1, "arrival": {"delay": 10, "time": "1000"}, "departure": {"delay": 0},
         "stopId": "A"},
        {"stopSequence": 2, "arrival": {"time": "2000"}, "stopId": "B",
         "scheduleRelationship": "SKIPPED"},
        {"arrival": {"delay": -5, "uncertainty": 30}, "stopId": "C"},
        {"stopSequence": 4},
    ], key=lambda v: json.dumps(v, sort_keys=True))
    assert values == want


def test_repeats_and_freshness(spark, tables):
    rep = [(r.path, r.first_path) for r in plans.repeated_snapshots(spark, tables).collect()]
    assert rep == [("feeds/a/2.pb", "feeds/a/1.pb")]
    fresh = {r.path: (r.feed, r.lag_seconds, r.gap_seconds)
             for r in plans.snapshot_freshness(spark, tables).collect()}
    assert fresh == {"feeds/a/1.pb": ("feeds/a", 2.0, None), "feeds/a/2.pb": ("feeds/a", 9.0, None),
                     "feeds/a/5.pb": ("feeds/a", 10.0, 30.0)}


def test_delays_from_snapshots(spark, tables):
    rows = plans.snapshots_to_stop_delays(spark, tables).collect()
    got = sorted((r.stopId, r.stop_name, r.avg_arrival_delay, r.avg_departure_delay) for r in rows)
    # Snapshots 1 and 2 are the same feed landed twice, so each update counts twice.
    assert got == [("A", "Alpha", 10.0, 0.0), ("A", "Alpha 2", 10.0, 0.0), ("B", "Beta", 0.0, None)]
    routes = {r.route_id: (r.n_updates, r.n_arrivals, r.avg_arrival_delay)
              for r in plans.route_window_delays(spark, tables).collect()}
    assert routes == {"r1": (8, 6, 1.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_direct_delays_equal_delays_over_ingested_log(spark, data_root, folder):
    from pyspark.sql import functions as F

    from tardy.plans import update_log
    from tardy.sources import registry as reg

    from .compare import spark_rows

    tables = f"{data_root}/{folder}"
    ingested = plans.snapshot_ingest(spark, tables)
    log = ingested.select(F.lit(0).alias("topic_partition"), F.lit(0).cast("bigint").alias("log_offset"),
                          "ts", "value")
    registry = reg.read_registry_table(spark, f"{tables}/transit_stops.parquet")
    via_log = update_log.compute_stop_delays(log, registry)
    direct = plans.snapshots_to_stop_delays(spark, tables)
    assert spark_rows(direct) == spark_rows(via_log)
    assert direct.count() > 0
