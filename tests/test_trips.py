"""Reports over consecutive snapshots, on small hand-built feeds with expected rows."""

import datetime as dt

from tardy.plans import trips
from tardy.sources import snapshots as snap

from .wire import encode

T0 = 1772428800  # 2026-03-02 05:20:00 UTC


def at(seconds):
    return dt.datetime.fromtimestamp(T0 + seconds, dt.timezone.utc).replace(tzinfo=None)


def trip(trip_id=None, date=None):
    return [(1, trip_id)] * (trip_id is not None) + [(3, date)] * (date is not None)


def event(delay=None, time=None):
    return [(1, delay)] * (delay is not None) + [(2, time)] * (time is not None)


def call(sequence, arrival=None, departure=None, stop="A"):
    return (2, [(1, sequence), *[(2, arrival)] * (arrival is not None),
                *[(3, departure)] * (departure is not None), (4, stop)])


def update(trip_fields, *calls):
    return (2, [(1, "e"), (3, [(1, trip_fields), *calls])])


def vehicle(trip_fields, *more):
    return (2, [(1, "v"), (4, [*[(1, trip_fields)] * (trip_fields is not None), (2, [(1, 59.5), (2, 10.5)]), *more])])


def decoded(spark, snapshots):
    """``snapshots``: (path, seconds after T0 or None for no header time, entities)."""
    rows = []
    for path, seconds, entities in snapshots:
        time = [] if seconds is None else [(3, T0 + seconds)]
        content = encode([(1, [(1, "2.0"), *time]), *entities])
        rows.append((path, at(0), len(content), bytearray(content)))
    return snap.decode_entities(spark.createDataFrame(
        rows, "path string, modificationTime timestamp, length bigint, content binary"))


def test_changes_between_snapshots(spark):
    same = [update(trip("t"), call(1, event(60)), call(2, departure=event(0)))]
    feed = decoded(spark, [
        ("c", 30, [update(trip("t"), call(1, event(90)))]),     # landed out of order; call 2 is missing
        ("a", 0, same), ("b", 15, same), ("b2", 15, same),      # nothing new, and landed twice
        ("d", 45, [update(trip("t"), call(1, event(1)), call(1, event(60)), call(2, departure=event(0)))]),
        ("e", 60, [update(trip("t"), call(1))]),                # no delay any more
        ("f", None, [update(trip("t"), call(1, event(7)))]),
        ("g", 0, [update(trip(), call(1))]),                    # no trip id, no delay: still a first report
    ])
    got = {(r.trip_id, r.stop_sequence, r.ts, r.arrival_delay, r.departure_delay)
           for r in trips.delay_changes(feed).collect()}
    assert got == {("t", 1, at(0), 60, None), ("t", 2, at(0), None, 0), ("t", 1, at(30), 90, None),
                   ("t", 1, at(45), 60, None), ("t", 1, at(60), None, None), (None, 1, at(0), None, None)}


def test_changes_of_calls_that_updates_share(spark):
    shared = [update(trip(), call(1, event(5))), update(trip(), call(1, event(6)), call(1, event(7)))]
    empty_id = [update(trip(""), call(1, event(5))), update(trip(""), call(1, event(8)))]
    named = [update(trip("t"), call(1, event(1))), update(trip("t"), call(1, event(2)))]
    feed = decoded(spark, [("a", 0, shared + empty_id + named), ("b", 0, named[:1]),
                           ("c", 15, shared[::-1] + empty_id + named[:1]), ("c", 15, shared[::-1] + empty_id + named[:1]),
                           ("d", 30, named), ("e", 45, [update(trip("t")), update(trip())]), ("f", 60, [])])
    got = sorted((str(r.trip_id), r.ts, r.arrival_delay) for r in trips.delay_changes(feed).collect())
    assert got == sorted([("None", at(0), 7), ("None", at(15), 5), ("", at(0), 8), ("t", at(0), 1), ("t", at(30), 2)])
    assert trips.delay_changes(feed.where("path = 'f'")).collect() == []


def test_prediction_errors(spark):
    feed = decoded(spark, [
        ("a", 0, [update(trip("t"), call(1, event(time=T0 + 100)), call(2, event(time=T0 + 900)))]),
        ("a2", 0, [update(trip("t"), call(1, event(time=T0 + 100)))]),       # landed twice
        ("b", 60, [update(trip("t"), call(1, event(time=T0 + 140)))]),
        ("c", 150, [update(trip("t"), call(1, event(time=T0 + 130)))]),      # arrived
        ("d", 165, [update(trip("t"), call(1, event(time=T0 + 125)))]),      # corrected
        ("e", 0, [update(trip(), call(1, event(time=T0 - 5)))]),             # whose arrival?
    ])
    got = {(r.lead, r.error) for r in trips.arrival_errors(feed).collect()}
    assert got == {(125, -25.0), (65, 15.0)}


def test_vehicles_take_the_delay_of_their_trip(spark):
    entities = [
        vehicle(trip("t", "20260302"), (5, T0 + 5)), vehicle(trip("t")), vehicle(trip()), vehicle(None),
        update(trip("t", "20260302"), call(1), call(2, departure=event(0)), call(3, event(99))),
        update(trip("t", "20260302"), call(1, event(50))),                   # only the first update counts
        update(trip(), call(1, event(70))),
        (2, [(1, "n"), (4, [(1, trip("t", "20260302"))])]),                  # a vehicle without a position
        (2, [(1, "both"), (3, [(1, trip("u")), call(1, event(-30))]),
             (4, [(1, trip("u")), (2, [(1, 1.0), (2, 2.0)])])]),
    ]
    rows = trips.vehicle_delays(decoded(spark, [("a", 0, entities), ("b", None, entities[:1])])).collect()
    assert {(r.path, r.entity_index): (r.ts, r.trip_id, r.latitude, r.measured_at, r.delay_seconds)
            for r in rows} == {
        ("a", 0): (at(0), "t", 59.5, at(5), 0), ("a", 1): (at(0), "t", 59.5, None, None),
        ("a", 2): (at(0), None, 59.5, None, None), ("a", 3): (at(0), None, 59.5, None, None),
        ("a", 8): (at(0), "u", 1.0, None, -30), ("b", 0): (None, "t", 59.5, at(5), None)}
