"""Delays at every stop of a trip, on small hand-built feeds with expected rows."""

from tardy.plans.trip_stops import last_trip_states, stop_delays_of_trips, trip_stop_delays

from .test_trips import at, call, decoded, event, trip, update


def rows_of(spark, snapshots):
    rows = stop_delays_of_trips(last_trip_states(decoded(spark, snapshots))).collect()
    got = {(r.trip_id, r.start_date, r.stop_sequence): (r.stop_id, r.ts, r.delay_seconds) for r in rows}
    assert len(got) == len(rows)
    return got


def test_a_delay_holds_until_the_next_listed_stop(spark):
    """5 minutes from stop 3, 1 minute from stop 8, unknown from stop 10."""
    every_stop = update(trip("t"), *[call(n, stop=f"S{n}") for n in range(1, 13)])
    listed = update(trip("t"), call(3, event(300), stop=""), call(8, departure=event(60)), call(10, event()))
    got = rows_of(spark, [("a", 0, [every_stop]), ("b", 15, [listed])])
    assert {key[2]: value[2] for key, value in got.items()} == (
        {1: None, 2: None} | dict.fromkeys(range(3, 8), 300) | {8: 60, 9: 60, 10: None, 11: None, 12: None})
    assert got["t", None, 2] == ("S2", at(0), None) and got["t", None, 9] == ("S9", at(15), 60)


def test_the_trips_own_delay_holds_before_the_first_known_one(spark):
    own = (2, [(1, "e"), (3, [(1, trip("t")), call(2), call(4, event(9)), call(6), (5, -30)])])
    stops = update(trip("t"), *[call(n) for n in range(1, 8)])
    got = rows_of(spark, [("a", 0, [stops]), ("b", 15, [own])])
    assert [got["t", None, n][2] for n in range(1, 8)] == [None, -30, -30, 9, 9, None, None]
    nothing = (2, [(1, "e"), (3, [(1, trip("u")), call(1), call(2), (5, 12)])])
    assert [r[2] for r in rows_of(spark, [("a", 0, [nothing])]).values()] == [12, 12]


def test_passed_stops_keep_what_was_last_known(spark):
    got = rows_of(spark, [
        ("c", 30, [update(trip("t"), call(3, event(30)))]),
        ("a", 0, [update(trip("t"), call(1, event(10)), call(3, event(11)))]),
        ("b", 15, [update(trip("t"), call(2, event(20)))]),
        ("b0", 15, [update(trip("t"), call(2, event(21)))]),   # same time: the greater path counts
        ("x", None, [update(trip("t"), call(1, event(99)))]),  # no header time
    ])
    assert {k[2]: v[1:] for k, v in got.items()} == {1: (at(0), 10), 2: (at(15), 21), 3: (at(30), 30)}


def test_repeated_trips_and_stops(spark):
    got = rows_of(spark, [("a", 0, [
        update(trip("t"), call(1, event(1)), call(9, event(1))), update(trip("t", "20260302"), call(1, event(5))),
        update(trip("t"), call(2, event(2), stop="X"), call(2, event(3), stop="Y"), (2, [(2, event(4)), (4, "Z")])),
        update(trip(), call(1, event(7)))])])
    assert got == {("t", None, 2): ("Y", at(0), 3), ("t", "20260302", 1): ("A", at(0), 5)}


def test_whole_table_by_brute_force(spark, data_root):
    from tardy.sources import snapshots as snap

    tables = f"{data_root}/sf0.001"
    states = {}
    for r in snap.decode_entities(snap.read_snapshot_table(spark, f"{tables}/feed_snapshots.parquet")).where(
            "decodable AND feed_timestamp IS NOT NULL AND has_trip_update").orderBy("feed_ts", "path", "entity_index").collect():
        if r.trip.trip_id is not None:
            calls = {u.stop_sequence: u for u in r.stop_time_update if u.stop_sequence is not None}
            states.setdefault((r.trip.trip_id, r.trip.start_date, r.trip.start_time), {})[r.path] = (r.feed_ts, r.trip_delay, calls)
    want = {}
    for key, snapshots in states.items():
        for stop in {s for _, _, calls in snapshots.values() for s in calls}:
            ts, own, calls = [x for x in snapshots.values() if x[2] and min(x[2]) <= stop][-1]
            delays = {s: next((e.delay for e in (u.arrival, u.departure) if e and e.delay is not None), None)
                      for s, u in calls.items()}
            known = [s for s, d in delays.items() if d is not None]
            delay = delays[max(s for s in calls if s <= stop)] if known and stop >= min(known) else own
            names = [c[stop].stop_id for _, _, c in snapshots.values() if stop in c and c[stop].stop_id is not None]
            want[*key, stop] = (names[-1] if names else None, ts, delay)
    rows = trip_stop_delays(spark, tables).collect()
    assert {(*r[:4],): tuple(r[4:]) for r in rows} == want and len(rows) == len(want) > 1000
