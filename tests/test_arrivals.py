"""Punctuality and segments from hand-built feeds with expected rows."""

from tardy.plans.arrivals import last_reports, punctuality, route_punctuality, segment_changes, segment_delays

from .test_trips import T0, call, decoded, event, trip, update

ROUTE = [(5, "R")]


def feed(spark):
    def arrived(sequence, delay, stop):
        return call(sequence, event(delay, T0 + 10 * sequence), stop=stop)

    skipped = (2, [(1, 4), (2, event(500, T0)), (4, "D"), (5, 1)])
    return decoded(spark, [
        ("a", 0, [update(trip("t") + ROUTE, arrived(1, 999, "A"), arrived(2, 999, "B"), arrived(3, 1, "C"), skipped)]),
        ("b", 60, [update(trip("t") + ROUTE, arrived(1, 60, "A"), arrived(2, 200, "B")),
                   update(trip("u") + ROUTE, arrived(1, -20, "A"), arrived(5, 40, "B")),
                   update(trip("u", "20260302"), arrived(1, 181, "A"), arrived(9, 7, "B")),  # the last one is still ahead
                   update(trip("x") + [(4, 3)] + ROUTE, arrived(1, 900, "A")), update(trip(), arrived(1, 900, "A"))]),
        ("c", 59, [update(trip("t") + ROUTE, arrived(1, 999, "A"))]), ("d", None, [update(trip("t"), arrived(1, 999, "A"))]),
    ])


def test_every_arrival_counts_once(spark):
    rows = {tuple(r) for r in punctuality(last_reports(feed(spark))).collect()}
    assert rows == {("R", 5, 1, (60 + 200 + 1 - 20 + 40) / 5), (None, 1, 1, 181.0)}


def test_segments_join_neighbouring_stops(spark):
    rows = {tuple(r) for r in segment_changes(last_reports(feed(spark))).collect()}
    assert rows == {("A", "B", 2, (140 + 60) / 2), ("B", "C", 1, -199.0)}


def test_tables_agree(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_root}/{folder}"
        routes, segments = route_punctuality(spark, tables).collect(), segment_delays(spark, tables).collect()
        assert sum(r.n_runs for r in segments) < sum(r.n_arrivals for r in routes)
        assert all(0 <= r.n_late <= r.n_arrivals for r in routes) and len(routes) > 1
