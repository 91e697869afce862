"""Approximate queries against exact answers computed by brute force."""

import math
from collections import Counter, defaultdict

import pytest

from tardy.plans import update_log
from tardy.sources import update_log as ul


def exact_updates(spark, tables):
    log = ul.read_update_log(spark, f"{tables}/stop_update_log.parquet")
    return ul.with_delays(ul.update_records(log)).select(
        "stopId", "ts", "arrival_delay").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = [r for r in exact_updates(spark, tables) if r.stopId is not None]
    n = len(rows)
    freq = Counter(r.stopId for r in rows)
    got = {r.stopId: (r.est_records, r.share) for r in update_log.heavy_hitter_stops(spark, tables).collect()}
    assert {s for s, f in freq.items() if f >= 0.01 * n} <= set(got)
    assert not any(freq[s] < 0.005 * n for s in got)
    for s, (est, share) in got.items():
        assert abs(est - freq[s]) <= 0.001 * n and math.isclose(share, est / n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentile_ranks_within_one_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    per_stop = defaultdict(list)
    for r in exact_updates(spark, tables):
        if r.stopId is not None and r.arrival_delay is not None:
            per_stop[r.stopId].append(r.arrival_delay)
    got = {r.stopId: r for r in update_log.stop_delay_percentiles(spark, tables).collect()}
    assert set(got) == set(per_stop)
    for stop, values in per_stop.items():
        values.sort()
        n = len(values)
        row = got[stop]
        assert row.n_arrivals == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.5, row.p50_arrival_delay), (0.9, row.p90_arrival_delay)):
            exact_rank = next(i for i in range(n) if i + 1 >= q * n)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (stop, q, v)
            assert min(abs(i - exact_rank) for i in ranks) <= tol, (stop, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_stops_within_tolerance(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    log = ul.read_update_log(spark, f"{tables}/stop_update_log.parquet")
    recs = ul.update_records(log).select("stopId", "ts").collect()
    per_window = defaultdict(list)
    for r in recs:
        start = r.ts.replace(second=r.ts.second - r.ts.second % 30, microsecond=0)
        per_window[start].append(r.stopId)
    got = {r.window_start: r for r in update_log.distinct_stops_approx(spark, tables).collect()}
    assert set(got) == set(per_window)
    for w, ids in per_window.items():
        true = len({i for i in ids if i is not None})
        assert got[w].n_records == len(ids)
        assert abs(got[w].approx_stops - true) <= (2 if true < 40 else 0.05 * true)
