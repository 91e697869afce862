"""Added reports, checked against brute-force computations in pandas."""

import pandas as pd
import pytest

from tardy.plans import feed, serving


def _pd(df):
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stop_delay_trend_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    res = _pd(serving._results(spark, tables))
    res = res[res.stopId.notna() & res.window_start.notna()]
    res = res.sort_values(["offset", "frame_id", "position"])
    first = res.groupby(["stopId", "window_start"], as_index=False).head(1)
    want = {}
    for stop, g in first.sort_values("window_start").groupby("stopId"):
        vals = list(g.avg_arrival_delay)
        for i, (ws, v) in enumerate(zip(g.window_start, vals)):
            frame = [x for x in vals[max(0, i - 9):i + 1] if x is not None and not pd.isna(x)]
            mean = sum(frame) / len(frame) if frame else None
            want[(stop, ws)] = (None if mean is None else round(mean, 6), min(i + 1, 10))
    got = {(r.stopId, r.window_start): (None if r.rolling_mean_arrival_delay is None
                                        else round(r.rolling_mean_arrival_delay, 6), r.rolling_windows)
           for r in serving.stop_delay_trend(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_route_leaderboard_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rw = _pd(feed.route_window_delays(spark, tables))
    rw = rw[rw.route_id.notna() & rw.avg_arrival_delay.notna()]
    latest = rw.sort_values("window_start").groupby("route_id").tail(1)
    latest = latest.sort_values(["avg_arrival_delay", "route_id"], ascending=[False, True]).head(10)
    want = [(i + 1, r.route_id, r.avg_arrival_delay) for i, r in enumerate(latest.itertuples())]
    got = [(r.rank, r.route_id, r.avg_arrival_delay)
           for r in feed.route_leaderboard(spark, tables).orderBy("rank").collect()]
    assert got == want and len(got) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trip_delay_profile_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    upd = _pd(feed.stop_time_updates(spark, tables))
    upd = upd[upd.arrival_delay.notna()].sort_values("update_index")
    want = {}
    for (path, ent), g in upd.groupby(["path", "entity_index"]):
        first, last = g.iloc[0], g.iloc[-1]
        want[(path, ent)] = (len(g), first.stop_id, int(first.arrival_delay), last.stop_id,
                             int(last.arrival_delay), int(last.arrival_delay - first.arrival_delay))
    got = {(r.path, r.entity_index): (r.n_with_arrival, r.first_stop_id, r.first_arrival_delay,
                                      r.last_stop_id, r.last_arrival_delay, r.delay_growth)
           for r in feed.trip_delay_profile(spark, tables).collect()}
    assert got == want and len(got) > 0
