"""Stops that fall silent, against expected rows and a scan of the whole log."""

import datetime as dt

import pytest

from tardy.schemas import UPDATE_LOG_SCHEMA
from tardy.sources import update_log as ul
from tardy.streaming.common import file_stream, run_until_done
from tardy.streaming.silence import silent_stop_alerts, start_silent_stop_alerts

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_one_alert_for_each_silence_across_restarts(spark, tmp_path):
    source = str(tmp_path / "log")

    def run(*records):
        rows = [(0, 0, T0 + dt.timedelta(seconds=s), value if "{" in value else '{"stopId":"%s"}' % value)
                for s, value in records]
        spark.createDataFrame(rows, UPDATE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_until_done(start_silent_stop_alerts(file_stream(spark, source, UPDATE_LOG_SCHEMA),
                                                str(tmp_path / "alerts"), str(tmp_path / "checkpoint")))
        return sorted((r.stopId, int((r.silent_since - T0.replace(tzinfo=None)).total_seconds()))
                      for r in spark.read.parquet(str(tmp_path / "alerts")).collect())

    # A reports again exactly 90 s later; B does 91 s later; "broken" text only moves event time.
    assert run((0, "A"), (0, "B"), (0, "B"), (90, "A"), (91, "B")) == []
    assert run((109, "{broken")) == []
    assert run((110, "{broken")) == [("B", 0)]
    assert run((200, "B"), (199, '{"stopId":7}')) == [("A", 90), ("B", 0)]
    assert run((400, "B")) == [("A", 90), ("B", 0), ("B", 91), ("B", 200)]
    assert run((401, "B")) == [("A", 90), ("B", 0), ("B", 91), ("B", 200)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_log_by_brute_force(spark, data_root, folder):
    log = ul.read_update_log(spark, f"{data_root}/{folder}/stop_update_log.parquet")
    newest = log.agg({"ts": "max"}).first()[0]
    times = {}
    for r in ul.update_records(log).where("stopId IS NOT NULL").select("stopId", "ts").distinct().collect():
        times.setdefault(r.stopId, []).append(r.ts)
    want = set()
    for stop, seen in times.items():
        seen.sort()
        for ts, following in zip(seen, [*seen[1:], None]):
            if (following is None or following - ts > dt.timedelta(seconds=90)) and ts + dt.timedelta(seconds=110) <= newest:
                want.add((stop, ts))
    rows = silent_stop_alerts(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) > 0
