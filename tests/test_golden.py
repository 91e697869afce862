"""Hand-sized fixture through the whole path: update log -> stop delays -> frames -> views."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tardy.functions.labels import delay_in_words, vehicle_label
from tardy.plans import serving, update_log
from tardy.schemas import FRAMES_SCHEMA, UPDATE_LOG_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

REGISTRY = [
    ("stop_id", "stop_name", "stop_lat", "stop_lon", "stop_desc", "location_type", "parent_station",
     "wheelchair_boarding", "stop_timezone", "vehicle_type", "platform_code"),
    ("A", "Harbour", "59.9100", "10.7500", "", "0", "", "1", "", "4", ""),
    ("B", 'Market, "east"', "59.9200", "10.7600", "", "0", "", "", "", "3", "2"),
    ("C", "Ås", "60.3900", "5.3200", "", "1", "", "", "", "700", ""),
    ("D", "Depot", "63.4300", "10.3900", "", "0", "", "", "", "", ""),
    ("E", "Unserved", "58.9700", "5.7300", "", "0", "", "", "", "2", ""),
]

LOG = [  # (seconds after T0, value)
    (0, '{"stopId":"A","arrival":{"delay":10},"departure":{"delay":20}}'),
    (15, '{"stopId":"A","arrival":{"delay":21},"departure":{"time":"1704067300"}}'),
    (0, '{"stopId":"B","arrival":{"delay":-3}}'),
    (15, '{"stopId":"B","arrival":{"delay":-4}}'),
    (29, '{"stopId":"C","departure":{"delay":120}}'),
    (30, '{"stopId":"A","arrival":{"delay":600},"departure":{"delay":630}}'),
    (30, '{"stopId":"D","arrival":{"delay":90}}'),
    (30, '{"stopId":"D","arrival":{"delay":90}}'),
    (45, '{"stopId":"D","arrival":{"delay":0},"scheduleRelationship":"SKIPPED"}'),
    (0, '{"stopId":"Z","arrival":{"delay":999}}'),
    (0, '{"stopSequence":4,"arrival":{"delay":999}}'),
    (10, '{"stopId":"A","arrival":{"del'),
    (10, '{"stopId":"A","arrival":{"delay":5}} trailing'),
    (20, '{"stopId":12,"arrival":{"delay":7}}'),
    (20, '{"stopId":"12","arrival":{"delay":9}}'),
    (10, '[{"stopId":"A","arrival":{"delay":5}}]'),
]


def utc(seconds):
    return (T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    spark.createDataFrame(REGISTRY[1:], REGISTRY[0]).union(
        spark.createDataFrame(REGISTRY[:1], REGISTRY[0])).write.parquet(
        str(folder / "transit_stops.parquet"))
    rows = [(1, i, T0 + dt.timedelta(seconds=s), v) for i, (s, v) in enumerate(LOG)]
    spark.createDataFrame(rows, UPDATE_LOG_SCHEMA).write.parquet(str(folder / "stop_update_log.parquet"))
    return str(folder)


def test_stop_delays(spark, tables):
    got = {(r.stopId, r.window_start): (r.avg_departure_delay, r.avg_arrival_delay, r.stop_name)
           for r in update_log.stop_delays(spark, tables).collect()}
    assert got == {("A", utc(0)): (10.0, 15.0, "Harbour"),
                   ("B", utc(0)): (None, -3.0, 'Market, "east"'),
                   ("C", utc(0)): (120.0, None, "Ås"),
                   ("A", utc(30)): (630.0, 600.0, "Harbour"),
                   ("D", utc(30)): (None, 60.0, "Depot")}
    counts = {(r.stopId, r.window_start): r.update_count
              for r in update_log.window_means_truncated(spark, tables).collect()}
    assert counts[("A", utc(0))] == 2 and counts[("D", utc(30))] == 3
    assert counts[(None, utc(0))] == 2 and counts[("Z", utc(0))] == 1
    exact = {(r.stopId, r.window_start): r.avg_arrival_delay
             for r in update_log.window_means_exact(spark, tables).collect()}
    assert exact[("A", utc(0))] == 15.5 and exact[("B", utc(0))] == -3.5
    quarantined = [r.log_offset for r in update_log.update_quarantine(spark, tables).collect()]
    assert sorted(quarantined) == [11, 12, 15]
    ids = {r.log_offset: r.stopId for r in update_log.update_records(spark, tables).collect()}
    assert ids[13] is None and ids[14] == "12" and ids[10] is None


def test_result_log_feeds_the_serving_views(spark, tables, tmp_path):
    records = [json.loads(r.value) for r in update_log.stop_delays_json(spark, tables).collect()]
    assert all(set(r) == {"stopId", "stop_name", "stop_lat", "stop_lon", "location_type",
                          "vehicle_type", "avg_departure_delay", "avg_arrival_delay",
                          "window_start", "window_end"} for r in records)
    first = sorted((r for r in records if r["window_start"] == "2024-01-01 00:00:00"), key=lambda r: r["stopId"])
    second = sorted((r for r in records if r["window_start"] == "2024-01-01 00:00:30"), key=lambda r: r["stopId"])
    assert [r["avg_departure_delay"] for r in first] == [10.0, None, 120.0]
    frames, offset = [], 0
    for i, batch in enumerate([first, second]):
        payload = []
        for r in batch:
            payload.append({"offset": offset, "message": json.dumps(r)})
            offset += 1
        frames.append((i + 1, T0 + dt.timedelta(seconds=60 + 30 * i), json.dumps(payload)))
    frames.append((3, T0 + dt.timedelta(seconds=120), "[]"))
    spark.createDataFrame(frames, FRAMES_SCHEMA).write.parquet(str(tmp_path / "delay_frames.parquet"))
    t = str(tmp_path)

    board = [(r.rank, r.stopId, r.avg_arrival_delay, r.delay_text, r.vehicle)
             for r in serving.leaderboard(spark, t).orderBy("rank").collect()]
    assert board == [(1, "A", 600.0, "10 minutes", "Ferry"), (2, "D", 60.0, "a minute", "Unknown"),
                     (3, "C", None, "a few seconds", "Unknown"), (4, "B", -3.0, "a few seconds", "Bus")]
    weights = {r.stopId: r.weight for r in serving.heat_points(spark, t).collect()}
    assert weights == {"A": 601.0, "D": 61.0, "C": 1.0, "B": -2.0}
    cov = serving.coverage(spark, t).first()
    assert (cov.n_stops, cov.oldest_window_start, cov.oldest_window_end) == (4, utc(0), utc(30))
    grid = {(r.cell_x, r.cell_y): (r.n_stops, r.weight, round(r.intensity, 6))
            for r in serving.heat_grid(spark, t).collect()}
    assert grid == {(527, 295): (1, 1.0, 0.001), (541, 276): (1, 61.0, 0.061),
                    (542, 297): (2, 599.0, 0.599)}


def test_delay_extraction_rules(spark, tmp_path):
    arrivals = ['{"delay":7}', '{"delay":-7}', "{}", '{"time":"1"}', '{"delay":null}', None,
                '{"delay":"x"}', '{"delay":1.5}', '{"delay":3000000000}', '{"delay":"12"}',
                '{"delay":{"a":1}}', '{"delay":true}', "5", '"text"', "null",
                r'"{\"delay\":5}"', r'"\u007b\"delay\":5}"', r'{"delay":6,"note":"{"}', r'{"delay":"5\n","x":{}}', "[1]"]
    want = [7, -7, 0, 0, 0, None, None, None, None, 12, None, None, None, None, None, None, None, 6, None, None]
    rows = []
    for i, a in enumerate(arrivals):
        value = '{"stopId":"A"}' if a is None else '{"stopId":"A","arrival":%s}' % a
        rows.append((0, i, T0, value))
    spark.createDataFrame(rows, UPDATE_LOG_SCHEMA).write.parquet(str(tmp_path / "stop_update_log.parquet"))
    got = {r.log_offset: r.arrival_delay for r in update_log.delay_extract(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(arrivals))] == want


@pytest.mark.parametrize("seconds,words", [
    (None, "a few seconds"), (0, "a few seconds"), (44.4, "a few seconds"), (44.5, "a minute"),
    (-89, "a minute"), (90, "2 minutes"), (2669, "44 minutes"), (2670, "an hour"),
    (5369, "an hour"), (5380, "an hour"), (5399, "an hour"), (5400, "2 hours"), (3600 * 21.4, "21 hours"), (3600 * 21.5, "a day"),
    (3600 * 35.4, "a day"), (128_000, "a day"), (129_599, "a day"), (129_600, "2 days"), (86400 * 2, "2 days"), (86400 * 25, "25 days")])
def test_delay_in_words(spark, seconds, words):
    df = spark.createDataFrame([(None if seconds is None else float(seconds),)], "s double")
    assert df.select(delay_in_words(F.col("s"))).first()[0] == words


def test_vehicle_labels(spark):
    codes = ["0", "1", "2", "3", "4", " 3", "700", "", None, "03"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(vehicle_label(F.col("c"))).collect()]
    assert got == ["Tram", "Subway/metro", "Rail", "Bus", "Ferry", "Unknown", "Unknown", "Unknown",
                   "Unknown", "Unknown"]
