"""Registry file reading, hourly stream closing, and stored-state jobs run twice."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tardy.plans import serving
from tardy.schemas import FRAMES_SCHEMA, UPDATE_LOG_SCHEMA
from tardy.sources import registry as reg
from tardy.streaming import update_log_streams as uls
from tardy.streaming.common import file_stream, run_until_done

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# A stops.txt as published: header line, quoted names with commas and doubled quotes,
# empty optional fields.  The names are made up for the test.
STOPS_TXT = '''stop_id,stop_name,stop_lat,stop_lon,stop_desc,location_type,parent_station,wheelchair_boarding,stop_timezone,vehicle_type,platform_code
A,Harbour,59.9100,10.7500,,0,,1,,4,
B,"Market, ""east""",59.9200,10.7600,,0,,,,3,2
C,Ås,60.3900,5.3200,,1,,,,700,
'''


def test_registry_from_stops_file(spark, tmp_path):
    path = tmp_path / "stops.txt"
    path.write_text(STOPS_TXT, encoding="utf-8")
    rows = {r.stop_id: r for r in reg.read_registry(spark, str(path)).collect()}
    assert set(rows) == {"A", "B", "C"}
    assert rows["B"].stop_name == 'Market, "east"' and rows["B"].platform_code == "2"
    assert rows["A"].stop_desc is None and rows["C"].vehicle_type == "700"


def test_hourly_stream_emits_closed_hours(spark, tmp_path):
    rows = [(0, i, T0 + dt.timedelta(minutes=25 * i), '{"stopId":"A","arrival":{"delay":%d}}' % (10 * i))
            for i in range(6)]
    src = tmp_path / "log"
    spark.createDataFrame(rows, UPDATE_LOG_SCHEMA).coalesce(1).write.parquet(str(src))
    stream = file_stream(spark, str(src), UPDATE_LOG_SCHEMA)
    q = uls.start_parquet_append(uls.hourly_stream_frame(stream), str(tmp_path / "out"),
                            str(tmp_path / "ck"), None)
    run_until_done(q)
    got = sorted((r.hour_start, r.n_records, r.mean_arrival_delay, r.min_arrival_delay,
                  r.max_arrival_delay) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    # Records at 0, 25, 50, 75, 100 and 125 minutes; max ts 125 min closes hours 0 and 1 only.
    assert got == [(T0.replace(tzinfo=None), 3, 10.0, 0, 20),
                   (T0.replace(tzinfo=None) + dt.timedelta(hours=1), 2, 35.0, 30, 40)]


def frames_table(spark, folder, frames):
    rows = [(fid, T0 + dt.timedelta(seconds=s),
             json.dumps([{"offset": o, "message": json.dumps({
                 "stopId": stop, "stop_name": "n", "stop_lat": "1", "stop_lon": "2",
                 "location_type": "0", "vehicle_type": "3", "avg_departure_delay": None,
                 "avg_arrival_delay": delay,
                 "window_start": (T0 + dt.timedelta(seconds=w)).strftime("%Y-%m-%d %H:%M:%S"),
                 "window_end": (T0 + dt.timedelta(seconds=w + 30)).strftime("%Y-%m-%d %H:%M:%S")})}
                 for o, stop, w, delay in msgs]))
            for fid, s, msgs in frames]
    path = f"{folder}/delay_frames.parquet"
    spark.createDataFrame(rows, FRAMES_SCHEMA).write.mode("overwrite").parquet(path)
    return path


def test_keyed_upsert_job_merges_into_stored_state(spark, tmp_path):
    state = str(tmp_path / "state")
    first = frames_table(spark, tmp_path / "a", [(1, 60, [(0, "A", 0, 1.0), (1, "B", 0, 2.0)])])
    serving.run_keyed_upsert_job(spark, first, state)
    second = frames_table(spark, tmp_path / "b", [(2, 90, [(2, "B", 30, 5.0), (3, "C", 30, 6.0)])])
    latest = serving.run_keyed_upsert_job(spark, second, state)
    got = {r.stopId: r.avg_arrival_delay for r in spark.read.parquet(latest).collect()}
    assert got == {"A": 1.0, "B": 5.0, "C": 6.0}
    assert latest.endswith("v=1")


def test_history_job_adds_nothing_when_rerun(spark, tmp_path):
    path = frames_table(spark, tmp_path / "a", [(1, 60, [(0, "A", 0, 1.0), (1, "B", 0, None)]),
                                                (2, 70, [(0, "A", 0, 1.0), (1, "B", 0, None)])])
    history = str(tmp_path / "history")
    serving.run_history_job(spark, path, history)
    serving.run_history_job(spark, path, history)
    rows = spark.read.parquet(history).collect()
    assert sorted((r.stopId, r.avg_arrival_delay) for r in rows) == [("A", 1.0), ("B", None)]
    assert spark.read.parquet(history).where(F.col("stopId") == "B").count() == 1
