"""Continuous jobs: equal to batch after one increment, exact across restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tardy.plans import feed as feed_plans
from tardy.plans import serving, update_log
from tardy.schemas import FRAMES_SCHEMA, UPDATE_LOG_SCHEMA
from tardy.sources import update_log as ul
from tardy.streaming import ingest_stream, serving_stream
from tardy.streaming import update_log_streams as uls
from tardy.streaming.common import file_stream, run_until_done

from .compare import spark_rows


def closed(df, tables, spark):
    mx = spark.read.parquet(f"{tables}/stop_update_log.parquet").agg(F.max("ts")).first()[0]
    return df.where(F.col("window_end") <= F.lit(mx - dt.timedelta(seconds=20)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_increment_equals_batch(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert spark_rows(uls.stop_delays_stream(spark, tables)) == spark_rows(
        closed(update_log.stop_delays(spark, tables), tables, spark))
    assert spark_rows(uls.stream_window_means(spark, tables)) == spark_rows(
        closed(update_log.window_means_truncated(spark, tables), tables, spark))
    assert spark_rows(uls.stream_update_quarantine(spark, tables)) == spark_rows(
        update_log.update_quarantine(spark, tables))
    approx = uls.stream_distinct_stops_approx(spark, tables)
    exact = closed(ul.update_records(ul.read_update_log(spark, f"{tables}/stop_update_log.parquet"))
                   .groupBy(F.window("ts", "30 seconds").alias("w"))
                   .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("stopId").alias("d"))
                   .select(F.col("w.end").alias("window_end"), "n", "d"), tables, spark)
    joined = approx.join(exact, "window_end").collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        assert r.n_records == r.n
        assert abs(r.approx_stops - r.d) <= max(2 if r.d < 40 else 0, 0.05 * r.d)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_serving_streams_equal_batch(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    pairs = [(serving_stream.latest_stops_stream, serving.latest_stops),
             (serving_stream.stream_keyed_upsert, serving.keyed_upsert),
             (serving_stream.stream_leaderboard, serving.leaderboard),
             (serving_stream.stream_heat_grid, serving.heat_grid),
             (serving_stream.stream_coverage, serving.coverage),
             (serving_stream.stream_result_history, serving.result_history)]
    for streamed, batch in pairs:
        assert spark_rows(streamed(spark, tables)) == spark_rows(batch(spark, tables)), streamed.__name__


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def forget_last_commit(checkpoint):
    """Drop the last commit entry, as if the job died before committing that batch."""
    last = max(int(c) for c in os.listdir(f"{checkpoint}/commits") if c.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def write_increments(spark, folder, increments, schema, first=0, start_mtime=1_700_000_000):
    """One Parquet file per increment, with increasing modification times."""
    import tempfile
    stage = tempfile.mkdtemp(prefix="run-stage-")
    for i, rows in enumerate(increments, start=first):
        path = f"{stage}/part-{i:04d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.rename(f"{path}/{f}", f"{folder}/inc-{i:04d}.parquet")
                os.utime(f"{folder}/inc-{i:04d}.parquet", (start_mtime + i, start_mtime + i))


def test_watermark_sequence_and_late_records(spark, tmp_path):
    def rec(offset, seconds, delay):
        return (0, offset, T0 + dt.timedelta(seconds=seconds),
                '{"stopId": "A", "arrival": {"delay": %d}}' % delay)
    increments = [[rec(0, 0, 10), rec(1, 15, 21)], [rec(2, 45, 5)], [rec(3, 20, 2)], [rec(4, 50, 7)],
                  [rec(5, 25, 1000)], [rec(6, 26, 2000)], [rec(7, 200, 0)]]
    src = tmp_path / "log"
    src.mkdir()
    write_increments(spark, str(src), increments, UPDATE_LOG_SCHEMA)

    def stream():
        return file_stream(spark, str(src), UPDATE_LOG_SCHEMA, glob="inc-*.parquet",
                           max_files_per_trigger=1)
    q = uls.start_parquet_append(uls.window_means_stream_frame(stream()), str(tmp_path / "means"),
                            str(tmp_path / "ck1"), None)
    run_until_done(q)
    got = {(r.window_start, r.avg_arrival_delay, r.update_count)
           for r in spark.read.parquet(str(tmp_path / "means")).collect()}
    assert got == {(T0.replace(tzinfo=None), 258.0, 4),
                   (T0.replace(tzinfo=None) + dt.timedelta(seconds=30), 6.0, 2)}
    q = uls.start_late_record_stream(spark, stream(), str(tmp_path / "late"), str(tmp_path / "ck2"))
    run_until_done(q)
    late = spark.read.parquet(str(tmp_path / "late" / "late")).collect()
    # Both arrive after the record of second 50; the means above still hold the first,
    # read in the increment in which that record closes the window.
    assert {(r.log_offset, r.batch_id, r.prior_max_ts) for r in late} == {
        (o, o - 1, T0.replace(tzinfo=None) + dt.timedelta(seconds=50)) for o in (5, 6)}


def frame_row(frame_id, seconds, results):
    import json
    payload = json.dumps([{"offset": o, "message": json.dumps(m)} for o, m in results])
    return (frame_id, T0 + dt.timedelta(seconds=seconds), payload)


def msg(stop, window_s, arrival, name="n"):
    ws = (T0 + dt.timedelta(seconds=window_s)).strftime("%Y-%m-%d %H:%M:%S")
    we = (T0 + dt.timedelta(seconds=window_s + 30)).strftime("%Y-%m-%d %H:%M:%S")
    return {"stopId": stop, "stop_name": name, "stop_lat": "59.9", "stop_lon": "10.7",
            "location_type": "0", "vehicle_type": "3", "avg_departure_delay": None,
            "avg_arrival_delay": arrival, "window_start": ws, "window_end": we}


def test_serving_stream_restart_and_replay(spark, tmp_path):
    frames = [
        frame_row(1, 60, [(0, msg("A", 0, 10.0)), (1, msg("B", 0, 20.0))]),
        frame_row(2, 90, [(2, msg("A", 0, 11.0)), (3, msg("A", 30, 12.0)), (4, msg("C", 30, None))]),
        frame_row(3, 120, [(5, msg("B", 60, -3.0)), (6, msg("B", 30, 99.0))]),
        frame_row(4, 150, [(2, msg("A", 0, 11.0)), (3, msg("A", 30, 12.0)), (4, msg("C", 30, None))]),
        frame_row(5, 180, []),
    ]
    src = tmp_path / "frames"
    src.mkdir()
    write_increments(spark, str(src), [[f] for f in frames[:3]], FRAMES_SCHEMA)
    out, ck = str(tmp_path / "state"), str(tmp_path / "ck")

    def run():
        stream = file_stream(spark, str(src), FRAMES_SCHEMA, glob="inc-*.parquet",
                             max_files_per_trigger=1)
        q, state = serving_stream.start_serving_stream(spark, stream, out, ck)
        run_until_done(q)
        return state
    run()
    write_increments(spark, str(src), [[f] for f in frames[3:]], FRAMES_SCHEMA, first=3)
    state = run()
    # Force a replay of the last batch, as after a crash before its commit.
    forget_last_commit(ck)
    state = run()

    table = tmp_path / "all"
    spark.createDataFrame(frames, FRAMES_SCHEMA).write.parquet(str(table / "delay_frames.parquet"))
    assert spark_rows(state.latest_table()) == spark_rows(serving.latest_stops(spark, str(table)))
    assert spark_rows(state.upsert_table()) == spark_rows(serving.keyed_upsert(spark, str(table)))
    assert spark_rows(state.history_table()) == spark_rows(serving.result_history(spark, str(table)))
    assert spark_rows(state.report("leaderboard")) == spark_rows(serving.leaderboard(spark, str(table)))
    upsert = {r.stopId: r.avg_arrival_delay for r in state.upsert_table().collect()}
    # Frame 3 lists B twice: its first row wins although its window is newer only by order.
    assert upsert == {"A": 11.0, "B": -3.0, "C": None}
    latest = {r.stopId: r.avg_arrival_delay for r in state.latest_table().collect()}
    assert latest == {"A": 12.0, "B": -3.0, "C": None}


def test_ingest_stream_restart_without_loss_or_repeats(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    snaps = spark.read.parquet(f"{tables}/feed_snapshots.parquet").orderBy("modificationTime").collect()
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(rows):
        for r in rows:
            name = landing / r.path.replace("/", "_")
            name.write_bytes(bytes(r.content))
            t = r.modificationTime.timestamp()
            os.utime(name, (t, t))
    half = len(snaps) // 2
    land(snaps[:half])
    log_path, q_path, ck = str(tmp_path / "log"), str(tmp_path / "quarantine"), str(tmp_path / "ck")

    def run():
        stream = ingest_stream.landed_snapshot_stream(spark, str(landing), max_files_per_trigger=1)
        run_until_done(ingest_stream.start_ingest_stream(stream, log_path, q_path, ck))
    run()
    land(snaps[half:])
    run()
    forget_last_commit(ck)
    run()
    got = spark.read.parquet(log_path).select(
        F.regexp_replace("path", "^.*/", "").alias("file"), "ts", "value")
    want = feed_plans.snapshot_ingest(spark, tables).select(
        F.regexp_replace("path", "/", "_").alias("file"), "ts", "value")
    assert spark_rows(got, json_cols=("value",)) == spark_rows(want, json_cols=("value",))
