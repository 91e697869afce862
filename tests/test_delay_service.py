"""From the update log to the leaderboard, without frames made by hand."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tardy import cli
from tardy.plans import update_log
from tardy.schemas import FRAMES_SCHEMA, UPDATE_LOG_SCHEMA
from tardy.sources import update_log as ul
from tardy.sources.frames import unpack_frames
from tardy.streaming import delay_service
from tardy.streaming.common import file_stream, run_until_done
from tardy.streaming.update_log_streams import stream_late_records

T0 = dt.datetime(2026, 3, 2, 7, tzinfo=dt.timezone.utc)
REGISTRY = ("stop_id string, stop_name string, stop_lat string, stop_lon string, stop_desc string, "
            "location_type string, parent_station string, wheelchair_boarding string, stop_timezone string, "
            "vehicle_type string, platform_code string")


def at(seconds):
    return (T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def records(*rows):
    """Log rows of (offset, seconds after T0, stop, arrival delay or None for no arrival)."""
    return [(0, offset, T0 + dt.timedelta(seconds=s),
             '{"stopId":"%s"%s}' % (stop, "" if delay is None else ',"arrival":{"delay":%d}' % delay))
            for offset, s, stop, delay in rows]


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("registry") / "stops.parquet")
    stops = [(s, f"Stop {s}", "59.9", "10.7", None, "0", None, None, None, "3", None) for s in "ABC"]
    spark.createDataFrame(stops, REGISTRY).write.parquet(path)
    return path


def test_service_keeps_the_board_over_restarts(spark, registry, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")

    def run(*rows):
        if rows:
            spark.createDataFrame(records(*rows), UPDATE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        running, state = delay_service.start_delay_service(
            spark, file_stream(spark, log, UPDATE_LOG_SCHEMA), registry, out, str(tmp_path / "checkpoint"), zoom=5)
        for query in running:
            run_until_done(query)
        return {(r.stopId, r.window_start, r.avg_arrival_delay, r.top_rank)
                for r in delay_service.delay_board(state).collect()}

    first = run((0, 0, "A", 60), (1, 5, "B", 90), (2, 10, "X", 999), (3, 60, "A", 5))
    assert first == {("A", at(0), 60.0, 2), ("B", at(0), 90.0, 1)}
    assert run() == first
    # Window 60 closes; the record of second 7 comes too late for the first window.
    assert run((4, 65, "C", None), (5, 7, "B", 5000), (6, 130, "A", 1)) == {
        ("A", at(60), 5.0, 2), ("B", at(0), 90.0, 1), ("C", at(60), None, 3)}
    assert delay_service.late_record_count(spark, out) == 1
    assert spark.read.text(f"{out}/result_log").count() == 4
    with pytest.raises(ValueError, match="another checkpoint"):
        delay_service.start_delay_service(spark, file_stream(spark, log, UPDATE_LOG_SCHEMA), registry, out,
                                          str(tmp_path / "new"))


def test_board_holds_the_latest_closed_window(spark, data_root):
    tables = f"{data_root}/sf0.001"
    newest = spark.read.parquet(f"{tables}/stop_update_log.parquet").agg(F.max("ts")).first()[0]
    latest = {}
    for r in update_log.stop_delays(spark, tables).collect():
        if r.window_end <= newest - dt.timedelta(seconds=20):
            latest[r.stopId] = max(latest.get(r.stopId, (dt.datetime.min, None)), (r.window_start, r.avg_arrival_delay),
                                   key=lambda w: w[0])
    top = sorted(latest, key=lambda s: (-(latest[s][1] or 0), s))[:10]
    board = delay_service.live_delay_board(spark, tables).collect()
    assert {r.stopId: (r.window_start, r.avg_arrival_delay) for r in board} == latest and len(board) == len(latest)
    assert [r.stopId for r in sorted((r for r in board if r.top_rank), key=lambda r: r.top_rank)] == top


@pytest.mark.parametrize("streamed", [False, True])
def test_results_of_the_delay_job_can_be_served(spark, registry, tmp_path, streamed):
    log, out = str(tmp_path / "log"), str(tmp_path / "delays")
    spark.createDataFrame(records((0, 0, "A", 60), (1, 5, "B", 90), (2, 31, "A", 120), (3, 90, "C", 1)),
                          UPDATE_LOG_SCHEMA).coalesce(1).write.parquet(log)
    stream = ["--stream", "--once", "--checkpoint", str(tmp_path / "c1")] if streamed else []
    cli.main(["delays", "--log", log, "--registry", registry, "--out", out, *stream])
    cli.main(["serve", "--results", f"{out}/result_log", "--out", str(tmp_path / "serving"),
              "--checkpoint", str(tmp_path / "c2"), "--zoom", "4", "--max-intensity", "100"])
    board = spark.read.parquet(str(tmp_path / "serving/reports/leaderboard"))
    assert [(r.stopId, r.delay_text) for r in board.orderBy("rank").collect()][:2] == [("A", "2 minutes"),
                                                                                       ("B", "2 minutes")]
    cells = spark.read.parquet(str(tmp_path / "serving/reports/heat_grid")).collect()
    assert [(r.cell_x, r.intensity) for r in cells] == [(135, 1.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_records_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    log = ul.read_update_log(spark, f"{tables}/stop_update_log.parquet")
    valid = {(r.topic_partition, r.log_offset) for r in ul.update_records(log).collect()}
    partitions = defaultdict(list)
    for r in log.select("topic_partition", "log_offset", "ts").collect():
        partitions[r.topic_partition].append((r.log_offset, r.ts))
    late = []
    for partition, rows in partitions.items():
        newest = dt.datetime.min
        for offset, ts in sorted(rows):
            end = ts.replace(second=ts.second // 30 * 30, microsecond=0) + dt.timedelta(seconds=30)
            if newest >= end + dt.timedelta(seconds=20) and (partition, offset) in valid:
                late.append((partition, offset, newest))
            newest = max(newest, ts)
    got = stream_late_records(spark, tables).collect()
    assert sorted((r.topic_partition, r.log_offset, r.prior_max_ts) for r in got) == sorted(late) != []


def test_a_bad_average_costs_only_the_average(spark):
    message = r'{\"stopId\":\"A\",\"avg_arrival_delay\":\"x\",\"avg_departure_delay\":7.5}'
    frames = spark.createDataFrame([(1, T0, '[{"offset":1,"message":"%s"}]' % message)], FRAMES_SCHEMA)
    assert [(r.stopId, r.avg_arrival_delay, r.avg_departure_delay) for r in unpack_frames(frames).collect()] == [
        ("A", None, 7.5)]
