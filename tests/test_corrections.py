"""Results that late records correct: expected rows, increments against one run, and a scan of the log."""

import datetime as dt
from collections import defaultdict

import pytest

from tardy.plans import update_log
from tardy.schemas import UPDATE_LOG_SCHEMA
from tardy.sources import update_log as ul
from tardy.streaming import corrections
from tardy.streaming.common import file_stream, run_until_done

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
FIRST = T0.replace(tzinfo=None)


def run(spark, folder, increments):
    for number, rows in enumerate(increments):
        records = [(p, o, T0 + dt.timedelta(seconds=s), '{"stopId":"%s","arrival":{"delay":%d}}' % (stop, delay))
                   for p, o, s, stop, delay in rows]
        spark.createDataFrame(records, UPDATE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        run_until_done(corrections.start_late_corrections(
            spark, file_stream(spark, f"{folder}/log", UPDATE_LOG_SCHEMA), f"{folder}/out", f"{folder}/checkpoint"))
    means = corrections.corrected_means(corrections.read_sums(spark, f"{folder}/out"))
    return sorted(tuple(r) for r in corrections.only_corrections(means).collect())


def test_increments_change_nothing(spark, tmp_path):
    rows = [(0, 0, 0, "A", 10), (0, 1, 5, "B", 7), (0, 2, 50, "C", 1),
            (0, 3, 1, "A", 21), (0, 4, 2, "B", 7), (0, 5, 3, "D", 4),  # late: A changes, B does not, D is new
            (1, 0, 4, "A", 100), (0, 6, 31, "C", 5), (0, 7, 2, "A", 30)]
    want = [("A", FIRST, None, 55.0, None, 40.0, 2), ("D", FIRST, None, None, None, 4.0, 1)]
    assert run(spark, f"{tmp_path}/once", [rows]) == want
    assert run(spark, f"{tmp_path}/cut", [rows[:3], rows[3:5], rows[5:8], rows[8:]]) == want
    results = {r.stopId: r.avg_arrival_delay for r in corrections.read_results(spark, f"{tmp_path}/cut/out")
               .where("window_start = '2024-01-01 00:00:00'").collect()}
    assert results == {"A": 40.0, "B": 7.0, "D": 4.0}
    changes = spark.read.parquet(f"{tmp_path}/cut/out/changes").orderBy("batch_id", "stopId").collect()
    assert [(r.batch_id, r.stopId, r.first_arrival_delay, r.corrected_arrival_delay) for r in changes] == [
        (1, "A", 10.0, 15.0), (2, "D", None, 4.0), (3, "A", 43.0, 40.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_log_by_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    log = ul.read_update_log(spark, f"{tables}/stop_update_log.parquet")
    delays = {(r.topic_partition, r.log_offset): r for r in update_log.delay_extract(spark, tables).collect()}
    stops = {(r.topic_partition, r.log_offset): r.stopId for r in ul.update_records(log).collect()}
    windows, newest = defaultdict(list), {}
    rows = log.select("topic_partition", "log_offset", "ts").collect()
    for partition, offset, ts in sorted(rows):
        start = ts.replace(second=ts.second // 30 * 30, microsecond=0)
        late = newest.get(partition, dt.datetime.min) >= start + dt.timedelta(seconds=50)
        newest[partition] = max(ts, newest.get(partition, ts))
        if stops.get((partition, offset)) is not None:
            windows[stops[partition, offset], start].append((late, delays[partition, offset]))

    def mean(values):
        values = [v for v in values if v is not None]
        return float(int(sum(values) / len(values))) if values else None

    want = set()
    for key, records in windows.items():
        first, corrected = ([mean(getattr(r, f"{e}_delay") for late, r in records if every or not late)
                             for e in ("departure", "arrival")] for every in (False, True))
        n_late = sum(late for late, _ in records)
        if first != corrected or n_late == len(records):
            want.add((*key, *first, *corrected, n_late))
    got = corrections.late_corrections(spark, tables).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0
