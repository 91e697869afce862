"""Late-record share against a brute-force scan of the log in offset order."""

import datetime as dt
from collections import defaultdict

import pytest

from tardy.plans import update_log
from tardy.sources import update_log as ul


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_share_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{tables}/stop_update_log.parquet").select(
        "topic_partition", "log_offset", "ts").collect()
    prior = {}
    by_partition = defaultdict(list)
    for r in raw:
        by_partition[r.topic_partition].append(r)
    for part, rows in by_partition.items():
        best = None
        for r in sorted(rows, key=lambda r: r.log_offset):
            prior[(part, r.log_offset)] = best
            best = r.ts if best is None else max(best, r.ts)
    valid = ul.update_records(ul.read_update_log(spark, f"{tables}/stop_update_log.parquet")).collect()
    want = defaultdict(lambda: [0, 0])
    for r in valid:
        start = r.ts.replace(second=r.ts.second - r.ts.second % 30, microsecond=0)
        end = start + dt.timedelta(seconds=30)
        p = prior[(r.topic_partition, r.log_offset)]
        want[start][0] += 1
        want[start][1] += int(p is not None and end <= p - dt.timedelta(seconds=20))
    got = {r.window_start: [r.n_records, r.n_late]
           for r in update_log.late_record_share(spark, tables).collect()}
    assert got == dict(want)
    assert any(v[1] for v in got.values())


def test_prefix_max_with_many_blocks(spark, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.001/stop_update_log.parquet")
    few = {(r.topic_partition, r.log_offset): r.prior_max_ts
           for r in update_log.with_prior_max_event_time(log, block_size=1 << 40).collect()}
    many = {(r.topic_partition, r.log_offset): r.prior_max_ts
            for r in update_log.with_prior_max_event_time(log, block_size=7).collect()}
    assert few == many
