"""Physical-plan properties that keep the jobs fast at scale."""

import json
import random

from tardy.operators.latest import latest_per_stop
from tardy.plans import trips, update_log
from tardy.schemas import UPDATE_LOG_SCHEMA
from tardy.sources import frames as fr
from tardy.sources import registry as reg
from tardy.sources import snapshots as snap
from tardy.sources import update_log as ul


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, data_root):
    tables = f"{data_root}/sf0.01"
    log = ul.read_update_log(spark, f"{tables}/stop_update_log.parquet")
    plan = physical(update_log.compute_stop_delays(
        log, reg.read_registry_table(spark, f"{tables}/transit_stops.parquet")))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "BroadcastHashJoin" in plan
    assert plan.count("from_json") == 1
    assert "ReadSchema: struct<ts:timestamp,value:string>" in plan
    for python_op in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert python_op not in plan
    assert "partial_sum" in plan


def test_serving_parses_each_payload_once(spark, data_root):
    frames = fr.read_frames(spark, f"{data_root}/sf0.01/delay_frames.parquet")
    plan = physical(latest_per_stop(fr.unpack_frames(frames)))
    assert plan.count("from_json(ArrayType") == 1
    assert plan.count("from_json(StructField(stopId") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_change_log_shuffles_trips_once(spark, tmp_path):
    spark.createDataFrame([], snap.DECODED_DDL + ", feed_ts TIMESTAMP").write.parquet(str(tmp_path / "decoded"))
    plan = physical(trips.delay_changes(spark.read.parquet(str(tmp_path / "decoded"))))
    with_id, _, without_id = plan.partition("\n   +- ")  # the two sides of the union
    assert with_id.count("Exchange hashpartitioning") == 1, plan
    # updates that may share a call are combined before any shuffle
    assert without_id.rindex("Exchange hashpartitioning") < without_id.index("partial_max_by"), plan


def python_delay(event):
    """Independent statement of the delay rule for one parsed arrival member."""
    if not isinstance(event, dict):
        return None
    d = event.get("delay")
    if d is None:
        return 0
    if isinstance(d, bool):
        return None
    if isinstance(d, int):
        return d if -2**31 <= d < 2**31 else None
    if isinstance(d, str):
        t = d[1:] if d.startswith("-") else d
        if t.isascii() and t.isdigit():
            v = int(d)
            return v if -2**31 <= v < 2**31 else None
    return None


def test_delay_rule_on_random_events(spark, tmp_path):
    rng = random.Random(7)
    choices = [
        lambda: rng.randint(-5000, 5000), lambda: rng.randint(-2**40, 2**40),
        lambda: str(rng.randint(-999, 999)), lambda: rng.choice([2**31 - 1, -2**31, 2**31, -2**31 - 1]),
        lambda: rng.random() * 100, lambda: None, lambda: rng.choice(["", "x1", "1.0", " 5", "+5", "--3"]),
        lambda: {"a": 1}, lambda: [1], lambda: rng.choice([True, False]),
    ]
    rows, events = [], []
    for i in range(3000):
        kind = rng.random()
        if kind < 0.1:
            event = None                      # no arrival member
        elif kind < 0.15:
            event = rng.choice([5, "text", [1], True])   # not an object
        elif kind < 0.25:
            event = {"time": str(rng.randint(0, 2**40))}
        elif kind < 0.3:
            # nested objects: a delay inside another member does not count
            event = rng.choice([{"x": {"delay": 5}}, {"delay": {"delay": 5}}, {"x": {"a": 1}, "delay": 7},
                                {"delay": "{", "time": "1"}, {"note": 'say "delay":5', "delay": -2}])
        else:
            event = {"delay": rng.choice(choices)(), "uncertainty": rng.randint(0, 60)}
        record = {"stopId": f"S{i % 17}"}
        if event is not None or rng.random() < 0.5:
            record["arrival"] = event
        events.append(record.get("arrival"))
        rows.append((0, i, None, json.dumps(record)))
    spark.createDataFrame(rows, UPDATE_LOG_SCHEMA).write.parquet(str(tmp_path / "stop_update_log.parquet"))
    got = {r.log_offset: r.arrival_delay for r in update_log.delay_extract(spark, str(tmp_path)).collect()}
    mismatches = [(events[i], got[i], python_delay(events[i])) for i in range(len(rows))
                  if got[i] != python_delay(events[i])]
    assert not mismatches, mismatches[:5]


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    tables = f"{data_root}/sf0.001"

    def snapshot():
        logs = sorted(r.value for r in update_log.stop_delays_json(spark, tables).collect())
        from tardy.plans import serving
        latest = sorted((r.stopId, r.window_start)
                        for r in serving.latest_stops(spark, tables)
                        .selectExpr("stopId", "cast(unix_micros(window_start) as string) as window_start")
                        .collect())
        return logs, latest

    before = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_results_do_not_depend_on_row_order_or_files(spark, data_root, tmp_path):
    import shutil

    from pyspark.sql import functions as F

    from tardy.plans import serving

    from .compare import spark_rows

    tables = f"{data_root}/odd"
    shuffled = tmp_path / "shuffled"
    shuffled.mkdir()
    for name in ("stop_update_log", "delay_frames"):
        (spark.read.parquet(f"{tables}/{name}.parquet").orderBy(F.rand(11)).repartition(5)
         .write.parquet(str(shuffled / f"{name}.parquet")))
    shutil.copy(f"{tables}/transit_stops.parquet", shuffled / "transit_stops.parquet")
    assert spark_rows(update_log.stop_delays(spark, str(shuffled))) == spark_rows(
        update_log.stop_delays(spark, tables))
    assert spark_rows(serving.latest_stops(spark, str(shuffled))) == spark_rows(
        serving.latest_stops(spark, tables))
    assert spark_rows(serving.keyed_upsert(spark, str(shuffled))) == spark_rows(
        serving.keyed_upsert(spark, tables))
