import json
import math
from collections import defaultdict

from tardy.plans.result_log import compare_with_history, delay_baseline, stop_delay_baseline, unusual_delays


def test_baseline_matches_brute_force(spark, data_root):
    results = set()
    for row in spark.read.parquet(f"{data_root}/sf0.001/stop_delay_log.parquet").select("value").collect():
        try:
            r = json.loads(row.value)
        except ValueError:
            continue
        if isinstance(r.get("stopId"), str) and r.get("avg_arrival_delay") is not None and r.get("window_start"):
            results.add((r["stopId"], r["window_start"], float(r["avg_arrival_delay"])))
    groups = defaultdict(list)
    for stop, start, delay in results:
        groups[stop, int(start[11:13])].append(delay)
    expected = {(*key, len(d), sorted(d)[math.ceil(len(d) * 0.5) - 1], sorted(d)[math.ceil(len(d) * 9 / 10) - 1])
                for key, d in groups.items()}
    assert set(map(tuple, stop_delay_baseline(spark, f"{data_root}/sf0.001").collect())) == expected


def test_baseline_of_hand_written_records(spark):
    record = '{"stopId":"%s","window_start":"2026-03-0%d 07:00:00","avg_arrival_delay":%s}'
    values = [record % r for r in [("A", 1, 60), ("A", 1, 60), ("A", 1, 90), ("A", 2, 30), ("a", 1, 5),
                                   ("A", 3, "null"), ("A", 4, '"7"')]] + ['{"stopId":"A"', "[]", ""]
    rows = delay_baseline(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert set(map(tuple, rows)) == {("A", 7, 3, 60.0, 90.0), ("a", 7, 1, 5.0, 5.0)}


def test_current_delays_beside_their_history(spark):
    record = '{"stopId":"%s","window_start":"2026-03-%02d %02d:00:30","avg_arrival_delay":%s}'
    log = [record % r for r in [("A", 1, 7, 60), ("A", 1, 7, 60), ("A", 2, 7, 90), ("A", 3, 7, 30), ("A", 4, 7, 80),
                                ("A", 4, 8, 999), ("B", 1, 7, 5), ("a", 1, 7, 5)]]
    current = spark.sql("""SELECT * FROM VALUES ('A', TIMESTAMP '2026-03-09 07:59:30', 80D),
                           ('B', TIMESTAMP '2026-03-09 07:00:00', NULL), ('C', TIMESTAMP '2026-03-09 07:00:00', 1D),
                           ('D', NULL, 1D) AS t(stopId, window_start, avg_arrival_delay)""")
    rows = compare_with_history(current, spark.createDataFrame([(v,) for v in log], "value string")).collect()
    assert {(r.stopId, *r[3:]) for r in rows} == {("A", 4, 60.0, 0.5), ("B", 1, 5.0, None), ("C", 0, None, None),
                                                  ("D", 0, None, None)}


def test_every_current_stop_is_compared(spark, data_root):
    rows = unusual_delays(spark, f"{data_root}/sf0.001").collect()
    assert len({r.stopId for r in rows}) == len(rows) > 0
    assert any(r.n_history for r in rows)
