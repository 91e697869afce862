from datetime import datetime

from tardy.plans.forecast import delay_forecast, run_forecast_job

RECORD = '{"stopId":"%s","window_start":"2026-03-%02d %02d:00:30","avg_arrival_delay":%s}'


def log_of(spark, results, more=()):
    """A result log whose records were appended in the given order."""
    values = [RECORD % r for r in results] + list(more)
    return spark.createDataFrame([(datetime(2026, 3, 9, 0, i // 60, i % 60), v) for i, v in enumerate(values)],
                                 "ts timestamp, value string")


def forecasts(log, out):
    return {(r.stopId, r.window_start.hour): r.forecast_arrival_delay for r in run_forecast_job(log, str(out)).collect()}


def test_forecast_learns_stops_and_hours(spark, tmp_path):
    past = [(stop, day, hour, level + (300 if hour == 7 else 0))
            for stop, level in (("A", 0), ("B", 100)) for day in range(1, 7) for hour in (7, 11, 12, 13)]
    last = [("A", 7, 7, 1), ("A", 7, 12, 2), ("B", 7, 7, 3), ("B", 7, 12, 4), ("New", 7, 7, 5), ("New", 7, 3, 6)]
    odd = ['{"stopId":"A"', "[]", "", None, RECORD % ("A", 7, 9, "null"), RECORD % ("A", 7, 9, '"7"')]
    got = forecasts(log_of(spark, past + last, odd), tmp_path / "a")
    assert set(got) == {(s, h) for s, _, h, _ in last}
    for stop, level in (("A", 0), ("B", 100)):
        assert abs(got[stop, 12] - level) < 30 and abs(got[stop, 7] - got[stop, 12] - 300) < 30
    assert got["New", 3] == 100  # the median of all earlier results
    assert got["New", 7] > 350
    errors = spark.read.parquet(str(tmp_path / "a" / "errors")).first()
    assert errors.n_results == 6 and errors.forecast_error > 0 and errors.median_error > 0
    # Neither other delays on the last day nor repeated records change a forecast.
    other = [(s, d, h, 9000) for s, d, h, _ in last]
    assert forecasts(log_of(spark, past + past + other + other), tmp_path / "b") == got


def test_the_record_appended_last_counts(spark, tmp_path):
    log = log_of(spark, [("A", 1, 7, 500), ("A", 1, 7, 20), ("A", 2, 7, 9), ("A", 2, 7, 8)])
    rows = run_forecast_job(log, str(tmp_path / "out")).collect()
    assert [(r.avg_arrival_delay, r.forecast_arrival_delay) for r in rows] == [(8.0, 20.0)]


def test_nothing_to_learn_from_gives_no_forecasts(spark, tmp_path):
    one_day = log_of(spark, [("A", 1, 7, 500), ("A", 1, 8, 20)])
    assert forecasts(one_day, tmp_path / "a") == forecasts(one_day.limit(0), tmp_path / "b") == {}


def test_forecasts_beat_medians(spark, data_root, tmp_path):
    log = spark.read.parquet(f"{data_root}/sf0.01/stop_delay_log.parquet")
    rows = run_forecast_job(log, str(tmp_path / "out"))
    errors = spark.read.parquet(str(tmp_path / "out" / "errors")).first()
    assert errors.forecast_error < 0.9 * errors.median_error
    assert rows.select("stopId", "window_start").distinct().count() == rows.count() == errors.n_results
    assert rows.where("forecast_arrival_delay IS NULL").isEmpty()
    assert delay_forecast(spark, f"{data_root}/odd").columns == rows.columns
