"""Continuous queries, read in one increment, against their DuckDB reference statements."""

import pytest

from tardy.streaming import ingest_stream, serving_stream
from tardy.streaming import update_log_streams as uls

QUERIES = {
    "stop_delays_stream": uls.stop_delays_stream,
    "stream_window_means": uls.stream_window_means,
    "stream_hourly_stop_delays": uls.stream_hourly_stop_delays,
    "stream_update_quarantine": uls.stream_update_quarantine,
    "latest_stops_stream": serving_stream.latest_stops_stream,
    "stream_keyed_upsert": serving_stream.stream_keyed_upsert,
    "stream_leaderboard": serving_stream.stream_leaderboard,
    "stream_heat_grid": serving_stream.stream_heat_grid,
    "stream_coverage": serving_stream.stream_coverage,
    "stream_result_history": serving_stream.stream_result_history,
}


def test_ingest_stream_equals_batch_ingest(spark, data_root):
    from tardy.plans import feed

    from .compare import spark_rows
    tables = f"{data_root}/odd"
    assert spark_rows(ingest_stream.snapshot_ingest_stream(spark, tables), json_cols=("value",)) == \
        spark_rows(feed.snapshot_ingest(spark, tables), json_cols=("value",))
