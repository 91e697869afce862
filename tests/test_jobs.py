"""Job entry points: command line, fail-fast parsing, idempotent re-runs."""

import shutil

import pytest

from tardy import cli
from tardy.plans import update_log
from tardy.sources import update_log as ul

from .compare import spark_rows


def test_command_line_batch_runs(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    frames = tmp_path / "frames"
    frames.mkdir()
    shutil.copy(f"{tables}/delay_frames.parquet", frames / "part-0.parquet")
    snaps = tmp_path / "landing"
    snaps.mkdir()
    for r in spark.read.parquet(f"{tables}/feed_snapshots.parquet").collect():
        (snaps / r.path.replace("/", "_")).write_bytes(bytes(r.content))

    cli.main(["delays", "--log", f"{tables}/stop_update_log.parquet",
              "--registry", f"{tables}/transit_stops.parquet", "--out", str(tmp_path / "delays")])
    got = spark.read.parquet(str(tmp_path / "delays" / "stop_delays"))
    assert spark_rows(got) == spark_rows(update_log.stop_delays(spark, tables))

    cli.main(["ingest", "--snapshots", str(snaps), "--log", str(tmp_path / "log"),
              "--quarantine", str(tmp_path / "quarantine")])
    assert spark.read.parquet(str(tmp_path / "log")).count() > 0

    cli.main(["serve", "--frames", str(frames), "--out", str(tmp_path / "serving"),
              "--checkpoint", str(tmp_path / "ck")])
    assert any(p.name.startswith("v=") for p in (tmp_path / "serving" / "latest").iterdir())

    log_folder = tmp_path / "update_log_folder"
    log_folder.mkdir()
    shutil.copy(f"{tables}/stop_update_log.parquet", log_folder / "part-0.parquet")
    cli.main(["delays", "--log", str(log_folder), "--registry", f"{tables}/transit_stops.parquet",
              "--out", str(tmp_path / "stream"), "--stream", "--once",
              "--checkpoint", str(tmp_path / "ck-delays")])
    assert spark.read.text(str(tmp_path / "stream" / "result_log")).count() > 0


def test_fail_fast_mode_rejects_bad_records(spark, data_root):
    log = ul.read_update_log(spark, f"{data_root}/odd/stop_update_log.parquet")
    assert ul.with_record(log).where("NOT is_record").count() > 0
    with pytest.raises(Exception):
        ul.with_record(log, mode="FAILFAST").where("is_record").count()


def test_rerun_replaces_its_own_result_log(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    args = (f"{tables}/stop_update_log.parquet", f"{tables}/transit_stops.parquet", str(tmp_path))
    paths = update_log.run_stop_delay_job(spark, *args)
    first = spark.read.text(paths["result_log"]).count()
    update_log.run_stop_delay_job(spark, *args)
    assert spark.read.text(paths["result_log"]).count() == first
    update_log.run_stop_delay_job(spark, *args, truncate=False)
    assert spark.read.text(paths["result_log"]).count() == 2 * first
