"""Writers for the tables and logs the jobs produce."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tardy.functions.json_forms import stop_delay_json


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def run_key(*parts: object) -> str:
    """Stable folder name for the output of one job run over given inputs."""
    digest = hashlib.sha1("\x1f".join(map(str, parts)).encode()).hexdigest()[:16]
    return f"run={digest}"


def append_result_log(stop_delays: DataFrame, path: str, key: str) -> None:
    """Append stop-delay rows to the result log, one flat JSON record per line.

    The records of one job run go to ``<path>/<key>`` with overwrite, so a
    job re-run after a failure replaces its own records instead of adding
    them twice; other runs' records stay.
    """
    stop_delays.select(stop_delay_json().alias("value")).write.mode("overwrite").text(
        f"{path}/{key}")


def read_result_log(spark: SparkSession, path: str) -> DataFrame:
    """Result-log records as a single ``value`` column of JSON text."""
    return spark.read.text(path).select("value")


def append_table(df: DataFrame, path: str, key: str) -> None:
    """Idempotent append of one job run's rows to a Parquet table."""
    df.write.mode("overwrite").parquet(f"{path}/{key}")
