"""Queries over the stop registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tardy import sinks
from tardy.operators import quality
from tardy.session import new_run_dir
from tardy.sources import registry as reg
from tardy.tables import REGISTRY, table_path


def run_registry_job(spark: SparkSession, registry_path: str, out_path: str) -> str:
    """Read the registry by position, clean it and write the clean table."""
    sinks.write_table(reg.read_registry(spark, registry_path), out_path)
    return out_path


def stops_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean registry: header line dropped, empty fields NULL."""
    out = run_registry_job(spark, table_path(tables_dir, REGISTRY),
                           new_run_dir(spark, "stops_registry") + "/registry")
    return spark.read.parquet(out)


def registry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop ids with more than one registry row."""
    rows = reg.without_header(reg.read_registry_table(spark, table_path(tables_dir, REGISTRY)))
    return quality.registry_duplicates(rows)


def stops_bad_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows whose coordinates cannot be placed on the map."""
    rows = reg.without_header(reg.read_registry_table(spark, table_path(tables_dir, REGISTRY)))
    return quality.bad_coordinates(rows)
