"""The stop registry (dimension table).

The registry file is read by position as 11 text columns.  Its header line
arrives as a data row and is dropped; empty fields become NULL; nothing
else is changed (no trimming, no case or Unicode folding), so ids join
exactly as the feed spells them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.schemas import REGISTRY_COLUMNS, REGISTRY_SCHEMA


def by_position(df: DataFrame) -> DataFrame:
    """Rename the first 11 columns to the registry names, as text."""
    if len(df.columns) < len(REGISTRY_COLUMNS):
        raise ValueError(f"registry needs {len(REGISTRY_COLUMNS)} columns, got {len(df.columns)}")
    return df.select(*[F.col(f"`{src}`").cast("string").alias(dst)
                       for src, dst in zip(df.columns, REGISTRY_COLUMNS)])


def read_registry_table(spark: SparkSession, path: str) -> DataFrame:
    """Raw registry rows from a Parquet table, columns taken by position."""
    return by_position(spark.read.parquet(path))


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw registry rows from a ``stops.txt`` file (no header option).

    Doubled quotes inside quoted fields are unescaped (``escape='"'``).
    """
    return spark.read.csv(path, schema=REGISTRY_SCHEMA, header=False, escape='"',
                          multiLine=False, mode="PERMISSIVE")


def read_raw_registry(spark: SparkSession, path: str) -> DataFrame:
    """Raw registry rows from a ``.txt`` or ``.csv`` file, else from a Parquet table."""
    read = read_registry_csv if path.endswith((".txt", ".csv")) else read_registry_table
    return read(spark, path)


def is_header_row() -> Column:
    """The file's header line read as data."""
    return (F.col("stop_id") == F.lit("stop_id")) & F.col("stop_name").eqNullSafe(F.lit("stop_name"))


def without_header(raw: DataFrame) -> DataFrame:
    return raw.where(~is_header_row())


def clean_registry(raw: DataFrame) -> DataFrame:
    """Drop the header line and turn empty fields into NULL."""
    return without_header(raw).select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in REGISTRY_COLUMNS])


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The clean registry from a Parquet table or a ``.txt``/``.csv`` file."""
    return clean_registry(read_raw_registry(spark, path))
