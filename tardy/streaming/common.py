"""Stream sources, triggers and versioned tables shared by the streaming jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tardy import fs

log = logging.getLogger(__name__)


def file_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of ``folder`` (optionally matching ``glob``) as a stream, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, tables_dir: str, table: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table ``<tables_dir>/<table>.parquet`` (file or folder) as a stream.

    A table stored as a single file arrives as one micro-batch partition;
    its rows are spread over the default parallelism so parsing uses every
    core.  Folders of files are read as they are.
    """
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    if fs.is_dir(spark, path):
        return file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    single = file_stream(spark, tables_dir, schema, glob=f"{table}.parquet",
                         max_files_per_trigger=max_files_per_trigger)
    return single.repartition(spark.sparkContext.defaultParallelism)


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger; ``None`` means process what is available, then stop."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_until_done(query: StreamingQuery) -> list[dict]:
    """Wait for an ``availableNow`` query and return its progress reports."""
    query.awaitTermination()
    return list(query.recentProgress)


class VersionedTable:
    """A table rewritten per micro-batch as ``<base>/v=<batch id>``.

    A replayed batch overwrites its own version.  Versions this process
    wrote are pruned, keeping the newest ``keep``; versions found on disk
    from earlier runs are left alone.
    """

    def __init__(self, spark: SparkSession, base: str, keep: int = 2):
        self.spark, self.base, self.keep = spark, base.rstrip("/"), keep
        self._written: list[int] = []

    def path(self, version: int) -> str:
        return f"{self.base}/v={version}"

    def latest_before(self, version: int) -> int | None:
        older = [v for v in fs.versions(self.spark, self.base) if v < version]
        return older[-1] if older else None

    def read_before(self, version: int) -> DataFrame | None:
        v = self.latest_before(version)
        return None if v is None else self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))
        if version not in self._written:
            self._written.append(version)
        while len(self._written) > self.keep:
            fs.delete(self.spark, self.path(self._written.pop(0)))

    def read_latest(self) -> DataFrame:
        versions = fs.versions(self.spark, self.base)
        if not versions:
            raise FileNotFoundError(f"no versions under {self.base}")
        return self.spark.read.parquet(self.path(versions[-1]))
