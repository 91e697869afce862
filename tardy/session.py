"""Spark session settings and the shared work folder.

Jobs write tables (quarantine, result logs, streaming state) below one
root folder.  On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; a job never falls back to a machine-local folder
there.  Only a local-mode session without that setting (a laptop or a
test run) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC event time, adaptive execution (runtime
# partition coalescing and skew-join splitting), and Arrow batches small
# enough for multi-megabyte snapshot rows.  Streaming state stays in the
# default in-memory store: every stateful job here is bounded by its
# watermark (a few open windows times the stops of the registry).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tardy", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and streaming checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    and the session runs in local mode is a new temporary folder created
    and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running tardy jobs on a cluster")
    root = tempfile.mkdtemp(prefix="tardy-work-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """Path of a fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the checkpoint root and read it back.

    For a costly step (decoding, parsing) that several outputs or branches of a
    plan need: none of them repeats it, not even after losing an executor.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tardy`` importable in Python workers (once per Spark application).

    Steps that run Python on executors (snapshot decoding) need the package
    there.  It is zipped from the installed location and distributed with
    ``addPyFile``, Spark's standard way to ship Python code.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to:
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tardy-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "tardy"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="tardy")
    sc.addPyFile(archive)
    _shipped_to.add(sc.applicationId)


def spread_small_input(df, min_partitions: int | None = None):
    """Spread a scan with fewer partitions than the cluster has cores.

    A table stored as one unsplittable file (one Parquet row group) is
    read by a single task, which leaves the CPU-heavy parsing that follows
    on one core.  Such inputs are round-robined over the default
    parallelism first.  Inputs that already have enough partitions -- any
    large table -- are returned unchanged, so this never adds a shuffle at
    scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
