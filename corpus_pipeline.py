"""From raw documents to a training mix, stage by stage.

Run all stages over a folder of tables with ``run(spark, tables_dir)``.  Each
stage takes (spark, docs, tables_dir) and works on what the one before kept:

1. quality: documents that the quality classifier rejects go
2. near_duplicates: one document of each near-duplicate group stays
3. benchmarks: documents contaminated with benchmark passages go; from others the passages are cut
4. secrets: credentials are replaced by a mark
5. mix: documents are taken by source weights, with the copies to train on
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tardy.llm.contamination import drop_contaminated
from tardy.llm.mixing import take_mix
from tardy.llm.quality import drop_bad
from tardy.llm.secrets import redact_secrets
from tardy.llm.simhash import drop_near_duplicates
from tardy.llm.staging import stage
from tardy.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return drop_bad(docs, labels)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return redact_secrets(docs)


def take_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return take_mix(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmarks", drop_benchmarks),
    ("secrets", mask_secrets),
    ("mix", take_by_weight),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table; every stage is written before the next one reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name)
    return docs
