"""Mixing sources to target weights by weighted fair queueing.

Documents are shuffled by a hash and queue up behind their source.  Each
copy of a document gets a virtual finish time: the words of its source up to
and including it, divided by the source's target.  The copies with the
earliest finish times, up to the total budget, form the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.llm.staging import stage
from tardy.tables import table_path

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
# A source's queue is summed in this many slices of the shuffled order.
SLICES = 1 << 12
# Finish times are sorted in ranges of 1/RANGES; all from 2 on form the last.
RANGES = 1 << 13


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``rank``, ``total`` and ``target`` to one row per ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total by them.  No target exceeds ``epochs`` times its source; the
    excess is shared again by weight.  One task sorts these rows, one for
    each source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    # Sources fill up in the order of cap / weight; "level" is the share per
    # unit of weight if all before this one are full and the others are not;
    # it rises up to the last source that does fill up.
    filling = Window.orderBy("full_at", "rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sizes.withColumn("rank", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight.cast("double"))
            .withColumn("cap", F.col("source_size").cast("double") * epochs)
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("weight") * F.col("level"), F.col("cap")))
            .select("source", "source_size", "rank", "total", "target"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, epochs: int = MAX_EPOCHS,
                seed: int = 17) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``doc_id``, ``source``, ``version`` (hash of the text), ``size`` in
    words, ``source_size``, ``target`` and ``taken``: the size times the copies
    taken, at most ``epochs``.  A document without words takes none.  Rows that
    repeat id, source and text are taken together.  The same input gives the
    same mix.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    units = (docs.select("doc_id", "source", F.xxhash64("text").alias("version"), words.alias("size"))
             .groupBy("doc_id", "source", "version")
             .agg(F.max("size").alias("size"), F.count("*").alias("rows")))
    place = F.xxhash64("doc_id", "version", F.lit(seed))
    units = stage(units.withColumn("place", place)
                  .withColumn("slice", F.shiftrightunsigned("place", 64 - SLICES.bit_length() + 1)),
                  "mixing-units")

    amount = F.col("size") * F.col("rows")
    slices = units.groupBy("source", "slice").agg(F.sum(amount).alias("words"))
    sources = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, epochs)
    ahead = (Window.partitionBy("source").orderBy("slice")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    slices = slices.withColumn("ahead", F.sum("words").over(ahead) - F.col("words"))
    slices = (slices.alias("a").join(sources.alias("b"), F.expr("a.source <=> b.source"))
              .selectExpr("a.source AS from", "slice AS part", "ahead", "source_size", "rank", "total",
                          "target"))
    # Places are compared without their sign, as in the slice numbers.
    queue = Window.partitionBy("source", "slice").orderBy("place", "doc_id")
    finish = F.expr("(ahead + behind + epoch * source_size) / target")
    copies = (units.withColumn("behind", F.sum(amount).over(
                  queue.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .join(slices, F.expr("source <=> from AND slice = part")).drop("from", "part")
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
              .withColumn("finish", F.when(F.col("target") > 0, finish).otherwise(2.0))
              .withColumn("range", F.floor(F.least("finish", F.lit(2.0)) * RANGES)))
    copies = stage(copies, "mixing-copies")

    ranges = copies.groupBy("range").agg(F.sum(amount).alias("words"))
    ranges = ranges.select(F.col("range").alias("of"), "words", (F.sum("words").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.col("words")).alias("earlier"))
    # Only the range in which the budget ends must be sorted; the rest is spread out.
    split = F.expr("earlier < total AND earlier + words > total")
    order = Window.partitionBy("range", "spread").orderBy("finish", "rank", "place", "doc_id", "epoch")
    upto = F.sum(amount).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # At most 2 * RANGES + 1 rows, so that they fit any executor; the last range may hold most copies.
    taken = (copies.join(F.broadcast(ranges), F.col("range") == F.col("of"))
             .withColumn("spread", F.when(split, 0).otherwise(F.expr("pmod(place, 9973)")))
             .withColumn("taken", F.when(split, F.col("earlier") + upto <= F.col("total"))
                         .otherwise(F.col("earlier") < F.col("total"))))
    per_unit = (taken.groupBy("doc_id", "source", "version", "size", "rows", "source_size", "target")
                .agg(F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken")))
    return (per_unit.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("doc_id", "source", "version", "size", "source_size", "target", "taken"))


def take_mix(docs: DataFrame, weights: tuple = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """The documents of the mix, each with the number of ``copies`` to train on."""
    taken = (mix_sources(docs, weights, epochs).where("taken > 0").dropDuplicates(["doc_id", "source", "version"])
             .selectExpr("doc_id AS mix_id", "source AS mix_source", "version AS mix_version",
                         "CAST(taken / size AS INT) AS copies"))
    same = (docs["doc_id"].eqNullSafe(taken["mix_id"]) & docs["source"].eqNullSafe(taken["mix_source"])
            & (F.xxhash64(docs["text"]) == taken["mix_version"]))
    return docs.join(taken, same).select(*(docs[c] for c in docs.columns if c != "copies"), taken["copies"])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all documents takes from each, with source sizes and targets."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
