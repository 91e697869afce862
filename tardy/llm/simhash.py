"""Near duplicates by SimHash fingerprints and vantage-point trees.

Each text becomes a 64-bit fingerprint.  Two fingerprints that differ in few
bits differ in even fewer on some part of them, so the search runs on each
part.  A vantage-point tree splits the fingerprints by their Hamming distance
to a vantage point on every level.  By the triangle inequality a neighbour
can lie across a split only if the distance is close to the radius; only then
does a fingerprint also visit the other side.  Leaves are the shards in which
exact distances are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tardy.llm.arrays import whole_groups
from tardy.llm.columns import free_name
from tardy.llm.staging import stage
from tardy.session import ship_package
from tardy.tables import table_path

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
LEAF_SIZE = 1000  # fingerprints per shard, about
PARTS = 3

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    n = max(len(words) - shingle + 1, 1)
    stops = stops[shingle - 1:] if len(words) >= shingle else stops[-1:]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED)
                          for a, b in zip(starts[:n].tolist(), stops.tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):  # bounds the bit matrix of very long texts
        bits = np.unpackbits(hashes[at:at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(prints.view(np.int64))],
                ["doc_id", "version", "print"])
    return run


class VantageTree:
    """Routes fingerprints to shards; one vantage point and radius for each level and part."""

    def __init__(self, levels: int, reach: int):
        rng = np.random.default_rng(5)
        edges = np.linspace(0, 64, PARTS + 1).astype(int).tolist()
        self.levels, self.reach = levels, reach // PARTS
        self.masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
        self.points = [[int(rng.integers(0, 1 << 63)) * 2 & mask for _ in range(levels)]
                       for mask in self.masks]
        self.radii: list[list[int]] = []

    def fit(self, prints: DataFrame) -> None:
        """Take the median distance to every vantage point as its radius."""
        def signed(x: int) -> int:
            return x - (1 << 64) if x >> 63 else x

        medians = [F.percentile(F.bit_count(F.col("print").bitwiseAND(F.lit(signed(mask)))
                                            .bitwiseXOR(F.lit(signed(point)))), F.lit(0.5))
                   for mask, points in zip(self.masks, self.points) for point in points]
        values = [int(x or 0) for x in prints.agg(*medians).first()] if medians else []
        self.radii = [values[i * self.levels:(i + 1) * self.levels] for i in range(PARTS)]

    def shards(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part: shard numbers, indices of the fingerprints, and whether they live there."""
        for part, mask in enumerate(self.masks):
            own = np.zeros(len(prints), np.int64)
            near = []
            for level, (point, radius) in enumerate(zip(self.points[part], self.radii[part])):
                far = np.bitwise_count((prints & np.uint64(mask)) ^ np.uint64(point)).astype(np.int64) - radius
                own |= (far > 0).astype(np.int64) << level
                near.append((far > -self.reach) & (far <= self.reach))
            index, shard = np.arange(len(prints)), own
            for level, close in enumerate(near):
                other = close[index]
                shard = np.concatenate([shard, shard[other] ^ (1 << level)])
                index = np.concatenate([index, index[other]])
            # Each pair meets once: visits go to higher shards only.
            keep = shard >= own[index]
            shard, index = shard[keep], index[keep]
            yield (shard * PARTS + part), index, shard == own[index]


def _route(tree: VantageTree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                prints = batch.column("print").slice(at, 2000).to_numpy().view(np.uint64)
                for shard, index, home in tree.shards(prints):
                    yield pa.RecordBatch.from_pydict(
                        {"shard": shard, "print": prints[index].view(np.int64), "home": home})
    return run


def stars(home: np.ndarray, guests: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, centre) that join all fingerprints connected within a shard.

    A group of many near copies yields one link for each member, not all pairs.
    """
    nodes = np.concatenate([home, guests])
    label = np.arange(len(nodes))
    step = max((1 << 20) // max(len(home), 1), 1)
    for at in range(0, len(nodes), step):
        close = np.bitwise_count(nodes[at:at + step, None] ^ home[None, :]) <= reach
        a, b = np.nonzero(close)
        a += at
        while len(a):
            x, y = label[a], label[b]
            open_ = x != y
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while True:  # point every node at the end of its chain
                further = label[label]
                if (further == label).all():
                    break
                label = further
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def _pair(reach: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard", 50_000):
            shard = table.column("shard").to_numpy()
            prints = table.column("print").to_numpy().view(np.uint64)
            home = table.column("home").to_numpy()
            edges = np.flatnonzero(np.diff(shard, prepend=shard[0] - 1, append=shard[-1] + 1))
            for a, b in zip(edges, edges[1:]):
                x, y = stars(prints[a:b][home[a:b]], prints[a:b][~home[a:b]], reach)
                yield pa.RecordBatch.from_pydict({"a": x.view(np.int64), "b": y.view(np.int64)})
    return run


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for nodes with links.

    Alternates two steps until nothing changes: every node passes its least
    neighbour to its larger neighbours, then to its smaller ones.  Each round
    is written to the shared folder.
    """
    edges = stage(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(),
                  "links")
    last = None
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        large = both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").selectExpr("b AS a", "m AS b").where("a <> b")
                 .unionByName(least.selectExpr("a", "m AS b")).distinct())
        edges = stage(small, "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                        F.count_distinct("a")).first()
        if now == last:
            return edges.selectExpr("a AS node", "b AS root")
        last = now


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``version``, ``print``, ``root`` and ``component_id`` of every document.

    Documents link where their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the least ``doc_id`` that links lead to, ``root``
    the least fingerprint, and ``version`` a hash of the text.  Texts
    without words have fingerprint 0 and link like any other.  A text of fewer
    words than a shingle is one shingle.  Rows with a null ``doc_id`` take part
    but never name a component, unless it has no other row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    prints = stage(texts.mapInArrow(_fingerprints(shingle), "doc_id bigint, version bigint, print bigint"),
                   "prints")
    distinct = stage(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    levels = max(int(distinct.count() // LEAF_SIZE).bit_length(), 0)
    tree = VantageTree(levels, max_bits)
    tree.fit(distinct)
    links = (distinct.select("print").mapInArrow(_route(tree), "shard bigint, print bigint, home boolean")
             .repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(_pair(max_bits), "a bigint, b bigint"))
    roots = connected(links)
    grouped = (distinct.join(roots, distinct["print"] == roots["node"], "left")
               .withColumn("root", F.coalesce("root", "print")))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "root").select("print", "root", "component_id")
    return prints.join(named, "print").select("doc_id", "version", "print", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the least ``doc_id``.

    Documents without an id come last; rows that repeat id and text count as one.
    """
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")).alias("least")
    kept_id, kept_version = free_name(docs, "kept_id"), free_name(docs, "kept_version")
    kept = (near_duplicates(docs, shingle, max_bits).groupBy("root").agg(least)
            .select(F.col("least.doc_id").alias(kept_id), F.col("least.version").alias(kept_version)))
    same = docs["doc_id"].eqNullSafe(kept[kept_id]) & (F.xxhash64(docs["text"]) == kept[kept_version])
    return docs.join(kept, same).dropDuplicates([kept_id, kept_version]).select(*docs.columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_duplicates(docs).selectExpr(
        "doc_id", "lower(lpad(hex(print), 16, '0')) AS fingerprint", "component_id")
