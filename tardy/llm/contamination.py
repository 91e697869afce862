"""Benchmark passages in training documents, by a generalised suffix automaton.

The automaton accepts every word sequence that occurs in a test item.
Training documents stream through it word by word; the automaton keeps the
length of the longest match that ends at each word.  Where that length
reaches a window, the window's words are hit, and the automaton's state tells
which items they come from.

A benchmark too large for one automaton is cut into blocks.  One pass over
the documents then sets aside those that may hold a window of any block, and
only these meet the blocks' automata.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.arrays import Rolling, buffer_of, mix, text_blocks
from tardy.llm.columns import free_name
from tardy.llm.repeats import covered, word_hashes
from tardy.llm.staging import stage
from tardy.session import ship_package
from tardy.tables import table_path

WINDOW_WORDS = 13
# Test items are scanned for in blocks of about this many words, so that one
# automaton stays below about 200 MB whatever the size of the benchmark.
BLOCK_WORDS = 200_000
# The filter for benchmarks of several blocks: bits for each window, their limit (128 MB), and probes.
FILTER_BITS, MAX_FILTER_BITS, PROBES = 32, 1 << 30, 6

# Lower-cases A-Z and blanks out all ASCII but letters and digits.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isdigit() or 97 <= c <= 122 else 32
               for c in range(256))
WORD = re.compile(rb"[^ ]+")


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and all other characters above U+007F."""
    return (text or "").encode().translate(NORMAL).split()


class SuffixAutomaton:
    """Generalised suffix automaton of word sequences."""

    def __init__(self, sequences: Iterable[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly ``state`` followed by ``word``, parted from longer matches."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[bytes], limit: int) -> Iterator[tuple[int, int]]:
        """For each word the longest match that ends there, of ``limit`` words at most: its state and length."""
        state = size = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
                if size > limit:
                    size = limit
                    while self.length[self.link[state]] >= limit:
                        state = self.link[state]
            yield state, size


class Passages:
    """Windows of test items, and where they occur in a document."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        texts = [(item, words) for item, text in items if (words := normal_words(text))]
        self.automaton = SuffixAutomaton(words for _, words in texts)
        self.window = window
        self.least = min((min(window, len(words)) for _, words in texts), default=0)
        # Items by the state that a window of theirs ends in, and by the window's length.
        self.ends: dict[int, dict[int, set[str | None]]] = {}
        for item, words in texts:
            width = min(window, len(words))
            for state, size in self.automaton.matches(words, width):
                if size == width:
                    self.ends.setdefault(state, {}).setdefault(width, set()).add(item)
        # The nearest state with windows among a state and those of its shorter suffixes; 0 if none.
        self.nearest = [0] * len(self.automaton.length)
        for state in sorted(range(1, len(self.nearest)), key=self.automaton.length.__getitem__):
            self.nearest[state] = state if state in self.ends else self.nearest[self.automaton.link[state]]
        self.known = set(self.automaton.next[0])

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of hit words and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        # Only stretches of words that items use, long enough for a window, can match.
        known = np.fromiter(map(self.known.__contains__, words), bool, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
        for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if stop - start < self.least:
                continue
            for end, (state, size) in enumerate(self.automaton.matches(words[start:stop], self.window), start + 1):
                while state := self.nearest[state]:
                    for width, items in self.ends[state].items():
                        if width <= size:
                            found |= items
                            spans.append((end - width, end))
                    state = self.automaton.link[state]
        return spans, found - {None}


class WindowFilter:
    """Tells which texts may hold a window of test items: a Bloom filter of the windows' hashes."""

    hashes = Rolling(31)

    def __init__(self, windows: float, window: int):
        self.window = window
        self.bits = int(min(max(windows * FILTER_BITS, 1 << 16), MAX_FILTER_BITS) - 1).bit_length()
        self.table = np.zeros(1 << self.bits >> 3, np.uint8)
        self.widths: set[int] = set()

    def _windows(self, texts: pa.Array):
        """Number of words by text, and a function from a width to the hashes of all windows and their texts."""
        data, ends = buffer_of(texts)
        words, _, _, rows = word_hashes(np.frombuffer(NORMAL, np.uint8)[data], ends)
        prefix = self.hashes.prefix(words)

        def of_width(width: int) -> tuple[np.ndarray, np.ndarray]:
            hashes = self.hashes.windows(prefix, width)
            owner = np.searchsorted(rows, np.arange(len(hashes)), "right") - 1
            inside = np.arange(len(hashes)) + width <= rows[owner + 1]
            return hashes[inside], owner[inside]

        return np.diff(rows), of_width

    def _place(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Byte and bit of each hash in the table."""
        at = mix(hashes ^ np.uint64(probe + 1)) >> np.uint64(64 - self.bits)
        return at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    def add(self, items: pa.Array) -> None:
        counts, of_width = self._windows(items)
        widths = np.minimum(counts, self.window)
        for width in set(widths.tolist()) - {0}:
            hashes, owner = of_width(width)
            for probe in range(PROBES):
                np.bitwise_or.at(self.table, *self._place(hashes[widths[owner] == width], probe))
            self.widths.add(width)

    def sift(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of words by text, and whether a window may occur."""
        counts, of_width = self._windows(texts)
        maybe = np.zeros(len(counts), bool)
        for width in self.widths:
            hashes, owner = of_width(width)
            for probe in range(PROBES):
                place, bit = self._place(hashes, probe)
                there = self.table[place] & bit != 0
                hashes, owner = hashes[there], owner[there]
            maybe[owner] = True
        return counts, maybe


def _scan(passages: Callable[[], Passages]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = passages()
        for batch in batches:
            counts, spans, items = [], [], []
            for text in batch.column("text"):
                words = normal_words(text.as_py())
                hit, found = search.find(words)
                counts.append(len(words))
                spans.append([{"start": a, "stop": b} for a, b in
                              covered([{"start": a, "stop": b} for a, b in hit])])
                items.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                 pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "version", "n_words", "spans", "items"])
    return run


def _sift(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            counts, maybe = shared.value.sift(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(counts, pa.int64()),
                 pc.if_else(pa.array(maybe), batch.column("text"), None)],
                ["doc_id", "version", "n_words", "text"])
    return run


def _union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[{"start": a, "stop": b} for a, b in covered(s.as_py())] for s in batch.column("spans")]
        yield batch.set_column(batch.schema.get_field_index("spans"), "spans",
                               pa.array(spans, batch.schema.field("spans").type))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where windows of test items occur in every document.

    ``items`` has ``item_id`` and ``text``.  A window is ``window`` consecutive
    words of an item, or all words of a shorter one.  Returns ``doc_id``,
    ``version`` (hash of the text), ``n_words``, ``spans`` (disjoint runs of
    hit words) and ``items`` (ids as strings, sorted).  Null and empty texts
    have no words; items without words never occur, and items without an id hit
    words but are not listed.  Documents without hits return empty arrays;
    rows that repeat an id and text each return the same result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    items = items.where("text IS NOT NULL")
    words = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    blocks = int(words // block_words) + 1
    schema = ("doc_id bigint, version bigint, n_words bigint, "
              "spans array<struct<start: int, stop: int>>, items array<string>")

    def rows_of(block: int) -> list[tuple[str | None, str]]:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        return list(map(tuple, part.select(F.col("item_id").cast("string"), "text").toLocalIterator()))

    def scan(texts: DataFrame, rows: list[tuple[str | None, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(rows)
        return texts.mapInArrow(_scan(lambda: Passages(shared.value, window)), schema)

    if blocks == 1:
        return scan(texts, rows_of(0))
    windows = WindowFilter(words, window)
    for block in range(blocks):
        windows.add(pa.array([text for _, text in rows_of(block)], pa.string()))
    sifted = stage(texts.mapInArrow(_sift(spark.sparkContext.broadcast(windows)),
                                    "doc_id bigint, version bigint, n_words bigint, text string"), "benchmark-sifted")
    found = sifted.selectExpr("doc_id", "version", "n_words", "1 AS rows", "NULL AS spans", "NULL AS items")
    for block in range(blocks):
        hits = scan(sifted.where("text IS NOT NULL").select("doc_id", "version", "text"), rows_of(block))
        found = found.unionByName(hits.where("size(spans) > 0").withColumn("rows", F.lit(0)))
    return (found.groupBy("doc_id", "version", "n_words")
            .agg(F.flatten(F.collect_set("spans")).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
                 F.sum("rows").alias("rows"))
            .withColumn("rows", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("rows")
            .mapInArrow(_union, schema))


def contamination_report(hits: DataFrame) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: hits cover a twentieth of the words or more."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return (hits.withColumn("n_hit", n_hit)
            .withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words")))


def cut_words(text: str, spans: list[dict], least: int) -> str:
    """``text`` without the spans (in normal words) that have ``least`` words or more."""
    data = text.encode()
    words = [m.span() for m in WORD.finditer(data.translate(NORMAL))]
    parts, at = [], 0
    for span in spans:
        if span["stop"] - span["start"] >= least:
            parts.append(data[at:words[span["start"]][0]])
            at = words[span["stop"] - 1][1]
    return b"".join([*parts, data[at:]]).decode()


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those that ``contaminated`` marks, and without benchmark passages in the others.

    A passage is a run of ``window`` hit words or more; shorter ones, which only
    items shorter than the window have, stay.  Other columns stay as they are.
    """
    hits = stage(contamination_report(benchmark_hits(docs, items, window)).where("n_hit > 0")
                 .select(F.col("doc_id").alias("hit_id"), F.col("version").alias("hit_version"),
                         F.col("spans").alias("hit_spans"), F.col("contaminated").alias("hit_most"))
                 .dropDuplicates(["hit_id", "hit_version"]), "contaminated")
    names = {c: free_name(docs, c) for c in hits.columns}
    hits = hits.withColumnsRenamed(names)
    doc, version, spans, most = names.values()
    same = docs["doc_id"].eqNullSafe(hits[doc]) & (F.xxhash64(docs["text"]) == hits[version])
    kept = docs.join(hits, same, "left").where(~F.coalesce(F.col(most), F.lit(False)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(spans)
            batch = batch.drop_columns([spans])
            if found.null_count < len(found):
                texts = [cut_words(text.as_py(), hit.as_py(), window) if hit.is_valid else text.as_py()
                         for text, hit in zip(batch.column("text"), found)]
                at = batch.schema.get_field_index("text")
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch

    return kept.select(*(docs[c] for c in docs.columns), spans).mapInArrow(cut, docs.schema)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words hit by benchmark windows, items hit, and the verdict."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return contamination_report(benchmark_hits(docs, items)).selectExpr(
        "doc_id", "n_words", "n_hit", "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256", "contaminated")
