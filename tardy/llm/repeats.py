"""Repeated windows across a corpus: candidates by shared seeds, content by shuffle.

A window is a fixed number of consecutive units (bytes or words) of one
text.  Its *seed* is the least hash among the short grams inside it, so
equal windows always have equal seeds, and neighbouring windows mostly
share one.  The search runs in three steps:

1. Each text is cut into runs of windows with one seed.  Counting seeds
   (combined before the shuffle) leaves only those that occur twice.
2. For these runs the content is cut from the texts and sent, one packed
   string per run, to the task that owns the seed.
3. There a sorter given by the caller decides which windows repeat.

Texts are shuffled once, by document; both joins with them share that
exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.arrays import Rolling, buffer_of, sliding_min, text_blocks, whole_groups, word_spans
from tardy.llm.staging import stage

NO_ID = -(1 << 63)
# Seeds only pick candidates; fewer bits make for smaller shuffles.
SEED_BITS = 48
GRAMS = Rolling(11)
WORDS = Rolling(12)


def keyed_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc``, ``version``, ``text`` of every row.

    ``version`` is 0 where an id has one row, else a hash of the text: rows with
    one id and different texts count as different documents, rows that repeat
    both count as one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"), text.alias("text"))
    repeated = stage(texts.groupBy("doc").count().where("count > 1").select(F.col("doc").alias("again")),
                     "repeated-ids")
    if repeated.isEmpty():
        return texts.select("doc", F.lit(0).cast("long").alias("version"), "text")
    version = F.when(F.col("again").isNull(), F.lit(0)).otherwise(F.xxhash64("text"))
    return (texts.join(repeated, texts["doc"] == repeated["again"], "left")
            .select("doc", version.cast("long").alias("version"), "text"))


def original_id(column: str = "doc"):
    """The id that ``keyed_texts`` replaced where it was null."""
    return F.nullif(F.col(column), F.lit(NO_ID))


def word_hashes(data: np.ndarray, ends: np.ndarray):
    """Hash of every word, byte starts and stops of words, word offsets by row."""
    starts, stops, rows = word_spans(data, ends)
    return WORDS.spans(WORDS.prefix(data), starts, stops), starts, stops, rows


def seed_runs(units: np.ndarray, ends: np.ndarray, window: int, gram: int):
    """Runs of consecutive windows with one seed.

    Returns seeds, first windows, numbers of windows, whether the seed occurs
    twice in the run (as in periodic text), and rows.
    """
    grams = GRAMS.windows(GRAMS.prefix(units), gram)
    # The position of the leftmost least gram travels in the low bits.
    bits = np.uint64(max(22, len(grams).bit_length()))
    least = sliding_min((grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64),
                        window - gram + 1)
    n = len(least)
    new = np.ones(n, bool)
    new[1:] = (least[1:] ^ least[:-1]) >> bits != 0
    for edges in (ends[:-1], ends[1:] - window + 1):
        new[edges[(edges >= 0) & (edges < n)]] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, n))
    rows = np.searchsorted(ends, starts, "right") - 1
    inside = starts + window <= ends[rows + 1]
    starts, lengths, rows = starts[inside], lengths[inside], rows[inside]
    twice = least[starts] != least[starts + lengths - 1]
    at = least[starts] & ((np.uint64(1) << bits) - np.uint64(1))
    return (grams[at] >> np.uint64(64 - SEED_BITS)).astype(np.int64), starts, lengths, twice, rows


def _units(batch: pa.RecordBatch, words: bool):
    data, ends = buffer_of(batch.column("text"))
    if not words:
        return data, ends, None, None, data
    hashes, starts, stops, rows = word_hashes(data, ends)
    return hashes, rows, starts, stops, data


def _find(window: int, gram: int, words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            units, ends, *_ = _units(batch, words)
            if len(units) < window:
                continue
            seeds, starts, lengths, twice, rows = seed_runs(units, ends, window, gram)
            yield pa.RecordBatch.from_pydict({
                "seed": seeds, "doc": batch.column("doc").to_numpy()[rows],
                "version": batch.column("version").to_numpy()[rows],
                "start": (starts - ends[rows]).astype(np.int32),
                "times": twice.astype(np.int32) + np.int32(1)})
    return run


def _cut(window: int, gram: int, words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            units, ends, begins, stops, data = _units(batch, words)
            wanted = batch.column("starts")
            wanted = wanted.flatten().to_numpy() + np.repeat(ends[:-1], wanted.value_lengths().to_numpy())
            seeds, starts, lengths, _, rows = seed_runs(units, ends, window, gram)
            repeated = np.isin(starts, wanted)
            seeds, starts, rows = seeds[repeated], starts[repeated], rows[repeated]
            last = starts + lengths[repeated] + window - 1
            begin, end = (begins[starts], stops[last - 1]) if words else (starts, last)
            raw = data.tobytes()
            yield pa.RecordBatch.from_pydict({
                "seed": seeds, "doc": batch.column("doc").to_numpy()[rows],
                "version": batch.column("version").to_numpy()[rows],
                "start": (starts - ends[rows]).astype(np.int32),
                "packed": pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())],
                                   pa.binary())})
    return run


def _sort(sorter: Callable[[pa.Table], dict]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "seed"):
            yield pa.RecordBatch.from_pydict(sorter(table))
    return run


def repeated_spans(texts: DataFrame, sorter: Callable[[pa.Table], dict], *, window: int, gram: int,
                   words: bool) -> DataFrame:
    """``doc``, ``version`` and the ``spans`` (start, stop in units) that ``sorter`` marks.

    ``sorter`` gets tables with ``seed``, ``doc``, ``version``, ``start`` and
    ``packed``, holding all runs of each of their seeds, and returns the
    columns ``doc``, ``version``, ``start`` and ``stop``.
    """
    runs = texts.mapInArrow(_find(window, gram, words),
                            "seed long, doc long, version long, start int, times int")
    twice = runs.groupBy("seed").agg(F.sum("times").alias("copies")).where("copies > 1")
    by_doc = (runs.select("seed", "doc", "version", "start").join(twice.select("seed"), "seed")
              .groupBy("doc", "version").agg(F.collect_set("start").alias("starts")))
    packed = texts.join(by_doc.hint("merge"), ["doc", "version"]).mapInArrow(
        _cut(window, gram, words), "seed long, doc long, version long, start int, packed binary")
    found = (packed.repartition("seed").sortWithinPartitions("seed")
             .mapInArrow(_sort(sorter), "doc long, version long, start int, stop int"))
    return found.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def covered(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Union of spans as sorted, maximal (start, stop) pairs."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def window_runs(marked: np.ndarray, owner: np.ndarray, offset: np.ndarray, window: int):
    """Spans covered by marked windows listed run by run: owners, starts, stops."""
    at = np.flatnonzero(marked)
    if not len(at):
        return at, at.astype(np.int32), at.astype(np.int32)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (owner[at][1:] != owner[at][:-1])
    first, last = at[new], at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)]
    return owner[first], offset[first].astype(np.int32), (offset[last] + window).astype(np.int32)
