"""Removal of word passages that occur more than once, by super-k-mers.

Consecutive windows of ``window`` words that share a minimiser travel as one
packed string (a super-k-mer) to the task that owns the minimiser.  There
the windows are unpacked, sorted, and counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tardy.llm.arrays import Rolling, buffer_of, one_array
from tardy.llm.repeats import (covered, keyed_texts, original_id, repeated_spans, window_runs,
                               word_hashes)
from tardy.session import ship_package
from tardy.tables import table_path

WINDOW_WORDS = 35
MINIMISER_WORDS = 5
FIRST, SECOND = Rolling(21), Rolling(22)


def count_windows(window: int):
    """Sorter that marks every window whose words occur at two places or more."""
    def sorter(table: pa.Table) -> dict:
        frame = table.select(["doc", "version", "start"]).to_pandas()
        table = table.filter(pa.array(~frame.duplicated()))
        data, ends = buffer_of(one_array(table.column("packed")))
        words, _, _, rows = word_hashes(data, ends)
        one, two = (r.windows(r.prefix(words), window) for r in (FIRST, SECOND))
        counts = np.diff(rows) - window + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = rows[owner] + inner
        one, two = one[at], two[at]
        order = np.lexsort((two, one))
        same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
        marked = np.zeros(len(owner), bool)
        marked[order[1:][same]] = True
        marked[order[:-1][same]] = True
        start = table.column("start").to_numpy().astype(np.int64)
        owner, begin, stop = window_runs(marked, owner, start[owner] + inner, window)
        return {"doc": table.column("doc").to_numpy()[owner],
                "version": table.column("version").to_numpy()[owner], "start": begin, "stop": stop}
    return sorter


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, texts = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = text.as_py().encode().split()
            counts.append(len(words))
            gone = covered(spans.as_py())
            removed.append(sum(b - a for a, b in gone))
            for a, b in reversed(gone):
                del words[a:b]
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_pydict({
            "doc": batch.column("doc"), "n_words": pa.array(counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(texts, pa.binary()).cast("string")})


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS,
                           minimiser: int = MINIMISER_WORDS) -> DataFrame:
    """Every document without the words covered by a repeated window.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by one space.  A null or empty text has no words; texts
    shorter than the window keep all of theirs.  Rows that repeat id and text
    count as one document and each return its result.
    """
    ship_package(docs.sparkSession)
    texts = keyed_texts(docs)
    spans = repeated_spans(texts, count_windows(window), window=window, gram=minimiser, words=True)
    kept = texts.join(spans.hint("merge"), ["doc", "version"], "left").mapInArrow(
        _keep, "doc long, n_words long, n_removed long, kept string")
    return kept.select(original_id().alias("doc_id"), "n_words", "n_removed", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, removed words and the digest of the words that stay."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return drop_repeated_passages(docs).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256")
