"""Document quality by co-training a text classifier and a page classifier.

One view sees the text: which words and which kinds of neighbouring
characters it uses.  The other sees the page: language, source, length and
layout.  Both start from labelled documents, of which toxic ones count as bad
whatever their quality.  In each round a view labels the
unlabelled documents it is sure of, for the other view to learn from.  In the
end both views are calibrated on held-out labels and combined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.arrays import buffer_of, text_blocks
from tardy.llm.columns import free_name
from tardy.llm.repeats import word_hashes
from tardy.session import ship_package
from tardy.tables import table_path

MAX_LABELLED = 6000  # labelled documents to learn from, by hash order
MAX_UNLABELLED = 3000  # documents for pseudo-labels, by hash order
ROUNDS = 3
SURE = 0.98  # calibrated probability from which a view passes on a label
MIN_KEPT_GOOD = 0.995  # share of good held-out documents that the threshold keeps

SCORES = ("text_score", "page_score", "quality_score")

WORD_SLOTS = 1 << 14  # enough to keep the few words that decide apart from ordinary ones
WORD_WEIGHT = 0.1  # value of a used word beside the other columns
WORD_PRIOR = 5  # documents of each label that every word counts as used in beforehand
HASH_SLOTS = 16
# Kinds of bytes: lower, upper, digit, blank, line end, full stop, comma, each mark of
# "!?#$%&*|", other ASCII; bytes of other characters count as lower-case letters.
KINDS = np.full(256, 15, np.uint8)
KINDS[[*range(97, 123), *range(128, 256)]] = 0
KINDS[65:91] = 1
KINDS[48:58] = 2
KINDS[[32, 10, 46, 44]] = 3, 4, 5, 6
for _slot, _mark in enumerate(b"!?#$%&*|"):
    KINDS[_mark] = 7 + _slot
# Words are lower-cased runs of ASCII letters, digits and all bytes of other characters.
WORD_BYTES = np.full(256, 32, np.uint8)
for _range in (range(48, 58), range(97, 123), range(128, 256)):
    WORD_BYTES[_range] = _range
WORD_BYTES[65:91] = range(97, 123)


class TextRows:
    """Rows of a matrix: some dense columns, then one for each word slot, of which few are set.

    A row holds ``WORD_WEIGHT`` in the slots of its words.  ``offsets`` delimit
    the rows in ``slots``.
    """

    __array_ufunc__ = None  # arrays leave ``@`` to this class

    def __init__(self, dense: np.ndarray, slots: np.ndarray, offsets: np.ndarray):
        self.dense, self.slots, self.offsets = dense, slots, offsets
        self.shape = len(dense), dense.shape[1] + WORD_SLOTS
        self.rows = np.repeat(np.arange(len(dense)), np.diff(offsets))

    def __getitem__(self, rows: np.ndarray | list[int]) -> TextRows:
        rows = np.asarray(rows, np.int64)
        counts = np.diff(self.offsets)[rows]
        offsets = np.append(0, np.cumsum(counts))
        at = np.arange(offsets[-1]) + np.repeat(self.offsets[rows] - offsets[:-1], counts)
        return TextRows(self.dense[rows], self.slots[at], offsets)

    def __matmul__(self, w: np.ndarray) -> np.ndarray:
        first = self.dense.shape[1]
        words = np.bincount(self.rows, w[first:][self.slots], len(self.dense))
        return (self.dense @ w[:first] + WORD_WEIGHT * words).astype(np.float32)

    def __rmatmul__(self, by_row: np.ndarray) -> np.ndarray:
        words = np.bincount(self.slots, by_row[self.rows], WORD_SLOTS)
        return np.concatenate([by_row @ self.dense, WORD_WEIGHT * words]).astype(np.float32)

    def scales(self, y: np.ndarray) -> np.ndarray:
        """How much each column counts in a fit: words by how unevenly the labels ``y`` use them."""
        used = [np.bincount(self.slots, (y[self.rows] > 0.5) == label, WORD_SLOTS) for label in (True, False)]
        share = [(u + WORD_PRIOR) / (label.sum() + 2 * WORD_PRIOR) for u, label in zip(used, (y > 0.5, y <= 0.5))]
        return np.concatenate([np.ones(self.dense.shape[1]), np.abs(np.log(share[0] / share[1]))]).astype(np.float32)

    def squares(self, scales: np.ndarray) -> np.ndarray:
        """Sum of squares of each row after scaling its columns."""
        first = self.dense.shape[1]
        words = np.bincount(self.rows, scales[first:][self.slots] ** 2, len(self.dense))
        return ((self.dense * scales[:first]) ** 2).sum(1) + WORD_WEIGHT ** 2 * words


def _frequencies(rows: np.ndarray, slots: np.ndarray, n_rows: int, n_slots: int) -> np.ndarray:
    counts = np.bincount(rows * n_slots + slots, minlength=n_rows * n_slots).reshape(n_rows, n_slots)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def features(batch: pa.RecordBatch) -> tuple[TextRows, np.ndarray]:
    """Text view and page view of each row of ``text``, ``lang_hash`` and ``source_hash``."""
    data, ends = buffer_of(batch.column("text"))
    n = batch.num_rows
    sizes = np.diff(ends)
    kinds = KINDS[data].astype(np.int64)
    rows = np.repeat(np.arange(n), sizes)
    pairs = _frequencies(rows[1:], kinds[:-1] * 16 + kinds[1:], n, 256) if len(data) > 1 else np.zeros((n, 256), np.float32)
    words, _, _, offsets = word_hashes(WORD_BYTES[data], ends)
    counts = np.diff(offsets)
    used = np.unique(np.repeat(np.arange(n), counts) * WORD_SLOTS + (words % np.uint64(WORD_SLOTS)).astype(np.int64))
    offsets = np.searchsorted(used, np.arange(n + 1) * WORD_SLOTS)
    distinct = np.diff(offsets) / np.maximum(counts, 1)
    dense = np.column_stack([pairs, distinct, np.ones(n)]).astype(np.float32)
    text = TextRows(dense, (used % WORD_SLOTS).astype(np.int32), offsets)

    lines = np.bincount(rows[data == 10], minlength=n) + 1 if len(data) else np.ones(n)
    page = np.zeros((n, 2 * HASH_SLOTS + 5), np.float32)
    for first, name in ((0, "lang_hash"), (HASH_SLOTS, "source_hash")):
        page[np.arange(n), first + batch.column(name).to_numpy() % HASH_SLOTS] = 1
    page[:, -5:] = np.column_stack([np.log1p(sizes) / 10, np.log1p(lines) / 5, np.log1p(sizes / lines) / 10,
                                    np.log1p(sizes / np.maximum(counts, 1)) / 3, np.ones(n)])
    return text, page


def fit_logistic(x: TextRows | np.ndarray, y: np.ndarray, steps: int = 200, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; both classes weigh the same."""
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    weight = np.where(y > 0.5, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    words = isinstance(x, TextRows)
    scales = x.scales(y) if words else np.ones(x.shape[1], np.float32)
    rate = 4.0 / max(float((weight * (x.squares(scales) if words else (x * x).sum(1))).mean()), 1e-6)
    w = before = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        ahead = w + (step / (step + 3)) * (w - before)
        error = weight * (1 / (1 + np.exp(-(x @ (scales * ahead)))) - y)
        before, w = w, ahead - rate * (scales * (error @ x) / len(y) + decay * ahead)
    return (scales * w).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class CoTrained:
    """Weights of both views, their calibrations and combination, and the threshold."""

    def __init__(self, views: list[TextRows | np.ndarray], labels: np.ndarray):
        """``views`` have one row per document; ``labels`` are 1, 0 or NaN for unlabelled."""
        known = np.flatnonzero(~np.isnan(labels))
        held, first = known[::4], np.setdiff1d(known, known[::4])
        pool = np.flatnonzero(np.isnan(labels))
        learned = [{int(i): float(labels[i]) for i in first} for _ in views]
        for round_ in range(ROUNDS + 1):
            self.weights = [fit_logistic(x[list(own)], np.array(list(own.values()), np.float32))
                            for x, own in zip(views, learned)]
            self.scales = [self._calibrate((x[held] @ w)[:, None], labels[held])
                           for x, w in zip(views, self.weights)]
            if round_ == ROUNDS:
                break
            for view, other in ((0, 1), (1, 0)):
                slope, shift = self.scales[view]
                sure = sigmoid(slope * (views[view][pool] @ self.weights[view]) + shift)
                for i, p in zip(pool[(sure >= SURE) | (sure <= 1 - SURE)], sure[(sure >= SURE) | (sure <= 1 - SURE)]):
                    learned[other].setdefault(int(i), float(p > 0.5))
        self.blend = self._calibrate(self._odds([x[held] for x in views]), labels[held])
        good = np.sort(self.scores([x[held] for x in views])[2][labels[held] == 1])
        self.threshold = min(float(good[int((1 - MIN_KEPT_GOOD) * len(good))]), 0.5)

    @staticmethod
    def _calibrate(odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Slopes and shift of the logistic curve that fits held-out labels best."""
        x = np.column_stack([odds, np.ones(len(odds))])
        w = np.zeros(x.shape[1])
        for _ in range(25):
            p = sigmoid(x @ w)
            hessian = (x * (p * (1 - p))[:, None]).T @ x / len(x) + 1e-3 * np.eye(len(w))
            w = w - np.linalg.solve(hessian, x.T @ (p - labels) / len(x) + 1e-3 * w)
        return w

    def _odds(self, views: list[TextRows | np.ndarray]) -> np.ndarray:
        return np.column_stack([slope * (x @ w) + shift
                                for x, w, (slope, shift) in zip(views, self.weights, self.scales)])

    def scores(self, views: list[TextRows | np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by text, by page, and by both."""
        odds = self._odds(views)
        return sigmoid(odds[:, 0]), sigmoid(odds[:, 1]), sigmoid(odds @ self.blend[:-1] + self.blend[-1])


def _hashes(lang: str = "lang_hash", source: str = "source_hash") -> list[Column]:
    """The columns that ``features`` reads beside the text."""
    return [F.pmod(F.xxhash64("lang"), F.lit(HASH_SLOTS)).alias(lang),
            F.pmod(F.xxhash64("source"), F.lit(HASH_SLOTS)).alias(source)]


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        text, page = features(batch)
        slots = [text.slots[a:b] for a, b in zip(text.offsets[:-1], text.offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("place"), batch.column("label"),
             *(pa.array([r.tobytes() for r in rows], pa.binary()) for rows in (text.dense, slots, page))],
            ["place", "label", "pairs", "words", "page"])


def train(docs: DataFrame, labels: DataFrame, labelled: int = MAX_LABELLED,
          unlabelled: int = MAX_UNLABELLED) -> CoTrained | None:
    """Co-train on ``labels`` and a sample of other documents.

    ``labels`` has ``doc_id``, ``quality`` (0 or 1) and, if known, ``toxic`` (0
    or 1).  Good documents have quality 1 and are not toxic.  Returns None
    without documents of both labels.
    """
    place = F.xxhash64("doc_id")
    toxic = F.coalesce(F.col("toxic") != 0, F.lit(False)) if "toxic" in labels.columns else F.lit(False)
    label = F.when(toxic, 0).when(F.col("quality").isin(0, 1), F.col("quality")).cast("double")
    known = (labels.select("doc_id", label.alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
             .groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(place, "doc_id").limit(labelled))
    others = (docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(unlabelled)
              .withColumn("label", F.lit(None).cast("double")))
    sample = known.unionByName(others.join(known.select("doc_id"), "doc_id", "left_anti"))
    rows = (docs.select("doc_id", "text", *_hashes()).join(F.broadcast(sample), "doc_id")
            .select(place.alias("place"), "label", F.coalesce("text", F.lit("")).alias("text"), "lang_hash", "source_hash")
            .mapInArrow(_sampled, "place bigint, label double, pairs binary, words binary, page binary").collect())
    rows.sort(key=lambda r: (r["place"], r["pairs"], r["words"]))
    y = np.array([np.nan if r["label"] is None else r["label"] for r in rows], np.float32)
    if min((y == 1).sum(), (y == 0).sum()) < 8:
        return None
    pairs, page = (np.stack([np.frombuffer(r[name], np.float32) for r in rows]) for name in ("pairs", "page"))
    offsets = np.append(0, np.cumsum([len(r["words"]) // 4 for r in rows]))
    slots = np.frombuffer(b"".join(r["words"] for r in rows), np.int32)
    return CoTrained([TextRows(pairs, slots, offsets), page], y)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``text_score``, ``page_score``, ``quality_score`` and ``good``.

    Scores are probabilities of good quality.  ``good`` is false below the
    threshold that keeps nearly all good held-out documents, and for texts
    without a word.  Without labels of both kinds all scores are null and every
    text with a word is good.  Columns of ``docs`` with these names are replaced.
    """
    ship_package(docs.sparkSession)
    model = train(docs, labels)
    docs = docs.drop(*SCORES, "good")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    if model is None:
        return docs.withColumns({n: F.lit(None).cast("double") for n in SCORES}).withColumn("good", has_words)
    own = docs.columns
    lang, source = free_name(docs, "lang_hash"), free_name(docs, "source_hash")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            read = pa.RecordBatch.from_arrays([batch.column(c) for c in ("text", lang, source)],
                                              ["text", "lang_hash", "source_hash"])
            scores = model.scores(list(features(read)))
            columns = [batch.column(c) for c in own] + [pa.array(s.astype(float)) for s in scores]
            yield pa.RecordBatch.from_arrays(columns, [*own, *SCORES])

    schema = docs.limit(0).withColumns({n: F.lit(0.0) for n in SCORES}).schema
    return docs.select("*", *_hashes(lang, source)).mapInArrow(run, schema).withColumn(
        "good", has_words & (F.col("quality_score") >= model.threshold))


def drop_bad(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that ``score_quality`` rejects; all columns stay as they are."""
    own = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in (*SCORES, "good")}
    scored = score_quality(docs.withColumnsRenamed(own), labels).where("good").drop(*SCORES, "good")
    return scored.withColumnsRenamed({free: c for c, free in own.items()}).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every document by text, by page and by both, and whether it is good."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return score_quality(docs, labels).select("doc_id", "text_score", "page_score", "quality_score", "good")
