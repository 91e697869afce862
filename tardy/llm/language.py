"""Language of documents by a convolutional network over bytes.

Filters of several widths slide over the bytes of a text.  In every window of
fixed length the strongest answer of each filter counts, and a softmax turns
these into probabilities of the languages.  A document's probabilities are the
mean of its windows, by the bytes they hold, so mixed texts score lower.

The network is trained with numpy on labelled documents.  A filter sees one
byte at a time through a table of weights; to score a corpus, the tables of
neighbouring bytes are added beforehand, so that a byte costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.arrays import buffer_of, text_blocks
from tardy.session import ship_package
from tardy.tables import table_path

MAX_LANGUAGES = 256  # languages to learn, the most frequent ones
DOCUMENTS_EACH = 1500  # labelled documents to learn from for each language, by hash order
WINDOWS_EACH = 4  # windows of each of these, evenly spaced
WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)  # bytes that a filter covers
FILTERS = 16  # of each width
EPOCHS, BATCH, RATE = 8, 64, 0.01
UNDETERMINED = "und"

# Bytes as the network sees them: A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def windows_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in windows one after the other, padded with zeros.

    Also the row and the number of bytes of each window; an empty text has none.
    """
    data, ends = buffer_of(column)
    sizes = np.diff(ends)
    counts = -(-sizes // WINDOW)
    begins = np.concatenate([[0], np.cumsum(counts)[:-1]]) * WINDOW
    padded = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    padded[np.arange(len(data)) + np.repeat(begins - ends[:-1], sizes)] = LOWER[data]
    row = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(row)) - np.repeat(begins // WINDOW, counts)
    return padded.reshape(-1, WINDOW), row, np.minimum(sizes[row] - place * WINDOW, WINDOW)


class ByteNetwork:
    """Filters over bytes, their maximum in each window, and a softmax over the languages."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, seed: int = 2) -> None:
        """Learn from ``windows`` and their languages' numbers by gradient steps with momentum (Adam)."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.out]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        share = np.bincount(labels, minlength=len(self.languages)) / len(labels)
        step, total = 0, EPOCHS * -(-len(labels) // BATCH)
        for _ in range(EPOCHS):
            order = rng.permutation(len(labels))
            for first in range(0, len(order), BATCH):
                some = order[first:first + BATCH]
                slopes = self._slopes(windows[some], labels[some], 1 / (len(share) * share[labels[some]]))
                step += 1
                rate = RATE * (1 - step / (total + 1))
                for w, slope, m, s in zip(weights, slopes, mean, square):
                    m += 0.1 * (slope - m)
                    s += 0.01 * (slope * slope - s)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)

    def _slopes(self, windows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted loss; only the place of its maximum moves a filter."""
        rows = np.arange(len(windows))
        pooled, places = [], []
        for width, table in zip(WIDTHS, self.filters):
            stop = WINDOW - width + 1
            answers = sum(table[k][windows[:, k:k + stop]] for k in range(width))
            places.append(answers.argmax(1))
            pooled.append(np.take_along_axis(answers, places[-1][:, None], 1)[:, 0])
        features = np.column_stack([*pooled, np.ones(len(windows), np.float32)])
        error = softmax(features @ self.out)
        error[rows, labels] -= 1
        error *= weight[:, None] / len(windows)
        back = error @ self.out[:-1].T
        slopes = []
        for i, (width, place) in enumerate(zip(WIDTHS, places)):
            by_filter = back[:, i * FILTERS:(i + 1) * FILTERS]
            slope = [np.bincount((windows[rows[:, None], place + k].astype(np.int64) * FILTERS + np.arange(FILTERS)).ravel(),
                                 by_filter.ravel(), 256 * FILTERS).reshape(256, FILTERS) for k in range(width)]
            slopes.append(np.array(slope, np.float32))
        return [*slopes, features.T @ error]

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Answers of all filters to two neighbouring bytes: to a filter's first two, and to those behind them."""
        two, three, four = self.filters

        def added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (a[:, None] + b[None]).reshape(65536, FILTERS)

        return (np.hstack([added(t[0], t[1]) for t in (two, three, four)]),
                np.hstack([added(three[2], np.zeros_like(three[2])), added(four[2], four[3])]))

    def probabilities(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray],
                      at_once: int = 16) -> np.ndarray:
        """Probability of each language in each window; a few windows at a time stay in the cache."""
        pooled = np.ones((len(windows), len(WIDTHS) * FILTERS + 1), np.float32)
        for first in range(0, len(windows), at_once):
            some = windows[first:first + at_once].astype(np.uint16)
            pairs = some[:, :-1] << 8 | some[:, 1:]
            answers = tables[0][pairs[:, :WINDOW - 3]]
            answers[:, :, FILTERS:] += tables[1][pairs[:, 2:]]
            length = answers.shape[1]
            while length > 1:  # halves are compared as wholes
                half = length // 2
                np.maximum(answers[:, :half], answers[:, length - half:length], out=answers[:, :half])
                length -= half
            pooled[first:first + at_once, :-1] = answers[:, 0]
        return softmax(pooled @ self.out)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evenly spaced windows of each text."""
    for batch in text_blocks(batches):
        windows, row, _ = windows_of(batch.column("text"))
        bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
        spaced = [np.unique(np.linspace(a, b - 1, WINDOWS_EACH).astype(int)) if b > a else np.zeros(0, int)
                  for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("place"), batch.column("lang"), pa.array([windows[s].tobytes() for s in spaced], pa.binary())],
            ["place", "lang", "windows"])


def train(labelled: DataFrame, documents_each: int = DOCUMENTS_EACH) -> ByteNetwork | None:
    """A network for the languages in ``lang`` of ``labelled``; None without a labelled text that has a letter."""
    ship_package(labelled.sparkSession)
    labelled = labelled.select("text", "lang", F.xxhash64("doc_id", "text").alias("place")).where(
        F.col("lang").isNotNull() & has_letter())
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not counts:
        return None
    # The hash deals out a little more than enough; the first by hash order stay.
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, 1.2 * documents_each / r["count"]))])
    drawn = labelled.where(F.pmod("place", F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
    rows = drawn.mapInArrow(_sampled, "place long, lang string, windows binary").collect()
    rows.sort(key=lambda r: (r["place"] % (1 << 20), r["place"], r["lang"]))
    languages = sorted(r["lang"] for r in counts)
    kept = [r for lang in languages for r in [r for r in rows if r["lang"] == lang][:documents_each]]
    network = ByteNetwork(languages)
    network.fit(np.frombuffer(b"".join(r["windows"] for r in kept), np.uint8).reshape(-1, WINDOW),
                np.concatenate([[languages.index(r["lang"])] * (len(r["windows"]) // WINDOW) for r in kept]))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, its probability, for each of ``docs``.

    Every byte of the text counts.  Null texts and texts without a letter are
    ``und`` with score 0; so are all without a network.
    """
    ship_package(docs.sparkSession)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    tables = network and network.tables()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            languages = np.array([*(network.languages if network else []), UNDETERMINED], object)
            best, score = np.full(batch.num_rows, len(languages) - 1), np.zeros(batch.num_rows)
            windows, row, sizes = windows_of(batch.column("text"))
            if network and len(windows):
                weighted = network.probabilities(windows, tables) * sizes[:, None]
                some, first = np.unique(row, return_index=True)
                mean = np.add.reduceat(weighted, first) / np.add.reduceat(sizes, first)[:, None]
                best[some], score[some] = mean.argmax(1), np.minimum(mean.max(1), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.when(has_letter(), F.col("text")).alias("text")).mapInArrow(predict, schema)


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of those that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    network = train(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return identify_languages(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
