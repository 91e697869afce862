"""Spelling variants grouped by an FM-index over the words read both ways.

Two words are near if they differ by one inserted, deleted or replaced
character.  Then one half of the shorter word is the same in both.  The search
matches that half exactly and allows one error across the other: in the second
half reading forwards, in the first half reading backwards.  An index over the
delimited words, each written in both directions, answers both searches by
intervals of ranks.

No task holds the whole vocabulary.  Words meet where all but a quarter of the
shorter one agrees, so even a beginning that very many words share is dealt
over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.arrays import whole_groups
from tardy.llm.staging import stage
from tardy.session import ship_package
from tardy.tables import table_path

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 5
MIN_COUNT = 3
TYPO_EVERY = 97  # one in so many words of a document loses a character
INDEXED_ROWS = 100_000  # words indexed at once in a task

FORWARD, BACKWARD = ">", "<"


# --- words and how often they occur -------------------------------------------

def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                typo_every: int = TYPO_EVERY) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs``.

    Words are runs of Latin letters with A-Z in lower case.  So that a clean
    corpus has variants to group, a word loses one character where the CRC-32
    of ``<doc_id>:<word>`` is a multiple of ``typo_every``: the one at this
    number modulo the word's length.  Null texts have no words; a null
    ``doc_id`` counts as empty text.
    """
    runs = F.explode(F.split(F.translate("text", UPPER, LOWER), f"[^{LETTERS}]+"))
    words = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), runs.alias("run")).where(
        F.length("run") >= min_length)
    crc = words.select("run", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")).alias("h"))
    at = (F.col("h") % F.length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return (crc.select(F.when(F.col("h") % typo_every == 0, cut).otherwise(F.col("run")).alias("word"))
            .where(F.length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


# --- the index ----------------------------------------------------------------

class PrefixIndex:
    """FM-index over delimited texts: which texts begin with a pattern, as an interval of ranks.

    Every prefix of every text, read from its end, has a row; rows are sorted.
    All rows of one pattern are neighbours, and ``extend`` finds the interval of
    the pattern with one more character from the order of the next characters.
    ``state`` numbers the prefixes text by text, the empty one first.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        """``codes`` are the characters of all texts from 1 on, ``lengths`` the texts' lengths."""
        self.first = np.concatenate([[0], np.cumsum(lengths + 1)])
        self.size = int(self.first[-1])
        last = np.zeros(self.size + 1, np.int64)
        inside = np.ones(self.size, bool)
        inside[self.first[:-1]] = False
        last[:-1][inside] = codes
        self.ahead = last[1:]  # the character after each prefix; 0 at the text's end
        self.text = np.repeat(np.arange(len(lengths)), lengths + 1)
        depth = np.arange(self.size) - self.first[self.text]
        self.symbols = int(codes.max(initial=0)) + 1
        rank = self._ranks(last[:-1], depth)
        self.order = np.argsort(rank, kind="stable")
        row = np.empty(self.size, np.int64)
        row[self.order] = np.arange(self.size)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(rank))])
        self.node = rank
        follows = self.ahead > 0
        self.steps = np.sort(self.ahead[follows] * self.size + row[follows])
        self.ends = np.sort(row[~follows])
        # The characters that follow each pattern, with the interval after taking one.
        pairs = np.unique(rank[follows] * self.symbols + self.ahead[follows])
        self.branch_from = np.searchsorted(pairs // self.symbols, np.arange(len(bounds)))
        self.branch = pairs % self.symbols
        parents = pairs // self.symbols
        self.branch_low, self.branch_high = self.extend(bounds[parents], bounds[parents + 1], self.branch)

    def _ranks(self, last: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Place of each prefix in the order of all, read backwards; equal prefixes share it."""
        bits = max(self.symbols.bit_length(), 1)
        width = max(62 // bits, 1)
        key = np.zeros(self.size, np.int64)
        for back in range(width):
            part = np.zeros(self.size, np.int64)
            part[back:] = last[:self.size - back]
            part[depth < back] = 0
            key = (key << bits) | part
        rank = np.unique(key, return_inverse=True)[1]
        while width <= depth.max(initial=0):
            earlier = np.zeros(self.size, np.int64)
            earlier[width:] = rank[:self.size - width]
            earlier[depth < width] = 0
            rank = np.unique(rank * (self.size + 1) + earlier, return_inverse=True)[1]
            width *= 2
        return rank

    def extend(self, low: np.ndarray, high: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals [low, high) of patterns after adding one character to each; empty if none goes on so."""
        texts = len(self.first) - 1
        return (texts + np.searchsorted(self.steps, codes * self.size + low),
                texts + np.searchsorted(self.steps, codes * self.size + high))

    def whole(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The text that equals each pattern, -1 if none; texts must be distinct."""
        at = np.searchsorted(self.ends, low)
        row = np.append(self.ends, self.size)[at]
        found = np.full(len(low), -1)
        found[row < high] = self.text[self.order[row[row < high]]]
        return found


def spread(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [start, stop), and which range each comes from."""
    counts = np.maximum(stops - starts, 0)
    which = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(which)) + np.repeat(starts - (np.cumsum(counts) - counts), counts), which


def one_error(index: PrefixIndex, text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> Iterator[tuple]:
    """Texts that differ from ``text`` by one character replaced, or one more, in [start, stop).

    What precedes the error has to match exactly, and so has what follows it.
    Yields text, found text, place, whether a character was added, and that
    character.  Of equal places for an added character only the last one
    counts, so that no text is found twice.  A ``stop`` past the text's end
    allows an added character there too.
    """
    place, which = spread(start, stop)
    state = index.first[text[which]] + place
    node = index.node[state]
    branch, of = spread(index.branch_from[node], index.branch_from[node + 1])
    changed = index.branch[branch] != index.ahead[state[of]]
    branch, of = branch[changed], of[changed]
    for added in (False, True):
        at = state[of] + (0 if added else 1)
        live = np.arange(len(of)) if added else np.flatnonzero(index.ahead[state[of]] > 0)
        low, high, at = index.branch_low[branch][live], index.branch_high[branch][live], at[live]
        while len(live):
            code = index.ahead[at]
            done = code == 0
            found = index.whole(low[done], high[done])
            hit = live[done][found >= 0]
            yield text[which[of[hit]]], found[found >= 0], place[of[hit]], added, index.branch[branch[hit]]
            low, high = index.extend(low[~done], high[~done], code[~done])
            live, at = live[~done], at[~done] + 1
            going = low < high
            live, low, high, at = live[going], low[going], high[going], at[going]


# --- near words ---------------------------------------------------------------

def _regions(backward: bool, length: Column) -> list[tuple[Column, Column]]:
    """The quarters of a word of ``length`` characters in which a search looks for the error."""
    half = F.floor(length / 2)
    start = length - half if backward else half
    middle = start + F.floor((length - start) / 2)
    return [(start, middle), (middle, length)]


def meeting_rows(words: DataFrame) -> DataFrame:
    """Each word once for every quarter that may hold an error, under a hash of the rest.

    ``start`` and ``stop`` are the places to search, in the last quarter also
    the word's end.  They are null for rows that only wait to be found: a word
    also meets those that are one character shorter.
    """
    rows = []
    size = F.length("word")
    waiting = F.lit(None).cast("int")
    for backward in (False, True):
        text = F.reverse("word") if backward else F.col("word")
        for part in range(2):
            start, stop = _regions(backward, size)[part]
            shorter = _regions(backward, size - 1)[part]

            def rest(start: Column, behind: Column) -> Column:
                return F.xxhash64(F.lit(backward), F.lit(part), F.substring(text, F.lit(1), start.cast("int")),
                                  F.substring(text, (size - behind + 1).cast("int"), behind.cast("int")))

            own, other = rest(start, size - stop), rest(shorter[0], size - 1 - shorter[1])
            for key, first, behind in ((own, start, stop + part), (F.when(own != other, other), waiting, waiting)):
                rows.append(F.when(key.isNotNull(), F.struct(
                    key.alias("key"), F.lit(backward).alias("backward"), first.cast("int").alias("start"),
                    behind.cast("int").alias("stop"))))
    return words.select("word", "n", F.explode(F.array_compact(F.array(*rows))).alias("row")).select(
        "row.*", "word", "n")


def near_in_table(table: pa.Table) -> pa.RecordBatch:
    """Near words among the rows of ``meeting_rows`` in ``table``: ``word``, ``near``, ``near_n``."""
    table = table.combine_chunks()
    words, backward = table.column("word").combine_chunks(), table.column("backward").combine_chunks()
    marked = pc.binary_join_element_wise(
        pc.if_else(backward, BACKWARD, FORWARD), pc.if_else(backward, pc.utf8_reverse(words), words), "")
    coded = marked.dictionary_encode()
    text = coded.indices.to_numpy()
    lengths = pc.utf8_length(coded.dictionary).to_numpy().astype(np.int64)
    points = np.frombuffer("".join(coded.dictionary.to_pylist()).encode("utf-32-le"), np.uint32)
    codes = np.unique(points, return_inverse=True)[1] + 1
    index = PrefixIndex(codes, lengths)
    sample = np.empty(len(lengths), np.int64)  # a row of each text
    sample[text] = np.arange(len(text))

    ask = np.flatnonzero(table.column("start").is_valid().to_numpy())
    start, stop = (table.column(c).fill_null(0).to_numpy()[ask].astype(np.int64) + 1 for c in ("start", "stop"))
    asked = text[ask]
    reversed_ = backward.to_numpy(zero_copy_only=False)
    # Where a run of one character begins: adding to a run is the same at all its places.
    flat = np.concatenate([[0], index.ahead[:-1]])
    changes = np.concatenate([[True], flat[1:] != flat[:-1]])
    run = np.maximum.accumulate(np.where(changes, np.arange(index.size), 0))
    out = []
    for one, other, place, added, code in one_error(index, asked, start, stop):
        if added:
            # Reading backwards, leave out what also reads as an addition to the second half.
            state = index.first[one] + place
            earliest = np.where(flat[state] == code, run[state] - 1, state) - index.first[one]
            size = lengths[one] - 1
            keep = ~reversed_[sample[one]] | (earliest > size - size // 2 + 1)
            one, other = one[keep], other[keep]
            out.append((other, one))
        out.append((one, other))
    one, other = (sample[np.concatenate([pair[i] for pair in out] or [[]]).astype(np.int64)] for i in (0, 1))
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(one)), words.take(pa.array(other)), table.column("n").combine_chunks().take(pa.array(other))],
        ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words among the distinct ``word`` of ``words``, in both orders, with the count ``near_n``."""
    ship_package(words.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", INDEXED_ROWS):
            yield near_in_table(table)

    rows = meeting_rows(words).repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(search, "word string, near string, near_n long")


# --- groups -------------------------------------------------------------------

def group_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for distinct words with their counts ``n``.

    The form of a word is its most frequent near word (of equals the first in
    code-point order) if that is at least twice as frequent; else null.  The
    root is where the forms lead, the word itself if it has none.  As counts
    double from form to form, a word is a few steps from its root, and each
    round of the search for roots doubles the steps taken.
    """
    best = near_words(words).groupBy(F.col("word").alias("of")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near"))).alias("best"))
    form = F.when(-F.col("best.minus_n") >= 2 * F.col("n"), F.struct(F.col("best.near"), -F.col("best.minus_n")))
    forms = stage(words.join(best, words["word"] == best["of"], "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        form["near"].alias("form"), form["col2"].alias("form_n")), "word_forms")

    leads = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = leads.select(F.col("word").alias("via"), F.col("root").alias("next"))
        leads = stage(leads.join(ahead, leads["root"] == ahead["via"], "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if leads.where("moved").isEmpty():
            break
        leads = leads.drop("moved")
    roots = leads.select(F.col("word").alias("of"), "root")
    return forms.join(roots, forms["word"] == roots["of"], "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frequent words of all documents, each with the form that it is a variant of."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return group_variants(stage(word_counts(docs), "word_counts"))
