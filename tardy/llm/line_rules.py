"""Line-first cleaning: drop failing lines, then documents that lose too much.

All of it runs in Spark's own column expressions, one pass over each text and
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.columns import free_name, indices, let, words_by
from tardy.tables import table_path

SPACES = r"\x20\x09-\x0D"
SYMBOLS = r"#*$%&|<>"
REPEAT_WINDOW = 5  # words
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A document that keeps less than this share of its words is rejected.
MIN_KEPT_PERCENT = 50

# Line rules, each over the words and the text of a line.
MAX_MARKS_PER_WORD = 0.5  # symbols and shouted marks, as in "Buy### now!!"
MIN_SEPARATORS_PER_WORD = 0.3  # as in "Home | News | Sport |"
BOILERPLATE = (r"(?i)\b(all rights reserved|accept (all )?cookies|cookie policy|privacy policy|terms of "
               r"(use|service)|enable javascript|click here|sign up (now|for)|log in to|read more|"
               r"share (this|on)|subscribe to|lorem ipsum)\b")
# Such phrases are boilerplate where they make up this share of a line's characters; prose may mention them.
MIN_BOILERPLATE_SHARE = 0.5


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside ``window``-word sequences that occur twice or more in the array."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        indices(F.size(h) - window + 1), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(window)))))

    def covered(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def twice(p: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.coalesce(F.get(p, i)["g"] == F.get(p, j)["g"], F.lit(False))

            return F.filter(indices(F.size(p)), lambda i: same(i, i - 1) | same(i, i + 1))

        starts = let(placed, lambda p: F.sort_array(F.transform(twice(p), lambda i: F.get(p, i)["i"])))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
            lambda a, i: F.struct((i + window).alias("upto"),
                                  (a["n"] + i + window - F.greatest(i, a["upto"])).alias("n")),
            lambda a: a["n"])

    return let(windows, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0))


def line_fails(line: Column) -> Column:
    """Whether the punctuation, navigation or boilerplate rule rejects a line."""
    words = F.regexp_count(line, F.lit(f"[^{SPACES}]+"))
    marks = F.regexp_count(line, F.lit(r"[#*$%&<>]+|[!?]{2,}"))
    separators = F.regexp_count(line, F.lit(r"[|»›•]"))
    return ((words > 0) & ((marks > words * MAX_MARKS_PER_WORD)
                           | ((separators > 1) & (separators > words * MIN_SEPARATORS_PER_WORD))
                           | (line.rlike(BOILERPLATE) & (F.length(F.regexp_replace(line, BOILERPLATE, ""))
                                                         <= F.length(line) * (1 - MIN_BOILERPLATE_SHARE)))))


def clean_lines(docs: DataFrame) -> DataFrame:
    """Measure every document, remove its failing lines and judge what is left.

    Adds to ``docs``: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``base_failed`` (too short or too repetitive),
    ``clean_text`` (the lines that pass), ``n_clean_words`` and ``kept``.
    A null or empty text has no words and is not kept.  Rows are judged one by
    one, so repeated rows get equal results; columns of ``docs`` with one of
    these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = words_by(text, SPACES)
    lines = F.split(text, "\n")
    with_words = F.filter(lines, lambda x: x.rlike(f"[^{SPACES}]"))
    counts = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"),
                                           repeated_words(w).cast("long").alias("repeated")))
    duplicates = let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    # Stripping most characters by one pattern is cheaper than counting matches.
    word_chars = F.length(F.regexp_replace(text, f"[{SPACES}]+", ""))
    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))
    clean = F.array_join(F.filter(lines, lambda x: ~line_fails(x)), "\n")
    measures = free_name(docs, "measures")
    measured = docs.withColumns({
        measures: F.struct(counts.alias("words"), word_chars.cast("long").alias("word_chars"),
                             symbols.cast("long").alias("n_symbols"),
                             duplicates.cast("long").alias("n_dup_lines")),
        "clean_text": clean})
    return (measured.withColumns({
                "n_words": F.col(f"{measures}.words.n"), "word_chars": F.col(f"{measures}.word_chars"),
                "n_symbols": F.col(f"{measures}.n_symbols"), "n_dup_lines": F.col(f"{measures}.n_dup_lines"),
                "n_repeat_words": F.col(f"{measures}.words.repeated"),
                "n_clean_words": F.regexp_count("clean_text", F.lit(f"[^{SPACES}]+")).cast("long")})
            .drop(measures)
            .withColumn("base_failed", F.expr(
                f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"))
            .withColumn("kept", F.expr(
                f"NOT base_failed AND 100 * n_clean_words >= {MIN_KEPT_PERCENT} * n_words")))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and word measures of every document, and whether it is kept."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                    "n_repeat_words", "n_clean_words", "base_failed", "kept")
