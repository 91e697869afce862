"""Near words and their forms against a comparison of every two words."""

import random
import zlib
from collections import Counter

import pytest

from tardy.llm.spelling import group_variants, near_words, spelling_variants, word_counts

LETTERS = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") | {chr(c) for c in range(0xC0, 0x100)}


def is_near(a, b):
    """One character replaced, or one more in the longer word."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_groups(counts):
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if is_near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 2 * n else None, len(near))
    rows = set()
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows.add((word, form, root, counts[word], n_near, counts[form] if form else None))
    return rows


def runs(text):
    word = ""
    for c in text + " ":
        if c in LETTERS:
            word += c
        elif word:
            yield "".join(x.lower() if x < "\x80" else x for x in word)
            word = ""


def expected_counts(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in runs(text or ""):
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


@pytest.fixture(scope="module")
def vocabulary():
    """Made-up words of few letters, so that many are near: runs, repeats, very long ones."""
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(700)}
    words |= {"a" * n for n in range(5, 14)} | {"a" * n + "b" + "a" * m for n in range(4) for m in range(4, 8)}
    long = "".join(rng.choices("xyz", k=300))
    words |= {long, long[:150] + long[151:], long + "x", "q" + long[1:], long[::-1]}
    return {w: rng.choice([3, 3, 4, 6, 9, 20, 80]) for w in sorted(words)}


def test_groups_equal_a_full_comparison(spark, vocabulary):
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n long").repartition(3)
    rows = [tuple(r) for r in group_variants(words).collect()]
    assert len(rows) == len(vocabulary)
    assert set(rows) == expected_groups(vocabulary)


def test_every_near_pair_once(spark, vocabulary):
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n long")
    pairs = Counter((r["word"], r["near"]) for r in near_words(words).collect())
    assert pairs == Counter((a, b) for a in vocabulary for b in vocabulary if is_near(a, b))


def test_word_counts(spark, corpus):
    extra = spark.createDataFrame([(i, "Straße COLOUR colour Àéîõü×÷ colour's x1colour " * 3) for i in range(300)],
                                  "doc_id long, text string")
    docs = corpus.select("doc_id", "text").union(extra)
    got = {r["word"]: r["n"] for r in word_counts(docs).collect()}
    assert got == expected_counts([tuple(r) for r in docs.collect()])
    assert "colour" in got and "colou" in got


def test_query_over_tables(spark, corpus, tmp_path):
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {tuple(r) for r in spelling_variants(spark, str(tmp_path)).collect()}
    assert rows == expected_groups(expected_counts([(r["doc_id"], r["text"]) for r in corpus.collect()]))


def test_no_words(spark, no_documents):
    assert group_variants(word_counts(no_documents)).count() == 0
