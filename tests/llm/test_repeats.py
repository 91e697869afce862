from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tardy.llm.arrays import one_array
from tardy.llm.byte_repeats import drop_repeated_bytes, equal_suffixes
from tardy.llm.passage_repeats import drop_repeated_passages


def distinct_rows(corpus):
    rows = [(r.doc_id, r.text or "") for r in corpus.select("doc_id", "text").collect()]
    return rows, sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0))


def test_repeated_words_match_brute_force(corpus):
    rows, distinct = distinct_rows(corpus)
    window, counts = 35, Counter()
    for _, text in distinct:
        words = text.encode().split()
        counts.update(tuple(words[i:i + window]) for i in range(len(words) - window + 1))
    expected = Counter()
    for doc, text in rows:
        words, gone = text.encode().split(), set()
        for i in range(len(words) - window + 1):
            if counts[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        expected[doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    assert Counter(map(tuple, drop_repeated_passages(corpus).collect())) == expected


def test_repeated_bytes_match_brute_force(corpus):
    # An id with two texts has no order of its own, so it stays out here.
    corpus = corpus.where("doc_id IS NULL OR doc_id <> 6")
    rows, distinct = distinct_rows(corpus)
    window, seen, results = 100, set(), {}
    for doc, text in distinct:
        data, gone = text.encode(), set()
        for i in range(len(data) - window + 1):
            if data[i:i + window] in seen:
                gone.update(range(i, i + window))
            seen.add(data[i:i + window])
        spans = sum(i - 1 not in gone for i in gone)
        results[doc, text] = (doc, len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    got = Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in drop_repeated_bytes(corpus).collect())
    assert got == Counter(results[row] for row in rows)


def test_empty_table(no_documents):
    assert drop_repeated_passages(no_documents).collect() == []
    assert drop_repeated_bytes(no_documents).collect() == []


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=60, max_size=200))
def test_suffixes_share_a_class_exactly_if_they_are_equal(values):
    data = np.array(values, np.uint8)
    starts = np.arange(len(data) - 40 + 1)
    classes = equal_suffixes(data, starts, 40)
    strings = [bytes(data[s:s + 40]) for s in starts]
    for i in range(len(starts)):
        for j in range(i):
            assert (classes[i] == classes[j]) == (strings[i] == strings[j])


def test_all_chunks_of_a_column_count():
    column = pa.chunked_array([pa.array([b"ab", None]), pa.array([b"c"])])
    assert one_array(column).to_pylist() == [b"ab", None, b"c"]
    assert pa.types.is_large_binary(one_array(column.slice(3)).type)
