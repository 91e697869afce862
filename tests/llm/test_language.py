"""The byte network: held-out accuracy, whole texts, odd rows, and its fast tables against plain filters."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tardy.llm.language import (FILTERS, WIDTHS, ByteNetwork, document_languages, held_out, identify_languages, softmax,
                                train, windows_of)

# Made-up languages: syllables that words are put together from.
SYLLABLES = {"aa": "ka lo mi tu ren sol", "bb": "sch eu wen gro ßen ter", "cc": "ção nh ei ra lh os"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)

    def prose(lang, n):
        parts = SYLLABLES[lang].split()
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))

    rows = [(i, prose(lang, rng.choice([3, 30, 300])), lang) for i in range(600) for lang in [rng.choice(sorted(SYLLABLES))]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)


@pytest.fixture(scope="module")
def network(labelled):
    return train(labelled.where(~held_out()), documents_each=150)


def test_held_out_accuracy(labelled, network):
    right = identify_languages(labelled, network).join(labelled, "doc_id").where(held_out()).agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] >= 0.98 and 0 <= right[1] <= right[2] <= 1


def test_whole_text_counts(spark, network):
    """A long text that goes on in another language than it begins in."""
    start, rest = "kalo mitu rensol " * 40, "schwen großen eutergro " * 400
    docs = spark.createDataFrame([(1, start), (2, start + rest), (2, start + rest)], "doc_id long, text string")
    assert sorted((r[0], r[1]) for r in identify_languages(docs, network).collect()) == [(1, "aa"), (2, "bb"), (2, "bb")]


def test_odd_rows(spark, network):
    rows = [(1, None), (2, ""), (3, " 12 --- \n 🙂"), (None, "kalo mitu"), (5, "x"), (6, "\x00é\x00" + "9" * 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang_pred", F.lit("own"))
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, network).collect()}
    assert got.keys() == {r[0] for r in rows}
    assert all(got[i] == ("und", 0.0) for i in (1, 2, 3))
    assert all(got[i][0] in SYLLABLES for i in (None, 5, 6))


def test_query_never_reads_the_labels_of_held_out_documents(spark, labelled, tmp_path):
    changed = labelled.withColumn("lang", F.when(held_out(), F.lit("zz")).otherwise(F.col("lang")))
    labelled.write.parquet(f"{tmp_path}/a/documents.parquet")
    changed.write.parquet(f"{tmp_path}/b/documents.parquet")
    a, b = (sorted(map(tuple, document_languages(spark, f"{tmp_path}/{d}").collect())) for d in "ab")
    assert a == b and len(a) == 600 and 100 < sum(r[1] for r in a) < 200


def test_no_labels(spark, no_documents):
    assert train(no_documents) is None
    docs = spark.createDataFrame([(1, "kalo")], "doc_id long, text string")
    assert [tuple(r) for r in identify_languages(docs, None).collect()] == [(1, "und", 0.0)]
    assert identify_languages(no_documents, None).count() == 0


def test_tables_equal_plain_filters():
    network = ByteNetwork(["a", "b"])
    windows, row, sizes = windows_of(pa.array(["héllo Wörld", None, "", "x" * 700, "ab " * 300]))
    assert row.tolist() == [0, 3, 3, 3, 4, 4, 4, 4] and sizes.sum() == 13 + 700 + 900
    plain = np.ones((len(windows), len(WIDTHS) * FILTERS + 1))
    for n, window in enumerate(windows):
        for w, (width, table) in enumerate(zip(WIDTHS, network.filters)):
            answers = [sum(table[k][window[i + k]] for k in range(width)) for i in range(len(window) - 3)]
            plain[n, w * FILTERS:(w + 1) * FILTERS] = np.max(answers, axis=0)
    assert np.allclose(network.probabilities(windows, network.tables()), softmax(plain @ network.out), atol=1e-5)
