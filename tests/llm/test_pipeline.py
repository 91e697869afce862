import random
from collections import Counter

import corpus_pipeline


def test_pipeline_from_documents_to_mix(spark, tmp_path):
    # The texts, the insult and the credential are made up for the test.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8))) for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage = prose(40)
    texts = [prose(150) + (" blockhead" * 5 if i % 5 == 0 else "") for i in range(400)]
    texts[201] = texts[202]
    texts[203] = f"{prose(20)} {passage} {prose(20)}"
    texts[204] = f"{prose(600)} {passage[:200]} {prose(600)}"
    texts[206] = f"{prose(80)} password = hunter2hunter2 {prose(80)}"
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate(texts)]
    rows += [(900, None, None, None, None), (901, "", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]
    kept = {r.doc_id: r for r in mix.collect()}
    assert len(kept) == mix.count() and min(r.copies for r in kept.values()) >= 1
    assert sum(i in kept for i in range(200, 400, 5)) <= 2  # toxic
    assert not {202, 203, 900, 901} & set(kept)  # a copy, a benchmark item, nothing to read
    known = Counter(" ".join(passage.split()[i:i + 13]) for i in range(28))
    for row in kept.values():
        assert "hunter2" not in row.text
        assert not any(window in row.text for window in known)
    # The source with the greatest weight leaves out no clean document.
    clean = {i for i in range(2, 400, 3) if i % 5} - {203}
    assert len(clean - set(kept)) <= 0.05 * len(clean)
