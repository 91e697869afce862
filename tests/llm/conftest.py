import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, seed string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up texts with copies, shared passages, periodic, empty, null and repeated rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage, long = prose(60), prose(9000)
    texts = [prose(rng.randint(1, 200)) for _ in range(20)]
    texts += [texts[3], texts[4] + " tail", "head " + texts[4], prose(30) + " " + passage + "\n" + prose(20),
              passage, prose(5) + "\t" + passage, "ab " * 80, "ab " * 90 + prose(9), "x" * 450, long,
              long[:20000] + " été — " + long[20000:], "", None, " \n ", "é" * 120, "é" * 130, "One two"]
    rows = [(i * 3, t, "en", f"s{i % 4}" if i % 7 else None, None, "clash") for i, t in enumerate(texts)]
    rows += [rows[3], rows[5], (6, prose(50), None, None, None, "clash"), (None, passage, "en", "s1", 5, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
