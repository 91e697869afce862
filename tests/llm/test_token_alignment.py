"""Alignment of two tokenizers against a plain computation text by text."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tardy.llm.token_alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, align_tokens, byte_letters, token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]


def ends_of(tokens):
    total, ends = 0, []
    for token in tokens:
        total += len(token)
        ends.append(total)
    return ends


def expected_rows(rows):
    plain = Tokenizer.from_file(FILES[0])
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = byte_letters()
    aligned = []
    for doc_id, text in rows:
        a = plain.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_tokens = [bytes(letters[c] for c in plain.id_to_token(i)) for i in a]
        b_tokens = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
                    else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_tokens) == b"".join(b_tokens) == f" {text}".encode():
            aligned.append((doc_id, [], [], [], ""))
            continue
        a_ends, b_ends = ends_of(a_tokens), ends_of(b_tokens)
        b_at = dict(zip(b_ends, b))
        links = [(i, b_at[end]) for i, end in zip(a, a_ends) if end in b_at]
        groups, of_a, of_b, j = [], [], [], 0
        for i, end in zip(a, a_ends):
            of_a.append(str(i))
            while j < len(b) and b_ends[j] <= end:
                of_b.append(str(b[j]))
                j += 1
            if end in b_at:
                groups.append(f"{','.join(of_a)}|{','.join(of_b)}")
                of_a, of_b = [], []
        aligned.append((doc_id, a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for row in aligned for link in row[3])
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return Counter((doc_id, len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links),
                    sum(counts[x] for x in links), digest) for doc_id, a, b, links, digest in aligned)


@pytest.fixture(scope="module")
def odd_texts(spark, corpus):
    """Made-up texts beside the corpus: names of special tokens, lone bytes, long white space."""
    texts = ["<|endoftext|> and <s> or </s>", "a▁b", "  two  blanks  ", "\n\t\r\n", " ", "naïve café ☃ 🙂🙂", "<0x41> 'll don't",
             "1234567 ,,,;; 　x", "word " + " " * 150_000 + "end"]
    rows = [(1000 + i, t) for i, t in enumerate(texts)]
    short = corpus.select("doc_id", "text").where("text IS NULL OR length(text) < 3000")
    return short.union(spark.createDataFrame(rows, "doc_id long, text string"))


def test_rows_equal_a_plain_computation(spark, odd_texts, tmp_path):
    odd_texts.write.parquet(f"{tmp_path}/documents.parquet")
    got = Counter(tuple(r) for r in token_alignment(spark, str(tmp_path)).collect())
    assert got == expected_rows([tuple(r) for r in odd_texts.collect()])


def test_columns_and_no_documents(spark, no_documents):
    aligned = align_tokens(no_documents, *FILES)
    assert aligned.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert aligned.count() == 0
