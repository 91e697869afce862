"""How the tokens of two tokenizers line up in the same texts.

A byte-level tokenizer and a piece tokenizer cut every text differently.  Where
tokens of both end at the same byte, they are linked; these places cut the
tokens into groups that cover the same bytes.  How often each pair of ids is
linked in the whole corpus tells which tokens stand for each other.

Texts are tokenised once.  Arrow does the work on columns of whole blocks: lists
are flattened with the row that each token comes from, cumulative sums give the
ends of tokens within their text, and a hash join finds the ends that agree.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.arrays import buffer_of, text_blocks
from tardy.llm.staging import stage
from tardy.session import ship_package
from tardy.tables import table_path

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"

# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED_DDL = ("doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "links array<int>")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order for those from U+0100.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and every pair of ids that can be linked.

    Tokens that end at the same byte end alike, so one of a linked pair is the
    end of the other.  The tokens' lengths bound the number of such pairs,
    whatever the corpus holds; ``pairs`` has them in order.
    """

    def __init__(self, byte_tokenizer: bytes, piece_tokenizer: bytes):
        import sentencepiece
        import tiktoken

        self.source = byte_tokenizer.decode()
        rules = json.loads(self.source)
        vocabulary, letters = rules["model"]["vocab"], byte_letters()
        special = {t["content"] for t in rules["added_tokens"]}
        ranks = {bytes(letters[c] for c in text): i for text, i in vocabulary.items() if text not in special}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in rules["model"]["merges"]]
        # Ids in the order of their merges are ranks, which the faster library works by.
        self.ranked = merged == sorted(merged) and tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_tokenizer)
        piece_bytes = [self._piece(i) for i in range(self.pieces.vocab_size())]
        byte_tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            byte_tokens[i] = token
        self.tokens = [pa.array(t, pa.binary()) for t in (byte_tokens, piece_bytes)]
        self.n_pieces = len(piece_bytes)
        self.pairs = self._linkable(byte_tokens, piece_bytes)
        # Ids as text, with each mark that can follow one in a list of groups.
        self.marked = pa.array([f"{i}{mark}" for mark in ",|" for i in range(len(byte_tokens))]
                               + [f"{i}{mark}" for mark in (",", ";", "") for i in range(self.n_pieces)])

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        if self.pieces.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return b"" if self.pieces.is_control(i) or self.pieces.is_unknown(i) else piece.replace("\u2581", " ").encode()

    def _linkable(self, byte_tokens: list[bytes], pieces: list[bytes]) -> np.ndarray:
        ids: tuple[dict, dict] = defaultdict(list), defaultdict(list)
        for known, tokens in zip(ids, (byte_tokens, pieces)):
            for i, token in enumerate(tokens):
                if token:
                    known[token].append(i)
        pairs = {a * self.n_pieces + b for a, token in enumerate(byte_tokens) for k in range(len(token))
                 for b in ids[1].get(token[k:], ())}
        pairs |= {a * self.n_pieces + b for b, token in enumerate(pieces) for k in range(1, len(token))
                  for a in ids[0].get(token[k:], ())}
        return np.array(sorted(pairs), np.int64)

    @functools.cached_property
    def plain(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def byte_ids(self, text: str) -> np.ndarray:
        """Ids of the byte-level tokenizer; names of special tokens in ``text`` are ordinary text."""
        if self.ranked:
            try:
                return self.ranked.encode_to_numpy(text, allowed_special=set(), disallowed_special=())
            except ValueError:  # white space so long that the pattern fails on it
                pass
        return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=1)
def tokenizers_of(byte_tokenizer: bytes, piece_tokenizer: bytes) -> Tokenizers:
    """The tokenizers, made once in each worker process."""
    return Tokenizers(byte_tokenizer, piece_tokenizer)


# --- one block of texts -------------------------------------------------------

def _flat(ids: pa.ListArray, keep: np.ndarray, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, rows and ends within their text of the tokens in rows to ``keep``."""
    flat, row = pc.list_flatten(ids).to_numpy(), pc.list_parent_indices(ids).to_numpy()
    flat, row = flat[keep[row]], row[keep[row]]
    ends = np.cumsum(pc.binary_length(tokens).to_numpy()[flat].astype(np.int64))
    begins = np.concatenate([[0], ends])[np.searchsorted(row, np.arange(len(keep)))]
    return flat, row, ends - begins[row]


def _joined_equal(ids: pa.ListArray, tokens: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Whether the bytes of each row's tokens, joined, are its text."""
    data, ends = buffer_of(tokens.take(pc.list_flatten(ids)))
    bounds = ends[ids.offsets.to_numpy()]
    return np.array([b - a == len(t) and data[a:b].tobytes() == t for a, b, t in zip(bounds[:-1], bounds[1:], texts)], bool)


def align_block(known: Tokenizers, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row of ``ALIGNED_DDL`` for each text."""
    texts = [t or "" for t in texts.to_pylist()]
    spaced = [f" {t}" if t else "" for t in texts]
    byte_ids = [known.byte_ids(t) if t else np.zeros(0, np.uint32) for t in spaced]
    lists = (pa.ListArray.from_arrays(np.cumsum([0, *map(len, byte_ids)], dtype=np.int32),
                                      pa.array(np.concatenate(byte_ids).astype(np.int32))),
             pa.array(known.pieces.encode(texts, num_threads=1), pa.list_(pa.int32())))
    expected = [t.encode() for t in spaced]
    keep = np.logical_and(*(_joined_equal(ids, tokens, expected) for ids, tokens in zip(lists, known.tokens)))
    (a, a_row, a_end), (b, b_row, b_end) = (_flat(ids, keep, tokens) for ids, tokens in zip(lists, known.tokens))

    span = max(map(len, expected)) + 1
    joined = pa.table({"end": a_row * span + a_end, "a": np.arange(len(a))}).join(
        pa.table({"end": b_row * span + b_end, "b": np.arange(len(b))}), "end", join_type="inner", use_threads=False)
    partner = np.full(len(a), -1)
    partner[joined["a"].to_numpy()] = joined["b"].to_numpy()
    last_a = np.flatnonzero(partner >= 0)
    last_b = partner[last_a]
    links = np.searchsorted(known.pairs, a[last_a].astype(np.int64) * known.n_pieces + b[last_b])

    # Within each group the tokens of the first tokenizer stand before those of the second.
    group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[last_a], mark_b[last_b] = 1, 1
    mark_b[np.flatnonzero(np.diff(b_row, append=-1))] = 2
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = a + mark_a * len(known.tokens[0])
    written[np.arange(len(b)) + np.append(last_a + 1, len(a))[group_b]] = (
        b + mark_b * known.n_pieces + 2 * len(known.tokens[0]))
    data, ends = buffer_of(known.marked.take(pa.array(written)))

    rows = len(texts)
    n_a, n_b, n_links = (np.bincount(r, minlength=rows) for r in (a_row, b_row, a_row[last_a]))
    bounds = ends[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    hashes = [hashlib.sha256(data[start:stop]).hexdigest() if stop > start else ""
              for start, stop in zip(bounds[:-1], bounds[1:])]
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(n_a), pa.array(n_b), pa.array(n_links), pa.array(n_links), pa.array(hashes),
         pa.ListArray.from_arrays(np.cumsum([0, *n_links], dtype=np.int32), pa.array(links.astype(np.int32)))],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])


# --- the corpus ---------------------------------------------------------------

LINKS_AT_ONCE = 1 << 20


def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with about ``LINKS_AT_ONCE`` links, one row at least."""
    for batch in batches:
        ends = batch.column("links").offsets.to_numpy()
        row = 0
        while row < batch.num_rows:
            stop = max(int(np.searchsorted(ends, ends[row] + LINKS_AT_ONCE, "right")) - 1, row + 1)
            yield batch.slice(row, stop - row)
            row = stop


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in a task; a row for each pair at most."""
    total = pa.table({"pair": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
    for batch in link_blocks(batches):
        links = pa.table({"pair": pc.list_flatten(batch.column("links"))})
        counts = links.group_by("pair", use_threads=False).aggregate([("pair", "count")])
        total = pa.concat_tables([total, counts.rename_columns({"pair_count": "n"}).select(["pair", "n"])]).group_by(
            "pair", use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).select(["pair", "n"])
    yield from total.to_batches()


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """One row for each of ``docs``: its ``doc_id`` and how its tokens line up.

    ``byte_tokenizer`` (A) and ``piece_tokenizer`` (B) are files of a byte-level
    vocabulary in JSON and of a piece model.  A reads the text behind a blank;
    B adds one itself.  ``n_a``, ``n_b``: tokens.  ``n_groups``: shortest runs
    of tokens that cover the same bytes; ``groups_sha256`` is the hash of their
    ids, as in ``a1,a2|b1;a3|b2,b3``.  ``n_links``: pairs of tokens that end at
    the same byte.  ``count_sum``: how often the corpus links the ids of these
    pairs, summed.  ``n_best``: pairs whose B id the corpus links with no other
    id more often.  Null and empty texts, and texts that the tokens do not give
    back byte for byte, have zeros and an empty hash.

    The counts that every task gets have one number for each pair of ids of
    which one ends like the other, a few hundred thousand for common
    vocabularies and however large the corpus.
    """
    ship_package(docs.sparkSession)
    files = []
    for path in (byte_tokenizer, piece_tokenizer):
        with open(path, "rb") as file:
            files.append(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers_of(*files)
        for batch in text_blocks(batches):
            yield align_block(known, batch.column("doc_id"), batch.column("text"))

    aligned = stage(docs.select("doc_id", "text").mapInArrow(align, ALIGNED_DDL.format(id=id_type)), "aligned_tokens")
    counted = (aligned.select("links").mapInArrow(_counted, "pair int, n long")
               .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs, n_pieces = tokenizers_of(*files).pairs, tokenizers_of(*files).n_pieces
    counts = np.zeros(len(pairs), np.int64)
    counts[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    highest = np.zeros(n_pieces, np.int64)
    np.maximum.at(highest, pairs % n_pieces, counts)
    best = counts == highest[pairs % n_pieces]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in link_blocks(batches):
            lists = batch.column("links")
            links, row = pc.list_flatten(lists).to_numpy(), pc.list_parent_indices(lists).to_numpy()
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            sums = [np.concatenate([[0], np.cumsum(of[links], dtype=np.int64)]) for of in (best, counts)]
            columns = batch.columns[:-1] + [pa.array(s[bounds[1:]] - s[bounds[:-1]]) for s in sums]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "n_best", "count_sum"])

    return aligned.mapInArrow(score, ALIGNED_DDL.format(id=id_type).replace("links array<int>", "n_best long, count_sum long"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up in every document.

    Their files lie in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(spark.read.parquet(table_path(tables_dir, "documents")),
                           os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
