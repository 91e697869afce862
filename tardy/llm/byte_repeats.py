"""Removal of repeated byte strings by sorting suffixes deep-shallow.

Every byte covered by a ``window``-byte string that also starts earlier in
the corpus is removed.  Suffixes that may repeat meet in one task (see
``repeats``), which orders them in two phases: a multikey quicksort on
eight-byte characters down to a shallow depth, then, for the groups that
still agree, a blind trie that branches on the first differing byte only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tardy.llm.arrays import buffer_of, one_array
from tardy.llm.repeats import covered, keyed_texts, original_id, repeated_spans, window_runs
from tardy.session import ship_package
from tardy.tables import table_path

WINDOW_BYTES = 100
SEED_BYTES = 24
SHALLOW_CHARS = 4  # of eight bytes each


def characters(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one big-endian number; zeros follow the end."""
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):
        padded = (padded[:-step] << np.uint64(8 * step)) | padded[step:]
    return padded[:len(data) + 1]


def multikey_quicksort(keys: np.ndarray, suffixes: np.ndarray, depth: int):
    """Order ``suffixes`` by ``depth`` characters.

    Returns the order and the first index of each group that agrees on all
    of them.  A suffix that is alone on a character is not looked at again.
    """
    order = np.argsort(keys[suffixes])
    group = np.zeros(len(order), bool)  # True: differs from its predecessor
    group[:1] = True
    for level in range(depth):
        if level:
            alone = group & np.append(group[1:], True)
            open_ = np.flatnonzero(~alone)
            if not len(open_):
                break
            parts = np.cumsum(group)[open_]
            order[open_] = order[open_][np.lexsort((keys[suffixes[order[open_]] + 8 * level], parts))]
        now = keys[np.minimum(suffixes[order] + 8 * level, len(keys) - 1)]
        group[1:] |= now[1:] != now[:-1]
    return order, np.flatnonzero(group)


class BlindTrie:
    """Orders strings of one length, storing only where they branch.

    An inner node is ``[depth, {byte: child}]``; a leaf is ``(string, members)``.
    """

    def __init__(self, string: bytes, member: int):
        self.root: list | tuple = (string, [member])

    def add(self, string: bytes, member: int) -> None:
        node = self.root
        while isinstance(node, list):  # blind descent: any leaf below shares the branch point
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[0] == string:
            node[1].append(member)
            return
        size = len(string)
        differ = int.from_bytes(node[0]) ^ int.from_bytes(string)
        depth = size - (differ.bit_length() + 7) // 8
        other, parent, node = node[0][depth], None, self.root
        while isinstance(node, list) and node[0] < depth:
            parent, node = node, node[1][string[node[0]]]
        leaf = (string, [member])
        if isinstance(node, list) and node[0] == depth:
            node[1][string[depth]] = leaf
            return
        branch = [depth, {other: node, string[depth]: leaf}]
        if parent is None:
            self.root = branch
        else:
            parent[1][string[parent[0]]] = branch

    def classes(self) -> Iterator[list[int]]:
        """Members of equal strings, in the order of the strings."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                yield node[1]
            else:
                stack += [node[1][k] for k in sorted(node[1], reverse=True)]


def equal_suffixes(data: np.ndarray, suffixes: np.ndarray, window: int) -> np.ndarray:
    """For each suffix a class number; equal first ``window`` bytes share a class."""
    depth = min(SHALLOW_CHARS, window // 8)
    order, heads = multikey_quicksort(characters(data), suffixes, depth)
    sizes = np.diff(np.append(heads, len(order)))
    out = np.empty(len(suffixes), np.int64)
    out[order] = np.repeat(np.arange(len(heads)), sizes)
    following, raw = len(heads), data.tobytes()
    for head, size in zip(heads[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        members = order[head:head + size].tolist()
        starts = suffixes[members].tolist()
        trie = BlindTrie(raw[starts[0] + 8 * depth:starts[0] + window], members[0])
        for at, member in zip(starts[1:], members[1:]):
            trie.add(raw[at + 8 * depth:at + window], member)
        if isinstance(trie.root, list):
            for same in trie.classes():
                out[same] = following
                following += 1
    return out


def later_copies(window: int):
    """Sorter that marks every window whose bytes also start earlier in the corpus."""
    def sorter(table: pa.Table) -> dict:
        packed = one_array(table.column("packed"))
        frame = table.select(["doc", "version", "start"]).to_pandas()
        frame["run"] = packed.dictionary_encode().indices.to_numpy()
        frame = frame.sort_values(["doc", "version", "start"]).drop_duplicates()
        # Only the earliest of equal runs needs sorting: all of its copies go.
        first = frame.drop_duplicates("run")
        copies = frame[frame.duplicated("run")]
        data, ends = buffer_of(packed.dictionary_encode().dictionary.take(pa.array(first["run"])))
        counts = np.diff(ends) - window + 1
        owner = np.repeat(np.arange(len(first)), counts)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        classes = equal_suffixes(data, ends[owner] + inner, window)
        # Runs are in corpus order, and so are their windows: the first of a class stays.
        _, earliest = np.unique(classes, return_index=True)
        marked = np.ones(len(owner), bool)
        marked[earliest] = False
        start = first["start"].to_numpy().astype(np.int64)
        owner, begin, stop = window_runs(marked, owner, start[owner] + inner, window)
        lengths = np.zeros(len(packed), np.int64)
        lengths[first["run"]] = np.diff(ends)
        whole = copies["start"].to_numpy()
        return {"doc": np.append(first["doc"].to_numpy()[owner], copies["doc"]),
                "version": np.append(first["version"].to_numpy()[owner], copies["version"]),
                "start": np.append(begin, whole).astype(np.int32),
                "stop": np.append(stop, whole + lengths[copies["run"]]).astype(np.int32)}
    return sorter


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, parts, digests = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, at, kept = text.as_py().encode(), 0, []
            gone = covered(spans.as_py())
            for start, stop in gone:
                kept.append(data[at:start])
                at = stop
            sizes.append(len(data))
            removed.append(sum(stop - start for start, stop in gone))
            parts.append(len(gone))
            digests.append(b"".join([*kept, data[at:]]))
        yield pa.RecordBatch.from_pydict({
            "doc": batch.column("doc"), "n_bytes": pa.array(sizes, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(parts, pa.int64()),
            "kept": pa.array(digests, pa.binary())})


def drop_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES,
                        seed: int = SEED_BYTES) -> DataFrame:
    """Every document without the bytes of strings that started earlier.

    Earlier means a smaller ``doc_id`` (null first), or a smaller start in the
    same document.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes.
    Null and empty texts are empty; texts shorter than ``window`` stay whole.
    Rows that repeat id and text count as one document and each return its
    result; different texts under one id are ordered by their hash.
    """
    ship_package(docs.sparkSession)
    texts = keyed_texts(docs)
    spans = repeated_spans(texts, later_copies(window), window=window, gram=seed, words=False)
    kept = texts.join(spans.hint("merge"), ["doc", "version"], "left").mapInArrow(
        _keep, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.select(original_id().alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the digest of what stays."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return drop_repeated_bytes(docs).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
