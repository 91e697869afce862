"""Vectorised helpers over the text columns of Arrow batches.

A text column is handled as one byte buffer with document offsets, so that
hashing and tokenising cost a few numpy passes per batch instead of Python
work per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes worked on at once: a few 64-bit arrays of this length fit the cache.
BLOCK_BYTES = 1 << 20

# ASCII white space: blank and U+0009 to U+000D.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = buffer_of(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[row] + limit, "right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its row offsets; nulls are empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def one_array(column: pa.ChunkedArray) -> pa.Array:
    """All chunks of a binary column as one array, also beyond the 2 GB that 32-bit offsets reach."""
    wide = column.cast(pa.large_binary())
    return pa.concat_arrays(wide.chunks) if wide.num_chunks else pa.array([], pa.large_binary())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Rolling:
    """Polynomial hashes modulo 2**64 of any span of a sequence, from prefix sums."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.codes = rng.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.base = int(rng.integers(1 << 40, 1 << 60)) * 8 + 5
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) <= n:
            size = 1 << max(n + 1, 1 << 12).bit_length()
            for name, base in (("up", self.base), ("down", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))

    def prefix(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums for ``spans`` over bytes or 64-bit values."""
        values = self.codes[values] if values.dtype == np.uint8 else values
        self._powers(len(values))
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=out[1:])
        return out

    def spans(self, prefix: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash of each span [start, stop)."""
        return mix((prefix[stops] - prefix[starts]) * self.down[starts])

    def windows(self, prefix: np.ndarray, width: int) -> np.ndarray:
        """Hash of every window of ``width`` values, by start."""
        n = max(len(prefix) - width, 0)
        return mix((prefix[width:] - prefix[:n]) * self.down[:n]) if n else prefix[:0]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n, step = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:n], values[width - step:width - step + n])


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and stops of white-space separated words; word offsets by row."""
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    inside = ~gap[:-1]
    before = np.concatenate([[True], gap[:-2]]) if len(data) else gap[:0]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    stops = np.flatnonzero(inside & (gap[1:] | edge[1:])) + 1
    return starts, stops, np.searchsorted(starts, ends)


def whole_groups(batches: Iterable[pa.RecordBatch], column: str,
                 rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never split a run of equal ``column`` values."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(column).to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            count = table.num_rows - cut
    if count:
        yield pa.Table.from_batches(held)
