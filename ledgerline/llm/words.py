"""Words of many texts at once: their places and 64-bit hashes as NumPy arrays.

A word is a run of bytes other than ASCII white space.  All texts of an Arrow batch are cut and
hashed together, so the cost is a few nanoseconds a byte and no Python object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_SLICE_BYTES = 1 << 20


@dataclass
class Words:
    """Words of a batch in text order; ``row`` is the row each belongs to."""

    data: np.ndarray      # the batch's bytes
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    row: np.ndarray       # non-decreasing
    per_row: np.ndarray   # number of words in each row
    hash: np.ndarray      # uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span, from prefix sums of a polynomial; in slices to bound memory."""
    out = np.empty(len(start), dtype=np.uint64)
    up = down = _powers(_BASE, 1)
    i = 0
    while i < len(start):
        first = start[i]
        j = max(i + 1, int(np.searchsorted(end, first + _SLICE_BYTES, side="right")))
        n = int(end[j - 1] - first)
        if len(up) <= n:
            up, down = _powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        # One is added so that zero bytes count as well.
        np.cumsum((data[first:first + n].astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
        a, b = start[i:j] - first, end[i:j] - first
        out[i:j] = mix((sums[b] - sums[a]) * down[a])
        i = j
    return out


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Cut and hash the words of every text; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1] \
        if n else np.zeros(1, dtype=np.int64)
    raw = texts.buffers()[2] if n else None
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size \
        else np.zeros(0, dtype=np.uint8)
    offsets = offsets - offsets[0]
    inside = (data != 32) & ((data < 9) | (data > 13))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    opens[cuts] = inside[cuts]
    start = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    closes[last] = inside[last]
    end = np.flatnonzero(closes) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, start, end, row, np.bincount(row, minlength=n).astype(np.int64),
                 _hash_spans(data, start, end))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive entries; entry i covers i to i + size - 1."""
    count = max(0, len(hashes) - size + 1)
    out, covered, block, width = None, 0, hashes, 1
    while size:
        if size & 1:
            if out is None:
                out = block[:count]
            else:
                out = mix(out * _BASE + block[covered:covered + count])
            covered += width
        size >>= 1
        if size:
            block = mix(block[:len(block) - width] * _BASE + block[width:]) if len(block) > width \
                else block[:0]
            width *= 2
    return out


def whole_windows(row: np.ndarray, size: int) -> np.ndarray:
    """Whether the window starting at each entry stays inside one row."""
    count = max(0, len(row) - size + 1)
    return row[:count] == row[size - 1:size - 1 + count]


def row_slices(texts: pa.Array, most_bytes: int = 2 << 20) -> list[tuple[int, int]]:
    """(first row, number of rows) of runs with about ``most_bytes`` of text, to bound memory."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    groups = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sizes)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Mask of the entries inside any window of ``size`` that begins at one of ``starts``."""
    edge = np.zeros(length + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + size, length), -1)
    return np.cumsum(edge[:-1]) > 0
