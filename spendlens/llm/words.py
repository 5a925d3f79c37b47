"""Hashed words and word shingles of whole text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Words get 64-bit polynomial
hashes, taken from running sums over the column's bytes, so the cost is a few
array operations per byte whatever the number of words.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 20  # bytes hashed at once

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one-to-one)."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_BYTE = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, _SEGMENT + 1), base, U64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if len(table) <= 4 * _SEGMENT:
            _powers[base] = table
    return table


class Words(NamedTuple):
    """Words in text order: hash, row of the column, byte range in ``data``."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and its rows' offsets in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def _written_without_spaces() -> np.ndarray:
    """Thai to Burmese, Khmer, Japanese and Chinese characters up to U+FFFF, without marks that end a sentence or belong to the one before."""
    alone = np.zeros(0x10000, bool)
    for low, high in ((0x0E00, 0x10A0), (0x1780, 0x1800), (0x3000, 0xA000)):
        alone[low:high] = [unicodedata.category(chr(c)) not in ("Mn", "Mc", "Po", "Pe", "Zs") for c in range(low, high)]
    return alone


_ALONE = _written_without_spaces()


def _single_characters(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces between words begin."""
    at = np.flatnonzero(data >= 0xE0)
    a, b, c = (data[np.minimum(at + k, len(data) - 1)].astype(np.int64) for k in range(3))
    return at[np.where(a < 0xF0, _ALONE[(a & 15) << 12 | (b & 63) << 6 | c & 63], (a == 0xF0) & (b >= 0xA0))]


def words_of(column: pa.Array | pa.ChunkedArray, characters: bool = False) -> Words:
    """The column's words; with ``characters``, one also begins at each character of scripts without spaces."""
    data, offsets = text_bytes(column)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(U64), none, none, none, data, offsets)
    space = IS_SPACE[data]
    first, last = np.empty(n, bool), np.empty(n, bool)
    first[0] = last[-1] = True
    first[1:], last[:-1] = space[:-1], space[1:]
    first[offsets[:-1][offsets[:-1] < n]] = True
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    if characters:
        alone = _single_characters(data)
        first[alone] = True
        last[alone[alone > 0] - 1] = True
    start = np.flatnonzero(first & ~space)
    end = np.flatnonzero(last & ~space) + 1
    row = np.searchsorted(offsets[1:], start, side="right")
    hashes = np.empty(len(start), U64)
    i = 0
    inverse = pow(_BASE, -1, 1 << 64)
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + _SEGMENT, side="right")))
        size = int(end[j - 1] - low)
        sums = np.zeros(size + 1, U64)
        np.cumsum(_BYTE[data[low : low + size]] * _power_table(_BASE, size)[:size], out=sums[1:])
        at = start[i:j] - low
        hashes[i:j] = (sums[end[i:j] - low] - sums[at]) * _power_table(inverse, size)[at]
        i = j
    return Words(mix(hashes), row, start, end, data, offsets)


def shingles_of(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and each run's row.

    A row with fewer words has its whole sequence as its only run.
    """
    h, row = words.hash, words.row
    if not len(h):
        return h, row
    scale = _power_table(_BASE, size)
    n_rows = len(words.offsets) - 1
    counts = np.bincount(row, minlength=n_rows)
    begin = np.cumsum(counts) - counts
    full = np.zeros(0, U64)
    full_row = np.zeros(0, np.int64)
    if len(h) >= size:
        m = len(h) - size + 1
        total = np.zeros(m, U64)
        for k in range(size):
            total += h[k : k + m] * scale[k + 1]
        whole = row[:m] == row[size - 1 :]
        full, full_row = mix(total[whole]), row[:m][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        total = np.zeros(len(short), U64)
        for k in range(size - 1):
            has = counts[short] > k
            total[has] += h[begin[short[has]] + k] * scale[k + 1]
        full, full_row = np.concatenate([full, mix(total)]), np.concatenate([full_row, short])
        order = np.argsort(full_row, kind="stable")
        full, full_row = full[order], full_row[order]
    return full, full_row
