"""Vectorised word and shingle hashing over Arrow text columns.

A column is cut into blocks of whole rows with a bounded number of bytes; every
step inside a block is a numpy pass over its UTF-8 bytes, so no Python code runs
per word.  Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_tables: dict[str, np.ndarray] = {}


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 64, n, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n + 1:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["up"], _tables["down"]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of a text column: first row, UTF-8 bytes, and row offsets into them; NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def byte_sums(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any byte span."""
    if "bytes" not in _tables:
        _tables["exact"] = random_words(256, 11)
        _tables["bytes"] = _tables["exact"].copy()
        _tables["bytes"][65:91] = _tables["bytes"][97:123]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_tables["bytes" if fold_case else "exact"][data] * _powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _powers(len(sums))[1][starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each row's first word number (one more entry than rows)."""
    inside = np.concatenate(([False], word_bytes[data], [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (cut[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (cut[1:] | ~inside[2:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, byte starts and ends of all words, and each row's first word number (one more entry than rows).

    ``word_bytes`` marks the byte values that belong to words; A-Z hash like a-z.
    """
    starts, ends, first = word_spans(data, offsets, word_bytes)
    return span_hashes(byte_sums(data), starts, ends), starts, ends, first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a row, and each row's first shingle number.

    A row with fewer words, but not none, gives one shingle: its whole sequence.
    """
    factors = random_words(size, 12)
    counts = np.diff(first)
    total = np.zeros(len(words), np.uint64)
    for j in range(size):
        total[: len(words) - j] += words[j:] * factors[j]
    short = np.flatnonzero((counts > 0) & (counts < size))
    at = first[short]
    total[at] = 0
    for j in range(size - 1):
        more = counts[short] > j
        total[at[more]] += words[at[more] + j] * factors[j]
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate(([0], np.cumsum(made)))
    where = np.arange(out[-1]) + np.repeat(first[:-1] - out[:-1], made)
    return mix(total[where]), out
