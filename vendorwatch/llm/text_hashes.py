"""Hashes of the words and word sequences of whole Arrow columns, with numpy.

A word is a maximal run of bytes other than the ASCII spaces (0x20, 0x09 to
0x0D), with A-Z taken as a-z. All texts of a slice are hashed at once over
their UTF-8 bytes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # texts hashed together; bounds the memory of a task

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C13)  # 3 modulo 4: transposed bytes differ in nearly all bits


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    b = np.arange(256, dtype=np.uint64)
    if lower:
        b[65:91] += np.uint64(32)
    codes = mix(b + np.uint64(1))
    codes[_SPACE] = 0
    return codes


_LOWERED, _AS_WRITTEN = _byte_codes(True), _byte_codes(False)
_powers = np.ones(1, np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        factors = np.full(max(n, 1024), _BASE)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts in them (null: empty)."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``limit`` bytes of text; a longer text is a piece of its own."""
    if not batch.num_rows:
        return
    _, at = text_bytes(batch.column(column))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + limit, side="right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    own = offsets[:-1][offsets[:-1] < len(data)]
    begins[own] = ~space[own]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the index of each text's first word (one more entry ends the last)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts = _word_starts(data, offsets)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    length = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, length)
    codes = (_LOWERED if lower else _AS_WRITTEN)[data[starts[0] :]]
    codes *= _powers_up_to(int(length.max()))[place]
    return mix(np.add.reduceat(codes, starts - starts[0])), first


def sequence_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, in order, and each text's first run.

    A text of fewer words has one run of them all; a text without words has none.
    """
    n = np.diff(first)
    ends = np.repeat(first[1:], n)
    at = np.arange(len(words))
    keep = (at + size <= ends) | ((at == np.repeat(first[:-1], n)) & (np.repeat(n, n) < size))
    at, ends = at[keep], ends[keep]
    total = np.zeros(len(at), np.uint64)
    for j in range(size):
        inside = at + j < ends
        total[inside] += words[at[inside] + j] * mix(np.uint64([2 * j + 1]))[0]
    return mix(total), np.concatenate([[0], np.cumsum(np.where(n >= size, n - size + 1, np.minimum(n, 1)))])
