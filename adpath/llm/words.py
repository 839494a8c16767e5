"""Words of Arrow text columns as 64-bit hashes, computed with whole-array steps.

A word is a run of bytes outside a set of separators. Both separator sets are
ASCII, so words can be cut from UTF-8 bytes without decoding them. A-Z and a-z
hash alike. Memory stays near the size of a batch, however long one text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

_SPACE = [0x20, *range(0x09, 0x0E)]
#: Words end at white space only.
SPACED = np.isin(np.arange(256), _SPACE)
#: Words hold digits, letters and every non-ASCII character.
ALPHANUMERIC = ~(np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]) | (np.arange(256) >= 0x80))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = _byte_values()
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset at which each begins (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts hold about ``most`` bytes (one row at least)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    piece = np.cumsum(sizes) // most
    starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
    for lo, hi in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(lo, hi - lo)


def fixed_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Binary values of equal length as rows of bytes, without a Python object for each."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = []
    for chunk in chunks:
        if len(chunk):
            offsets = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
            parts.append(np.frombuffer(chunk.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(len(chunk), -1))
    return np.concatenate(parts) if parts else np.empty((0, 0), np.uint8)


@dataclass
class Words:
    """All words of some texts, in order; ``first[i]:first[i+1]`` are those of text i."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and do not overlap."""
    out = np.empty(len(start), np.uint64)
    lo = 0
    while lo < len(start):
        hi = max(lo + 1, int(np.searchsorted(end, start[lo] + BLOCK_BYTES, side="right")))
        begin, stop = int(start[lo]), int(end[hi - 1])
        sums = np.zeros(stop - begin + 1, np.uint64)
        np.cumsum(_VALUES[data[begin:stop]] * _power_table(_BASE, stop - begin)[: stop - begin], out=sums[1:])
        s, e = start[lo:hi] - begin, end[lo:hi] - begin
        out[lo:hi] = (sums[e] - sums[s]) * _power_table(_INVERSE, stop - begin + 1)[s]
        lo = hi
    return mix(out + (end - start).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACED) -> Words:
    """Words of texts given as bytes and offsets (see ``text_bytes``)."""
    word = ~separators[data]
    before = np.r_[False, word[:-1]] if len(word) else word
    after = np.r_[word[1:], False] if len(word) else word
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = False
    after[inner - 1] = False
    start = np.flatnonzero(word & ~before)
    end = np.flatnonzero(word & ~after) + 1
    return Words(start, end, hash_spans(data, start, end), np.searchsorted(start, offsets))


def run_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of n words within a text, and the index of its first word."""
    last = len(words.hash) - n + 1
    if last <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.arange(last)
    at = at[at + n <= np.repeat(words.first[1:], words.count)[:last]]
    total = np.zeros(len(at), np.uint64)
    for j in range(n):
        total = total * np.uint64(_BASE) + words.hash[at + j]
    return mix(total), at
