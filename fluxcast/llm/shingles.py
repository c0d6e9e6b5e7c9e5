"""Words and word n-grams of whole Arrow text columns as 64-bit hashes, without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A to Z count as a to z. All functions work on every byte of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.Generator(np.random.PCG64(20240611))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
#: Letter codes that tell upper from lower case.
EXACT_LETTERS = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
#: Bytes hashed at a time; it bounds memory and changes no result.
BLOCK_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1024), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` bytes of text, one row at least."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy().astype(np.int64))
        start = 0
        while start < len(sizes):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets in them; a null is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offsets of each row's words."""
    filled = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    opens, closes = filled.copy(), filled.copy()
    opens[1:] &= ~filled[:-1] | edge[1:-1]
    closes[:-1] &= ~filled[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = _BYTE) -> np.ndarray:
    """A 64-bit hash of each word, from differences of one running polynomial sum per block."""
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        block = data[low:ends[upto - 1]]
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(letters[block] * _power_table(_BASE, len(block))[:len(block)], out=total[1:])
        begin, end = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = (total[end] - total[begin]) * _power_table(_INVERSE, len(block))[begin]
        done = upto
    return mix(out)


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and the offsets of each row's words."""
    data, offsets = text_bytes(column)
    starts, ends, word_offsets = word_bounds(data, offsets)
    return hash_words(data, starts, ends), word_offsets


def shingles_of(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in order, and the offsets of each row's shingles.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    counts = np.diff(offsets)
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(bounds[-1], dtype=np.uint64)
    if len(words) >= size:
        runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for k in range(size):
            runs += words[k:k + len(runs)] * _PLACES[k]
        full = np.flatnonzero(counts >= size)
        keep = np.zeros(len(runs) + 1, dtype=np.int32)
        np.add.at(keep, offsets[full], 1)
        np.add.at(keep, offsets[full + 1] - size + 1, -1)
        whole = np.repeat(counts >= size, lengths)
        out[whole] = runs[np.cumsum(keep[:-1]) > 0]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        part = words[offsets[row]:offsets[row + 1]]
        out[bounds[row]] = np.append(part * _PLACES[:len(part)], _PLACES[32 + len(part)]).sum(dtype=np.uint64)
    return mix(out), bounds
