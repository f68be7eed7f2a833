"""Words, shingles and their 64-bit hashes for whole Arrow batches of text.

A word is a run of ASCII letters and digits or of any other non-ASCII
characters, in lower case; white space and ASCII punctuation separate words.
A null text counts as an empty one. Everything works on the UTF-8 bytes of a
batch at once, so the cost is a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task; only one longer text exceeds it.
PIECE_BYTES = 1 << 19
#: Rows handled at once, so that a row number fits in 12 bits.
PIECE_ROWS = 1 << 12

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True

_powers = {base: np.ones(1, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64))}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def utf8(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and where each text begins (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.utf8_lower(texts) if lower else texts
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: any slice's hash is a difference, see slice_hashes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=out[1:])
    return out


def slice_hashes(prefix: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of data[first:last] for arrays of slices; equal bytes hash alike wherever they lie."""
    return mix((prefix[last] - prefix[first]) * powers(pow(BASE, -1, 1 << 64), len(prefix))[first])


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-last byte of each word, and each row's first word (and the count of all)."""
    inside = WORD_BYTES[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = rows[:-1] < rows[1:]
    begins[rows[:-1][filled]] = inside[rows[:-1][filled]]
    ends[rows[1:][filled] - 1] = inside[rows[1:][filled] - 1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, rows)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each row's first word (and the count of all)."""
    data, rows = utf8(texts, lower=True)
    first, last, at = word_spans(data, rows)
    return slice_hashes(prefix_hashes(data), first, last), at


def shingles(hashes: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n neighbouring words of a row, in order, and each row's first one.

    A row of fewer words has one shingle of them all, a row without words none.
    """
    counts = np.diff(at)
    short = np.flatnonzero((counts > 0) & (counts < n))
    have = np.maximum(counts - n + 1, 0)
    have[short] = 1
    starts = np.concatenate([[0], np.cumsum(have)])
    where = np.arange(starts[-1]) - np.repeat(starts[:-1] - at[:-1], have)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    out = np.zeros(len(where), np.uint64)
    for i in range(n):
        out = out * np.uint64(BASE) + padded[where + i]
    for row in short:  # few
        own = np.uint64(0)
        for h in hashes[at[row] : at[row + 1]]:
            own = mix(np.array([own ^ h], np.uint64))[0]
        out[starts[row]] = own
    return mix(out), starts


def stretches(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First and past-the-last row of stretches that hold a bounded amount of text, or one row.

    Arrays of that size stay in the processor's cache, which makes the work on
    them several times faster than on a whole batch.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PIECE_BYTES, side="right"))
        stop = min(max(stop, start + 1), start + PIECE_ROWS)
        yield start, stop
        start = stop


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a bounded amount of text, or one row."""
    for batch in batches:
        for start, stop in stretches(batch.column(column)):
            yield batch.slice(start, stop - start)
