"""Vectorised scans over the UTF-8 bytes of many texts at once.

The functions work on an Arrow string column inside a Spark task. Texts are
taken in chunks of about CHUNK_BYTES, so memory follows the chunk (or the
longest single text), not the batch. A null text counts as empty.

Substrings are compared by polynomial hashes modulo 2**64: with prefix sums
H[i] of T[byte] * B**position, the hash of bytes [i, j) is
(H[j] - H[i]) * B**-i, whatever i is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 4 * CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * CHUNK_BYTES:  # those of a single very long text are not kept
            _powers[base] = have
    return have[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """H[0..n] for `substring_hashes`."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=out[1:])
    return out


def substring_hashes(h: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of bytes [start, end); equal bytes give equal hashes wherever they stand."""
    return (h[end] - h[start]) * _power(_BASE_INVERSE, len(h))[start]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of runs of rows; row first + i holds bytes[bounds[i]:bounds[i + 1]]."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + limit, "right")) - 1)
        high = min(high, n)
        yield low, data[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low]
        low = high


class WordKind:
    """Which bytes belong to words, and how bytes are folded before they are compared."""

    def __init__(self, breaks: bytes):
        self.inside = np.ones(256, bool)
        self.inside[list(breaks)] = False
        self.fold = np.arange(256, dtype=np.uint8)
        self.fold[ord("A"):ord("Z") + 1] += 32


# Words between white space (space, tab, line feed, vertical tab, form feed, carriage return).
SPACED = WordKind(b" \t\n\v\f\r")
# Runs of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = WordKind(bytes(b for b in range(128) if not chr(b).isalnum()))


def words(data: np.ndarray, bounds: np.ndarray, kind: WordKind) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a chunk, and first[i], the index of text i's first word."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = kind.inside[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < n)]  # words never cross from one text to the next
    starts[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    h = prefix_hashes(kind.fold[data])
    return mix(substring_hashes(h, start, end) + (end - start).astype(np.uint64)), np.searchsorted(start, bounds)


def word_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive words; entry i starts at word i (runs may cross texts)."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out *= np.uint64(_BASE)
        out += hashes[j:j + n]
    return mix(out)
