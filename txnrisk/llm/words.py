"""Words of whole texts as 64-bit hashes, computed on byte arrays instead of Python strings.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D, unless the caller
names other separators; A-Z count as a-z.  The hash is a polynomial over the word's bytes, so that a prefix sum over a chunk of text
gives every word of the chunk at once.  Texts are handled in chunks that end at white space,
which bounds memory whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWERED = np.arange(1, 257, dtype=np.uint64)
_LOWERED[ord("A") : ord("Z") + 1] += np.uint64(32)

_powers: list[np.ndarray] = []


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..length of the base and of its inverse."""
    if not _powers or len(_powers[0]) <= length:
        size = max(length, CHUNK_BYTES) + 1
        _powers[:] = [
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64), dtype=np.uint64)])
            for b in (_BASE, _INVERSE)
        ]
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over all bits of the output (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def byte_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the rows into runs of at most ``limit`` bytes; a longer text is a run of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def _chunk_end(data: np.ndarray, start: int, stop: int, separators: np.ndarray) -> int:
    """Where to end the chunk that begins at ``start``: at a separator, so no word is cut."""
    end = start + CHUNK_BYTES
    if end >= stop:
        return stop
    spaces = np.flatnonzero(separators[data[start:end]])
    if len(spaces):
        return start + int(spaces[-1]) + 1
    while end < stop:
        spaces = np.flatnonzero(separators[data[end : min(end + CHUNK_BYTES, stop)]])
        if len(spaces):
            return end + int(spaces[0]) + 1
        end += CHUNK_BYTES
    return stop


def find_words(chunk: np.ndarray, text_starts: np.ndarray, separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word; a word also ends where the next text starts."""
    inside = ~separators[chunk]
    joined = inside[1:] & inside[:-1]
    joined[text_starts[(text_starts > 0) & (text_starts < len(chunk))] - 1] = False
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~joined
    last[:-1] &= ~joined
    return np.flatnonzero(first), np.flatnonzero(last)


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and the byte where each begins.

    ``separators`` tells for each byte value whether it stands between words.
    """
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    start, stop = int(offsets[0]), int(offsets[-1])
    while start < stop:
        end = _chunk_end(data, start, stop, separators)
        chunk = data[start:end]
        power, inverse = _power_tables(len(chunk))
        starts = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, end)] - start
        first, last = find_words(chunk, starts, separators)
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(_LOWERED[chunk] * power[: len(chunk)], out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[first]) * inverse[first]))
        places.append(first + start)
        start = end
    return np.concatenate(hashes), np.concatenate(places)


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words, over text borders too."""
    runs = len(hashes) - width + 1
    if runs <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(runs, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + hashes[i : i + runs]
    return mix(total)
