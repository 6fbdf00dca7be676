"""Split whole columns of text into hashed words with numpy, a piece at a time.

Arrow hands a task its texts as one buffer of UTF-8 bytes with row offsets.
Words are found and hashed on that buffer directly, so no Python object is
made per word. A-Z are lower-cased; every other byte stays as it is. Two words
are the same exactly when their bytes are, up to collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once. A longer text is worked on alone and whole.
CHUNK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _word_bytes(separators: set[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words end at a space, tab, line feed, vertical tab, form feed or carriage return.
BETWEEN_SPACES = _word_bytes({0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
LETTERS_AND_DIGITS = _word_bytes({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def _powers_upto(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(n: int, base: np.uint64) -> np.ndarray:
    return _powers_upto(1 << max(int(n - 1).bit_length(), 18), int(base))[:n]


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows with about ``limit`` bytes: (first row, bytes, row offsets).

    A null counts as an empty text. A row is never cut.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1, row + 1)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """The words of several texts in reading order. ``first[i]`` is where text i begins; ``first[-1]`` is the count."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Find and hash the words of the texts that lie in ``data`` between ``offsets``."""
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = word_bytes[data]
    fresh = np.empty(n + 1, dtype=bool)
    fresh[0] = fresh[n] = True
    np.logical_not(inside[:-1], out=fresh[1:n])
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:n])
    np.logical_not(inside[1:], out=fresh[: n - 1])
    fresh[n - 1] = True
    fresh[offsets[offsets > 0] - 1] = True
    ends = np.flatnonzero(inside & fresh[:n]) + 1
    codes = _BYTE_CODES[_LOWER[data]]
    codes *= _powers(n, _BASE)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _powers(n, _BASE_INVERSE)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def runs_of_words(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; the last ``length - 1`` positions have none."""
    count = max(len(hashes) - length + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        out *= _BASE
        out += hashes[k: k + count]
    return mix(out)
