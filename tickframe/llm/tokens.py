"""Hashes of the words of whole Arrow text columns, computed with numpy.

The bytes of many texts are scanned together: a run of letters and digits is
a word, a run of other visible signs is a sign, and white space separates.
Each byte adds ``code[byte] * P**position`` to a running sum, so the hash of
any stretch of text is a difference of two sums, moved back to position 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, WORD, SIGN = 0, 1, 2
BLOCK_BYTES = 1 << 20            # texts are scanned in blocks of about this size

_P = np.uint64(0x9E3779B97F4A7C15)
_P_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _kinds() -> np.ndarray:
    kinds = np.full(256, SIGN, np.uint8)
    kinds[:33] = SPACE
    for first, last in ("09", "AZ", "az"):
        kinds[ord(first):ord(last) + 1] = WORD
    kinds[128:] = WORD
    return kinds


_KIND = _kinds()
_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _P)
_CODE[:33] = _CODE[32]           # any white space reads as a blank
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES * 2)
        for k, base in enumerate((_P, _P_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def joined(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of ``values``, themselves hashes, from ``start`` to ``end``."""
    powers, back = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * back[start])


@dataclass
class Tokens:
    """The runs of one block of texts; ``rows`` bounds the runs of each text."""

    data: np.ndarray             # the block's bytes
    offsets: np.ndarray          # byte offset of each text, and the end
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte stretches from ``start`` to ``end``."""
        back = _power_tables(len(self.data))[1]
        return mix((self.sums[end] - self.sums[start]) * back[start])

    def row_of_runs(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def _scan(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    n = len(data)
    kind = _KIND[data]
    edge = np.ones(n + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:n])
    edge[offsets] = True
    at = np.flatnonzero(edge)
    start, end = at[:-1], at[1:]
    keep = kind[start] != SPACE if n else np.zeros(0, bool)
    start, end = start[keep], end[keep]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODE[data] * _power_tables(n)[0][:n], out=sums[1:])
    return Tokens(data, offsets, start, end, kind[start] if n else np.zeros(0, np.uint8),
                  np.searchsorted(start, offsets), sums)


def scan(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, Tokens]]:
    """The runs of the texts (null: empty), block by block with the first row of each."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
    sizes = sizes.astype(np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + BLOCK_BYTES, "right")) - 1)
        part = texts[first:last]
        yield first, _scan(*text_bytes(pc.utf8_lower(part) if lower else part))
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string column without nulls, and where in them each text begins, and the end."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    length = int(offsets[-1] - offsets[0])
    return (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if length else np.zeros(0, np.uint8)), offsets - offsets[0]
