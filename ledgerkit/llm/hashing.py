"""Vectorised hashes of words and word sequences in batches of texts."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240117)
#: A random number for each byte, and an odd base with its inverse modulo 2**64.
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
MIX = np.uint64(0xBF58476D1CE4E5B9)

LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_powers = {INVERSE: np.ones(1, np.uint64), BASE: np.ones(1, np.uint64)}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64; kept between calls."""
    known = _powers[base]
    while len(known) < count:
        known = np.concatenate((known, known * (known[-1:] * base)))
    _powers[base] = known
    return known[:count]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial hash of bytes; ``range_hashes`` turns them into hashes of ranges."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to each end; equal bytes have equal hashes."""
    return (prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words start and end.

    Words are separated by spaces, tabs and line breaks; A-Z count as a-z.
    """
    data = np.frombuffer(b" ".join((t or b"").translate(LOWER_ASCII) for t in texts) + b" ", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hashes = mixed(range_hashes(prefix_hashes(data), starts, ends))
    text_ends = np.cumsum([len(t or b"") + 1 for t in texts])
    return hashes, np.concatenate(([0], np.searchsorted(starts, text_ends)))
