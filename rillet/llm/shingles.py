"""Sets of word shingles as sorted 64-bit hashes, and their compressed sketches.

Words are runs without ASCII white space; A to Z count as lower case. A text with fewer
words than a shingle takes has its whole word sequence as its only shingle.

A sketch is a HyperMinHash: the hashes are dealt to registers, and a register keeps its
smallest hash as the number of leading zeros and the ten bits after the first one. An
empty register borrows from the filled one that comes first in an order of its own, so
sketches of small sets agree as often as those of large sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

REGISTERS = 192
MANTISSA = 10
SPREAD = np.uint64(0x9E3779B97F4A7C15)
ODD = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte, upper case as lower case, and which bytes part words."""
    values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
    values[65:91] = values[97:123]
    blank = np.zeros(256, bool)
    blank[[32, *range(9, 14)]] = True
    return values, blank


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    inverse = np.uint64(pow(int(ODD), -1, 1 << 64))
    out = []
    for base in (ODD, inverse):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * SPREAD
    x = (x ^ (x >> np.uint64(29))) * ODD
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A hash for every word: its bytes' values weighted by powers of their places."""
    values, blank = byte_values()
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = ~blank[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(1 << max(16, len(data).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * up[:len(data)])])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    n = min(words, len(hashes))
    code = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        code = code * SPREAD + hashes[k:len(hashes) - n + 1 + k]
    return np.unique(mixed(code))


@lru_cache(maxsize=1)
def lenders() -> np.ndarray:
    """For each register, the order in which it looks at the others."""
    draw = np.random.default_rng(2)
    return draw.random((REGISTERS, REGISTERS), np.float32)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set that isn't empty, 16 bits each."""
    share = (1 << 64) // REGISTERS + 1
    limits = np.arange(REGISTERS, dtype=np.uint64) * np.uint64(share)
    first = np.searchsorted(hashes, limits)
    smallest = hashes[np.minimum(first, len(hashes) - 1)] - limits
    filled = (first < len(hashes)) & (smallest < np.uint64(share))
    smallest = np.where(filled, smallest, 0).astype(np.uint64)
    # Leading zeros by way of the exponent; the bits after the first one are the mantissa.
    part, exponent = np.frexp(smallest.astype(np.float64))
    low = ((part * 2 - 1) * (1 << MANTISSA)).astype(np.int64) & ((1 << MANTISSA) - 1)
    registers = ((64 - exponent).astype(np.int64) << MANTISSA | low).astype("<u2")
    if not filled.all():
        have = np.flatnonzero(filled)
        need = np.flatnonzero(~filled)
        registers[need] = registers[have[lenders()[np.ix_(need, have)].argmin(1)]]
    return registers
