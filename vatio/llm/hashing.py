"""Vectorised hashes of byte ranges, words and word shingles.

Texts are handled in blocks of a few hundred kilobytes, joined by a space, so
that numpy works on whole blocks within the processor's cache.  A polynomial
over the bytes (modulo 2**64) gives the hash of any range from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, factor & MASK, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def running_sum(data: np.ndarray) -> np.ndarray:
    """``sum[i]`` covers the bytes before ``i``; input of :func:`range_hash`."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0], out=out[1:])
    return out


def range_hash(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``start[i]:end[i]``, the same wherever they stand."""
    return mix((total[end] - total[start]) * powers(len(total))[1][start])


def blocks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts grouped into blocks of about ``BLOCK_BYTES``."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def shingle_sets(texts: Iterable[bytes], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text of fewer than ``width`` words gives one hash of all its words; one
    without words gives none.
    """
    weights = [np.uint64(pow(BASE, 3 * k + 5, 1 << 64)) for k in range(width)]
    for block in blocks(texts):
        data = np.frombuffer(b" ".join(block).lower() + b" ", np.uint8)
        space = IS_SPACE[data]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        start, end = edge[::2], edge[1::2]
        word = range_hash(running_sum(data), start, end)
        bounds = np.cumsum([0] + [len(text) + 1 for text in block])
        first = np.searchsorted(start, bounds)
        padded = np.concatenate([word, np.zeros(width, np.uint64)])
        shingle = np.zeros(len(word), np.uint64)
        for k in range(width):
            shingle += padded[k : k + len(word)] * weights[k]
        shingle = mix(shingle)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= width:
                yield np.unique(shingle[a : b - width + 1])
            elif b > a:
                whole = np.zeros(1, np.uint64)
                for k in range(b - a):
                    whole += word[a + k : a + k + 1] * weights[k]
                yield mix(whole)
            else:
                yield np.zeros(0, np.uint64)
