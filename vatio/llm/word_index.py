"""An FM-index over words: finds phrases in a text without its text.

A suffix array of the words is kept only in compressed form: the Burrows-Wheeler
transform in a wavelet matrix, whose ranks extend a match one word to the left,
and the text position of every 16th suffix.  All steps work on many phrases at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE_STEP = 16
ONE = np.uint64(1)


@dataclass
class BitRank:
    """A row of bits that counts its ones before any place."""

    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def load(cls, bits: np.ndarray) -> BitRank:
        return cls(bits, np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits))

    def get(self, at: np.ndarray) -> np.ndarray:
        return self.bits[at >> 6] >> (at & 63).astype(np.uint64) & ONE == ONE

    def rank(self, at: np.ndarray) -> np.ndarray:
        below = (ONE << (at & 63).astype(np.uint64)) - ONE
        return self.before[at >> 6] + np.bitwise_count(self.bits[at >> 6] & below)


def pack(bits: np.ndarray) -> np.ndarray:
    """Bits as 64-bit words, with a spare word for the place after the last."""
    packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
    part = np.packbits(bits, bitorder="little")
    packed[: len(part)] = part
    return packed.view(np.uint64)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order.  Symbol 0 ends a text: each end sorts
    before all words and before later ends, so no comparison passes it."""
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    opens = np.append(True, (ranked[1:] != ranked[:-1]) | (ranked[1:] == 0))
    rows, places, step = np.arange(len(order)), order, 1
    rank = np.empty(len(order), np.int64)
    while True:
        # A suffix has the row of the first that it ties with as its rank.
        rank[places] = rows[np.maximum.accumulate(np.where(opens, np.arange(len(rows)), 0))]
        tied = ~(opens & np.append(opens[1:], True))
        rows = rows[tied]
        if not len(rows):
            return order
        places = order[rows]
        key = rank[places] << 32 | rank[places + step]
        sort = np.argsort(key)
        key, places = key[sort], places[sort]
        order[rows] = places
        opens = np.append(True, key[1:] != key[:-1])
        step *= 2


@dataclass
class WordIndex:
    """The index of a row of words.  ``names`` are the different words in order,
    ``first`` the first suffix of each; its texts are told apart by ends."""

    names: np.ndarray
    first: np.ndarray
    levels: list[BitRank]
    zeros: np.ndarray
    marks: BitRank
    samples: np.ndarray

    @staticmethod
    def build(words: np.ndarray, ends: np.ndarray) -> dict[str, bytes]:
        """The saved form of the index of ``words`` in texts that end at ``ends``
        (rising, the last one being the number of words)."""
        names, symbols = np.unique(words, return_inverse=True)
        symbols = np.insert(symbols + 1, ends, 0)
        order = suffix_order(symbols)
        starts = np.concatenate([[0], ends[:-1] + np.arange(1, len(ends))])
        sampled = np.zeros(len(symbols), bool)
        sampled[::SAMPLE_STEP] = True
        sampled[starts] = True
        marked = sampled[order]
        column, levels, zeros = symbols[order - 1], [], []
        for shift in reversed(range(len(names).bit_length())):
            ones = column >> shift & 1 == 1
            levels.append(pack(ones))
            zeros.append(len(ones) - np.count_nonzero(ones))
            column = np.concatenate([column[~ones], column[ones]])
        first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=len(names) + 1))])
        parts = {"names": names, "first": first.astype(np.int32), "levels": np.concatenate(levels), "zeros": np.array(zeros, np.int32),
                 "marks": pack(marked), "samples": order[marked].astype(np.int32)}
        return {name: part.tobytes() for name, part in parts.items()}

    @classmethod
    def load(cls, saved: dict[str, bytes]) -> WordIndex:
        names, levels, marks = (np.frombuffer(saved[name], np.uint64) for name in ("names", "levels", "marks"))
        first, zeros, samples = (np.frombuffer(saved[name], np.int32).astype(np.int64) for name in ("first", "zeros", "samples"))
        return cls(names, first, [BitRank.load(bits) for bits in levels.reshape(len(zeros), -1)], zeros, BitRank.load(marks), samples)

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """The symbol of each word; 0 if the text lacks it."""
        at = np.minimum(np.searchsorted(self.names, words), len(self.names) - 1)
        return np.where(self.names[at] == words, at + 1, 0)

    def search(self, symbols: np.ndarray, last: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase: the ``length`` words
        of ``symbols`` up to place ``last``, matched from right to left."""
        low, high = self.first[symbols[last]], self.first[symbols[last] + 1]
        high = np.where(symbols[last] == 0, low, high)
        for back in range(1, int(length.max(initial=0))):
            live = np.flatnonzero((low < high) & (length > back))
            symbol = symbols[last[live] - back]
            rows = np.stack([np.zeros(len(live), np.int64), low[live], high[live]])
            for level, (bits, zeros) in enumerate(zip(self.levels, self.zeros, strict=True)):
                ones = bits.rank(rows)
                rows = np.where(symbol >> (len(self.levels) - 1 - level) & 1, zeros + ones, rows - ones)
            low[live] = self.first[symbol] + rows[1] - rows[0]
            high[live] = np.where(symbol == 0, low[live], self.first[symbol] + rows[2] - rows[0])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes in ``rows`` start: each walks to the left until it
        meets one whose place is kept."""
        found, open_rows, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_rows):
            known = self.marks.get(rows)
            found[open_rows[known]] = self.samples[self.marks.rank(rows[known])] + steps
            open_rows, rows, steps = open_rows[~known], rows[~known], steps + 1
            start, symbol = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            for bits, zeros in zip(self.levels, self.zeros, strict=True):
                one, ones, before = bits.get(rows), bits.rank(rows), bits.rank(start)
                rows, start = np.where(one, zeros + ones, rows - ones), np.where(one, zeros + before, start - before)
                symbol = symbol << 1 | one
            rows = self.first[symbol] + rows - start
        return found
