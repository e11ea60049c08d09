"""A compressed full-text index over sequences of words, searched many patterns at a time."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Symbols as one bit vector for each of their bits; counts a symbol before any place.

    Bits are packed 64 to a word beside running counts, so the index takes about
    1.5 bits for each bit of the symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels = []
        for k in reversed(range(self.bits)):
            one = (symbols >> k & 1).astype(bool)
            packed = np.packbits(np.r_[one, np.zeros(64 + -len(one) % 64, bool)], bitorder="little").view(np.uint64)
            ones = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)].astype(np.int32)
            self.levels.append((packed, ones, len(one) - int(one.sum())))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        low = np.zeros_like(place)
        for k, (packed, ones, zeros) in zip(reversed(range(self.bits)), self.levels, strict=True):
            one = (symbol >> k & 1).astype(bool)
            both = np.concatenate([low, place])
            word = both >> 6
            inside = packed[word] & ((np.uint64(1) << (both & 63).astype(np.uint64)) - np.uint64(1))
            count = ones[word] + np.bitwise_count(inside)
            both = np.where(np.concatenate([one, one]), zeros + count, both - count)
            low, place = both[: len(low)], both[len(low) :]
        return place - low


class FMIndex:
    """Finds all places of patterns of at most ``depth`` symbols in a text of symbols from 1 on.

    Suffixes are sorted by their first ``depth`` symbols only, which is all that
    backward search over such patterns needs. 0 ends a part of the text and stands
    in no pattern.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        rank, width = text.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while width < depth:
            key = rank * (max(n, int(rank.max(initial=0))) + 1) + np.r_[rank[width:], np.zeros(min(width, n), np.int64)][:n]
            order = np.argsort(key, kind="stable")
            new = np.r_[False, key[order[1:]] != key[order[:-1]]]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(new) + 1
            width *= 2
            if new[1:].all():
                break
        self.places = order
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=1))]
        self.last = WaveletMatrix(text[order - 1])

    def search(self, text: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of ``places`` where text[first:end] occurs, by backward search.

        A search stops as soon as the part read so far has one place only; patterns
        from the indexed text itself then occur nowhere else.
        """
        symbol = text[end - 1]
        low, high = self.before[symbol].copy(), self.before[symbol + 1].copy()
        at = end - 1
        active = np.flatnonzero((at > first) & (high - low > 1))
        while len(active):
            at[active] -= 1
            symbol = text[at[active]]
            count = self.last.rank(np.concatenate([symbol, symbol]), np.concatenate([low[active], high[active]]))
            low[active] = self.before[symbol] + count[: len(active)]
            high[active] = self.before[symbol] + count[len(active) :]
            active = active[(at[active] > first[active]) & (high[active] - low[active] > 1)]
        return low, high
