"""A full-text index (FM-index) over strings of small integers, built with numpy.

Text positions are found from phrases by backward search: the Burrows-Wheeler transform is kept in
a wavelet matrix, whose ranks narrow the range of suffixes that start with the phrase, one symbol
at a time from its end. Suffix positions are kept for every eighth place only; others are reached
by stepping back through the text to the next kept one.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class FMIndex:
    """Index of ``text``: symbols from 1 on, each string closed by a 0."""

    def __init__(self, text: np.ndarray):
        suffixes = _suffix_array(text)
        self.size = len(text)
        self.transform = text[suffixes - 1]
        symbols = int(text.max(initial=0)) + 1
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels = []
        rest = self.transform
        for level in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (rest >> level & 1).astype(bool)
            self.levels.append((level, np.concatenate([[0], np.cumsum(~ones)])))
            rest = np.concatenate([rest[~ones], rest[ones]])
        # Every string's first place is kept, so that no step back crosses into another string.
        kept = (suffixes % SAMPLE == 0) | (self.transform == 0)
        self.kept = np.concatenate([[0], np.cumsum(kept)])
        self.places = suffixes[kept]

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each row of the transform."""
        first = np.zeros(len(rows), np.int64)
        for level, zeros in self.levels:
            one = (symbols >> level & 1).astype(bool)
            rows = np.where(one, zeros[-1] + rows - zeros[rows], zeros[rows])
            first = np.where(one, zeros[-1] + first - zeros[first], zeros[first])
        return rows - first

    def _extend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.before[symbols] + self.rank(symbols, rows)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the phrase and text position of every occurrence.

        Each row of ``phrases`` is one phrase, filled up with zeros on the left.
        """
        symbols = len(self.before) - 1
        live = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in reversed(range(phrases.shape[1])):
            live = live[(low[live] < high[live]) & (phrases[live, column] < symbols)]
            ended = phrases[live, column] == 0
            going = live[~ended]
            low[going] = self._extend(phrases[going, column], low[going])
            high[going] = self._extend(phrases[going, column], high[going])
        live = live[low[live] < high[live]]
        counts = high[live] - low[live]
        rows = np.repeat(low[live] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(live, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places, open_ = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for steps in range(SAMPLE):
            at = self.kept[rows[open_]]
            known = self.kept[rows[open_] + 1] > at
            places[open_[known]] = self.places[at[known]] + steps
            open_ = open_[~known]
            if not len(open_):
                break
            rows[open_] = self._extend(self.transform[rows[open_]], rows[open_])
        return places


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; zeros differ from each other by their place, so that no
    comparison goes beyond the end of a string."""
    n = len(text)
    closing = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(closing)
    rank[closing] = np.arange(len(closing))
    order, width = np.argsort(rank, kind="stable"), 1
    while True:
        ranked = rank[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]]))
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[:n - width] = rank[width:] + 1
        rank = rank * (n + 1) + after
        order, width = np.argsort(rank, kind="stable"), 2 * width
