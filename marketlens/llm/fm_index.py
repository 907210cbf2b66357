"""An FM-index over a sequence of word numbers: backward search and location of phrases, on numpy arrays."""

from __future__ import annotations

import numpy as np

#: One suffix position is stored for so many positions of the text.
SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes by prefix doubling; ends when every suffix has a rank of its own."""
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = new
        width *= 2
        if new[-1] == n - 1 or width >= n:
            return order


class WaveletMatrix:
    """Rank and access for any symbol of a sequence, one bit level at a time."""

    def __init__(self, sequence: np.ndarray, bits: int) -> None:
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (sequence >> shift & 1).astype(bool)
            self.levels.append((shift, ones, np.concatenate([[0], np.cumsum(~ones)])))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, _, zeros in self.levels:
            at = np.where(symbol >> shift & 1, zeros[-1] + at - zeros[at], zeros[at])
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._descend(symbol, at) - self._descend(symbol, np.zeros_like(at))

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        symbol = np.zeros_like(at)
        for shift, ones, zeros in self.levels:
            one = ones[at]
            symbol |= one.astype(symbol.dtype) << shift
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return symbol


class FMIndex:
    """Index of stretches of words, each number at least 1.

    ``stretches`` is the sequence with a 0 after every stretch. Inside, each 0 is a separator of its
    own, so no comparison runs across stretches, however often they repeat.
    """

    def __init__(self, stretches: np.ndarray, n_symbols: int) -> None:
        stretches = stretches.astype(np.int64)
        ends = stretches == 0
        unique = np.where(ends, np.cumsum(ends) - 1, stretches + int(ends.sum()))
        order = suffix_array(unique)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(stretches, minlength=n_symbols + 1))])
        self.last_column = WaveletMatrix(stretches[order - 1], max(1, int(n_symbols).bit_length()))
        # Stored positions: every SAMPLE_EVERY-th and each stretch's first, so that no walk leaves its stretch.
        stored = np.arange(len(stretches)) % SAMPLE_EVERY == 0
        stored[1:] |= ends[:-1]
        self.is_stored = stored[order]
        self.stored_before = np.cumsum(self.is_stored) - 1
        self.positions = order[self.is_stored]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.last_column.rank(symbol, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row ranges of the phrases found: their numbers, first rows and ends.

        Row i of ``phrases`` holds a phrase of ``lengths[i]`` words, aligned to the right.
        """
        alive = np.flatnonzero(lengths > 0)
        symbol = phrases[alive, -1]
        low, high = self.first[symbol], self.first[symbol + 1]
        done = []
        for back in range(2, phrases.shape[1] + 2):
            some = high > low
            alive, low, high = alive[some], low[some], high[some]
            whole = lengths[alive] < back
            done.append((alive[whole], low[whole], high[whole]))
            alive, low, high = alive[~whole], low[~whole], high[~whole]
            if not len(alive):
                break
            symbol = phrases[alive, -back]
            low, high = self._step(symbol, low), self._step(symbol, high)
        return tuple(np.concatenate(x) for x in zip(*done))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step to the left until a stored position."""
        found, steps, open_rows = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_rows):
            stored = self.is_stored[rows]
            found[open_rows[stored]] = self.positions[self.stored_before[rows[stored]]] + steps
            open_rows, rows, steps = open_rows[~stored], rows[~stored], steps + 1
            rows = self._step(self.last_column.access(rows), rows)
        return found
