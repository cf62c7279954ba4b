"""An FM-index over a list of words, for searches that allow one wrong letter."""

from __future__ import annotations

import numpy as np

END = 0  # stands before and after each word, and sorts before all letters


class WordIndex:
    """Words written one after the other, each ended by a delimiter, with all suffixes ranked.

    The suffixes that begin with some letters have consecutive ranks.  From
    their interval and the letter before each suffix follows the interval of
    the letters extended by one to the left, so a search runs from the end of
    a word to its front.
    """

    def __init__(self, words: list[str]):
        """``words`` are sorted, distinct and not empty."""
        self.words = words
        points = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), "<u4")
        self.alphabet, text = np.unique(points, return_inverse=True)
        ranks, step = text.astype(np.int64), 1
        while True:  # ranks by twice as many letters each time
            both = ranks * (len(text) + 1) + np.roll(ranks, -step)
            order = np.argsort(both, kind="stable")
            ranks = np.empty_like(ranks)
            ranks[order] = np.cumsum(np.diff(both[order], prepend=both[order[0]]) != 0)
            step *= 2
            if ranks[order[-1]] == len(text) - 1 or step > 2 * len(text):
                break
        before = np.roll(text, 1)[order]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.alphabet)))])[:-1]
        self.seen = np.zeros((len(text) + 1, len(self.alphabet)), np.int32)  # of each letter, how often it stands before the lower ranks
        np.cumsum(before[:, None] == np.arange(len(self.alphabet)), axis=0, out=self.seen[1:])
        # The suffixes that start with a word's delimiter, by rank: which word follows.
        starts = order[: len(words) + 1]
        self.word_at = np.searchsorted(np.flatnonzero(text == END), starts)

    def one_off(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) where the word ends with the query's last half and differs by one replaced or added letter before it.

        Both are places in their lists.  The last half of n letters has n // 2.
        """
        length = np.array([len(q) for q in queries])
        points = np.frombuffer("".join(queries).encode("utf-32-le"), "<u4")
        letters = np.searchsorted(self.alphabet, points)
        letters = np.where(self.alphabet[np.minimum(letters, len(self.alphabet) - 1)] == points, letters, -1)
        first = np.cumsum(length) - length

        # A search is a query, how many of its letters are still to come, and an interval of ranks.
        query = np.arange(len(queries))
        left, low, high = length, np.zeros_like(length), np.full_like(length, len(self.words) + 1)
        wrong, found = [np.empty((0, 4), np.int64)], []
        while len(query):
            in_front = left <= length[query] - length[query] // 2
            own = np.where(left > 0, letters[np.minimum(first[query] + left - 1, len(letters) - 1)], END)
            # Any other letter that stands before these suffixes replaces the next one, or is added.
            at = np.flatnonzero(in_front)
            here, letter = np.nonzero(self.seen[high[at]][:, 1:] > self.seen[low[at]][:, 1:])
            here, letter = at[here], letter + 1
            new = self.step(letter, low[here], high[here])
            added = np.stack([query[here], left[here], *new], axis=1)
            replaced = np.stack([query[here], left[here] - 1, *new], axis=1)[(left[here] > 0) & (letter != own[here])]
            wrong = [self.exactly(np.concatenate([*wrong, added, replaced]), first, letters, found)]
            on = (left > 0) & (own >= 0)
            query, left, own = query[on], left[on] - 1, own[on]
            low, high = self.step(own, low[on], high[on])
            query, left, low, high = (a[high > low] for a in (query, left, low, high))
        while len(wrong[0]):
            wrong = [self.exactly(wrong[0], first, letters, found)]
        pairs = np.unique(np.concatenate([np.empty((0, 2), np.int64), *found]), axis=0)
        return pairs[:, 0], pairs[:, 1]

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.smaller[letter] + self.seen[low, letter], self.smaller[letter] + self.seen[high, letter]

    def exactly(self, searches: np.ndarray, first: np.ndarray, letters: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
        """Extend searches that have their one difference by the query's next letter; those that reach the front are found."""
        query, left, low, high = searches.T
        own = np.where(left > 0, letters[np.minimum(first[query] + left - 1, len(letters) - 1)], END)
        on = own >= 0
        query, left, own = query[on], left[on], own[on]
        low, high = self.step(own, low[on], high[on])
        ended = (left == 0) & (high > low)
        found.append(np.stack([query[ended], self.word_at[low[ended]]], axis=1))
        more = (left > 0) & (high > low)
        return np.stack([query[more], left[more] - 1, low[more], high[more]], axis=1)
