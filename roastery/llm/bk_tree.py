"""BK-trees over 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

BITS = (1 << 64) - 1


def distance(a: int, b: int) -> int:
    """In how many of 64 bits two numbers differ, signed or not."""
    return ((a ^ b) & BITS).bit_count()


class BKTree:
    """Fingerprints arranged so that each child hangs at its Hamming distance to the parent.

    By the triangle inequality, whatever lies within ``radius`` of a query
    hangs below edges whose distance differs from the query's own by at most
    the radius; no other edge is followed.
    """

    def __init__(self, prints: list[int]):
        self.prints = prints
        self.children: list[dict[int, int]] = [{} for _ in prints]
        self.parent = [-1] * len(prints)
        self.alive = [1] * len(prints)  # of each subtree, the prints not yet taken
        self.taken = [False] * len(prints)
        for i in range(1, len(prints)):
            at = 0
            while True:
                self.alive[at] += 1
                edge = distance(prints[at], prints[i])
                if edge not in self.children[at]:
                    self.children[at][edge] = i
                    self.parent[i] = at
                    break
                at = self.children[at][edge]

    def take(self, i: int) -> None:
        """Take a print out; subtrees without any left are not entered again."""
        self.taken[i] = True
        while i >= 0:
            self.alive[i] -= 1
            i = self.parent[i]

    def within(self, query: int, radius: int) -> list[int]:
        """The places of the prints not yet taken that lie within ``radius`` of ``query``."""
        found, todo = [], [0] if self.alive and self.alive[0] else []
        while todo:
            at = todo.pop()
            apart = distance(self.prints[at], query)
            if apart <= radius and not self.taken[at]:
                found.append(at)
            children = self.children[at]
            for edge in range(apart - radius, apart + radius + 1):
                child = children.get(edge)
                if child is not None and self.alive[child]:
                    todo.append(child)
        return found

    def links(self, radius: int) -> Iterator[tuple[int, int]]:
        """Pairs within ``radius`` that hold every connected group together.

        A group is walked from its first print, taking out what is found, so
        each print is found once and a dense group costs no more than its size.
        """
        for start, first in enumerate(self.prints):
            if self.taken[start]:
                continue
            self.take(start)
            todo = [first]
            while todo:
                query = todo.pop()
                for i in self.within(query, radius):
                    self.take(i)
                    todo.append(self.prints[i])
                    yield query, self.prints[i]
