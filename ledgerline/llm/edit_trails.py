"""Edit sequences that share their prefixes, compared without spelling them out."""

from __future__ import annotations

MODULUS = (1 << 61) - 1
BASE = 1_000_003
ROOT = 0


class EditTrails:
    """Strings kept as nodes of a tree: each holds its last letter and links to the node before it.

    A node also links to its ancestors 1, 2, 4, ... letters back and holds a hash of its whole string, so two strings
    find the end of their common prefix in logarithmic time. Equal hashes are never taken as proof: the letters are
    compared too, once for each pair.
    """

    def __init__(self) -> None:
        self.letters = [""]
        self.lengths = [0]
        self.hashes = [0]
        self.back: list[tuple[int, ...]] = [()]
        self.proven: set[tuple[int, int]] = set()

    def add(self, node: int, letter: str) -> int:
        """The string of ``node`` with one more letter."""
        links, at = [node], 0
        while len(self.back[links[at]]) > at:
            links.append(self.back[links[at]][at])
            at += 1
        self.letters.append(letter)
        self.lengths.append(self.lengths[node] + 1)
        self.hashes.append((self.hashes[node] * BASE + ord(letter)) % MODULUS)
        self.back.append(tuple(links))
        return len(self.letters) - 1

    def same(self, a: int, b: int) -> bool:
        """Whether two nodes of equal length spell the same string."""
        if a == b:
            return True
        if self.hashes[a] != self.hashes[b]:
            return False
        pair = (a, b)
        while a != b and (a, b) not in self.proven:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self.back[a][0], self.back[b][0]
        self.proven.add(pair)
        return True

    def prefix(self, node: int, length: int) -> int:
        """The ancestor that spells the first ``length`` letters."""
        drop, at = self.lengths[node] - length, 0
        while drop:
            if drop & 1:
                node = self.back[node][at]
            drop, at = drop >> 1, at + 1
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` sorts before that of ``b``."""
        common = min(self.lengths[a], self.lengths[b])
        x, y = self.prefix(a, common), self.prefix(b, common)
        if self.same(x, y):
            return self.lengths[a] < self.lengths[b]
        for at in reversed(range(len(self.back[x]))):
            if at < len(self.back[x]) and not self.same(self.back[x][at], self.back[y][at]):
                x, y = self.back[x][at], self.back[y][at]
        return self.letters[x] < self.letters[y]

    def spell(self, node: int) -> str:
        found = []
        while node != ROOT:
            found.append(self.letters[node])
            node = self.back[node][0]
        return "".join(reversed(found))
