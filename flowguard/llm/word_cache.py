"""Token ids of words, remembered within a Python worker so repeated words are encoded once."""

from __future__ import annotations

from collections.abc import Callable


class WordCache:
    """Maps words to their token ids as little-endian 32-bit bytes.

    ``encode`` takes distinct words and returns the ids of each. At most about ``limit``
    words are kept; beyond that the memory starts afresh, which costs time only.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 700_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def joined(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its words."""
        wanted = set().union(*texts)
        new = list(wanted.difference(self.known))
        if len(self.known) + len(new) > self.limit:
            self.known, new = {}, list(wanted)
        self.known.update(zip(new, self.encode(new)))
        found = self.known.__getitem__
        return [b"".join(map(found, words)) for words in texts]


def portions(lengths: list[int], characters: int = 1 << 18) -> list[tuple[int, int]]:
    """Ranges of texts with about so many characters each, one text at least, from the texts' lengths."""
    out, start, total = [], 0, 0
    for row, length in enumerate(lengths):
        total += length
        if total >= characters:
            out.append((start, row + 1))
            start, total = row + 1, 0
    return out + [(start, len(lengths))] * (start < len(lengths))
