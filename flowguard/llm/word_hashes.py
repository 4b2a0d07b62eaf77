"""64-bit hashes of the words of whole text columns, computed on Arrow buffers.

Words are the runs between ASCII white space. The arithmetic runs over slices
of a few hundred kilobytes, so memory stays bounded for any batch, and a text
longer than a slice is cut between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(length: int) -> np.ndarray:
    """At least ``length`` powers of BASE modulo 2 ** 64, from the zeroth on."""
    global _powers
    if len(_powers) < length:
        _powers = np.full(2 * length + 1, BASE, np.uint64)
        _powers[0] = 1
        np.cumprod(_powers, out=_powers)
    return _powers


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``data`` and the number of words in each text.

    ``bounds`` holds the byte offsets at which texts begin, and the end.
    """
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    begins[inner] = solid[inner]
    counts = np.diff(np.searchsorted(np.flatnonzero(begins), bounds))
    letters = data[solid]
    if not len(letters):
        return np.zeros(0, np.uint64), counts
    first = np.flatnonzero(begins[solid])
    lengths = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    terms = powers(int(lengths.max()) + 1)[place] * (letters.astype(np.uint64) + np.uint64(1))
    return mix(np.add.reduceat(terms, first)), counts


def parts(data: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` in pieces of about a slice, cut only at white space."""
    at = 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data):
            gap = np.flatnonzero(SPACE[data[end:end + SLICE_BYTES]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + SLICE_BYTES, len(data))
        yield data[at:end]
        at = end


def squeezed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with runs of one byte reduced to a single one."""
    if not len(data):
        return data, bounds
    keep = np.append(True, data[1:] != data[:-1])
    keep[bounds[:-1][bounds[:-1] < len(data)]] = True
    return data[keep], np.append(0, np.cumsum(keep))[bounds]


def word_hashes(texts: pa.Array, table: np.ndarray | None = None,
                squeeze: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, words per text) for consecutive groups of ``texts``; NULL counts as empty.

    ``table`` replaces every byte before the words are told apart; ``squeeze`` then
    reduces runs of one byte to a single one.
    """
    def hashed(own: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = own if table is None else table[own]
        return hash_words(*(squeezed(own, bounds) if squeeze else (own, bounds)))

    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        own = data[offsets[row]:offsets[end]]
        if len(own) > SLICE_BYTES:
            hashes = np.concatenate([hashed(x, np.array([0, len(x)]))[0] for x in parts(own)])
            yield hashes, np.array([len(hashes)])
        else:
            yield hashed(own, offsets[row:end + 1] - offsets[row])
        row = end


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their number per text.

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(hashes))
    at = at[(at + size <= ends) | (at == ends - np.repeat(counts, counts))]
    total = np.zeros(len(at), np.uint64)
    for step in range(size):
        inside = at + step < ends[at]
        word = hashes[np.minimum(at + step, len(hashes) - 1)] if len(at) else total
        total += np.where(inside, word, np.uint64(0)) * np.uint64(2 * step + 1)
        total = (total << np.uint64(7)) | (total >> np.uint64(57))
    return mix(total), np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
