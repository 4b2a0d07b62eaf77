"""Word hashes take every letter into account."""

import random

import numpy as np
import pyarrow as pa

from flowguard.llm.word_hashes import BASE, powers, word_hashes


def test_powers_are_exact():
    assert powers(50)[:50].tolist() == [pow(BASE, k, 1 << 64) for k in range(50)]


def test_distinct_words_have_distinct_hashes():
    rng = random.Random(1)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 40))) for _ in range(20_000)}
    words |= {"common" * 5 + str(n) for n in range(1000)}
    hashes = np.concatenate([h for h, _ in word_hashes(pa.array([" ".join(words)]))])
    assert len(set(hashes.tolist())) == len(words)
