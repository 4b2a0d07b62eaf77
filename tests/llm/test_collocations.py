"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from flowguard.llm import collocations
from flowguard.session import new_run_dir

SCHEMA = "doc_id bigint, text string, lang string, n int, phrase string, rank int"


def plain(rows, least, top):
    """All candidates, scored in exact integers."""
    out = {}
    for lang in {r[1] or "und" for r in rows}:
        counts = Counter()
        total = 0
        for text, own in rows:
            if (own or "und") != lang:
                continue
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                total += len(words)
                counts.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        found = []
        for phrase, a in counts.items():
            if len(phrase) == 1 or a < least:
                continue
            longer = [n for p, n in counts.items() if len(p) == 3 > len(phrase) and n >= least and phrase in (p[:2], p[1:])]
            if any(100 * n >= 50 * a for n in longer):
                continue
            cuts = [(1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, total, -score)
    return out


def rows_of(spark, rows):
    return spark.createDataFrame([(i, t, lang, 1, "x", 2) for i, (t, lang) in enumerate(rows)], SCHEMA)


def found_in(spark, rows, **options):
    found = collocations.collocations(rows_of(spark, rows), new_run_dir(spark, "t"), **options)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return {(r["lang"], r["rank"]): tuple(r)[2:] for r in found.collect()}


@pytest.fixture
def rows():
    rng = random.Random(4)
    words = ["Ab", "cd", "e", "ßx", "été", "I", "i", "new", "york", "city"]
    made = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"])
                     for _ in range(rng.randint(0, 80))), rng.choice(["en", "fr", None, "und"])) for _ in range(120)]
    made += [("new york city " * 30, "en"), ("new york city " * 30, "en"), ("New York", "en")]
    return made + [(None, "en"), ("", None), (" \n ", "fr"), ("w " * 5000, "fr"), ("x" * 60_000, "fr"), ("one", "zz")]


def test_equals_a_plain_count(spark, rows):
    assert found_in(spark, rows) == plain(rows, 10, 2000)
    assert found_in(spark, rows, least=2, top=7) == plain(rows, 2, 7)


def test_long_texts_are_counted_across_their_parts(rows, monkeypatch):
    """Parts, tiles and single texts of any size give the same counts."""
    text = " ".join((t or "") for t, _ in rows) + " tail"
    import pyarrow as pa
    every = np.full(collocations.FILTER_BITS // 8, 255, np.uint8)

    def counted(size):
        found = Counter()
        for data, starts, seen in collocations._portions(pa.array([text, "a b c"]), size):
            phrases, counts, _ = collocations._count_phrases(data, starts, seen, size, [every, every])
            found.update(dict(zip(phrases.to_pylist(), counts.tolist())))
        return found

    whole = [counted(size) for size in (1, 2, 3)]
    monkeypatch.setattr(collocations, "PORTION_BYTES", 1000)
    monkeypatch.setattr(collocations, "TILE", 4)
    monkeypatch.setattr("flowguard.llm.word_hashes.SLICE_BYTES", 50)
    assert [counted(size) for size in (1, 2, 3)] == whole


def test_pairs_are_counted_in_crowded_and_sparse_tiles():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.geometric(0.002, 300_000), 4999) for _ in range(2))
    codes, counts = collocations.count_pairs(left, right, 5000)
    expected = np.unique(left * 5000 + right, return_counts=True)
    assert (codes == expected[0]).all() and (counts == expected[1]).all()


def test_no_rows(spark):
    assert found_in(spark, []) == {}
    assert found_in(spark, [(None, None)]) == {}
