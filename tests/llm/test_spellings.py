"""Spelling variants against a comparison of all pairs of words, on made-up words."""

import random

import pytest

from flowguard.llm import spellings
from flowguard.session import new_run_dir


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def plain(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None))
    return out


@pytest.fixture
def counts():
    rng = random.Random(6)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(5, 8))) for _ in range(400)}
    words |= {"a" * n for n in range(5, 9)} | {"a" * n for n in range(38, 44)} | {"ab" * 300, "ab" * 299 + "a", "b" + "ab" * 299}
    words |= {"x" * 20_000, "x" * 20_001, "ab" * 19 + "é", "ab" * 19 + "éb", "ab" * 20, "÷×÷×÷", "÷×÷×"}
    return {w: 2 ** rng.randint(2, 9) for w in words}


def test_equals_a_comparison_of_all_pairs(spark, counts):
    words = spark.createDataFrame([(n, w, "x") for w, n in counts.items()], "n bigint, word string, node string")
    found = spellings.spelling_variants(words, new_run_dir(spark, "t"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = list(map(tuple, found.collect()))
    assert len(found) == len(counts) and set(found) == plain(counts)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße straße STRAßE, ÉTÉÉÉ étééé", None, "", "naïve-naïve1naïve", "日本語日本語 abcd abcd abcd", "once twice twice",
             "long " * 3 + "q" * 600_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 1, "doc_id bigint, text string, n int")
    assert {tuple(r) for r in spellings.count_words(docs).collect()} == {("straße", 3), ("naïve", 3)}
    assert dict(map(tuple, spellings.count_words(docs, 3, 1).collect()))["q" * 600_000] == 1


def test_no_rows(spark):
    words = spellings.count_words(spark.createDataFrame([], "text string"))
    assert spellings.spelling_variants(words, new_run_dir(spark, "t")).count() == 0
