"""SimHash groups against a comparison of all pairs, on made-up rows."""

import random
import re

import pytest
import xxhash

from flowguard.llm import fingerprints
from flowguard.session import new_run_dir

SCHEMA = "doc_id bigint, text string, fingerprint string, root int"


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values):
    """Smallest member reachable over differences of two bits or fewer."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            best = min(root[b] for b in values if (a ^ b).bit_count() <= 2)
            if best < root[a]:
                root[a], changed = best, True
    return root


@pytest.fixture
def texts():
    rng = random.Random(2)
    made = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 6) for _ in range(300)) for _ in range(25)]
    near = []
    for text in made[:12]:
        words = text.split()
        words[rng.randrange(300)] = "Other"
        near.append(" \n".join(words))
    return made + near + made[:3] + [None, "", " \t", "one", "One", "a b", "ß é 日本", "w " * 40_000, "x" * 50_000]


def test_equals_a_comparison_of_all_pairs(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[0], "x", 1), (3, texts[3], "x", 1)], SCHEMA)
    prints = [plain_fingerprint(t) for t in texts]
    monkeypatch.setattr("flowguard.llm.word_hashes.SLICE_BYTES", 1000)
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", 1000)
    assert [fingerprints.fingerprint(t) for t in texts] == prints
    root = groups(set(prints))
    least = {}
    for i, p in enumerate(prints):
        least.setdefault(root[p], i)
    expected = [(i, f"{p:016x}", least[root[p]]) for i, p in enumerate(prints)]
    expected += [(None, f"{prints[0]:016x}", least[root[prints[0]]]), expected[3]]
    found = fingerprints.close_texts(docs, new_run_dir(spark, "t"))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


@pytest.mark.parametrize("crowd", [256, 3])
def test_links_join_the_same_fingerprints_in_crowded_groups(spark, crowd, monkeypatch):
    rng = random.Random(8)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(15):
            values.add(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 2, 3])))
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    prints = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint bigint")
    links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in fingerprints.fingerprint_links(
        prints, new_run_dir(spark, "t")).collect()]
    root = {v: v for v in values}
    for _ in values:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == groups(values)


def test_no_rows(spark):
    assert fingerprints.close_texts(spark.createDataFrame([], SCHEMA), new_run_dir(spark, "t")).count() == 0
