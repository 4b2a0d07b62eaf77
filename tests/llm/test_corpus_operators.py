"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowguard.llm import (
    jobs, languages, licences, mixing, pieces, similar_texts, text_grades, text_rules, token_files, top_vectors, url_filter,
)
from flowguard.llm.connected import components
from flowguard.session import new_run_dir, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, ids string, place int"


def made_up_docs(spark, texts, source="a", lang="xx"):
    """Rows with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, lang, source, None, 0.5, "x", 3) for i, t in enumerate(texts)], DOCS)


def sentences(count, words, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choice("abcdefgh") + rng.choice("aeiou") * rng.randint(1, 9) for _ in range(words))
            for _ in range(count)]


ODD = [None, "", " \n\t", "one", "a b c d", "a b c d", "word " * 9000, "x" * 50_000, "  two  spaces \n next", "日本 ß 😀▁ <s>"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = made_up_docs(spark, ODD)
    return rows.unionByName(rows.filter("doc_id = 4")).unionByName(
        rows.filter("doc_id = 3").withColumns({"lang": F.lit(None).cast("string"), "source": F.lit(None).cast("string"),
                                               "doc_id": F.lit(None).cast("bigint")}))


def test_pieces_equal_the_library_at_any_chunk_size(spark):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    rng = random.Random(3)
    parts = ["the ", "ing", "a", " ", "  ", "ß", "日本", "\n", "ation", "er", "..", "😀", "▁"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 200))) for _ in range(60)] + ODD
    docs = made_up_docs(spark, texts)
    found = pieces.decode_pieces(pieces.encode_pieces(docs, model, new_run_dir(spark, "t"), chunk=60), model).collect()
    library = pieces.PieceEncoder(model).model
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text)
        assert row["text"] == text.replace("▁", " ")


def test_top_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (304, []), (305, [2.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<float>, score int")
    found = top_vectors.top_vectors(vectors, vectors.filter("vec_id % 7 = 0")).collect()
    usable = {i: np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 6 - len(v)))).astype(int)
              for i, v in rows if i not in (300, 301, 302, 303)}
    expected = []
    for query in (i for i in usable if i % 7 == 0):
        best = sorted((-int(usable[query] @ v), i) for i, v in usable.items() if i != query)[:5]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert top_vectors.top_vectors(vectors.limit(0), vectors).count() == 0


def test_token_ids_equal_those_of_the_library(spark):
    """Also where a text spells out one of the tokenizer's added tokens."""
    from tokenizers import Tokenizer

    file = jobs.tokenizer_file("byte_bpe_50k.json")
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y z", "plain words here", "<|endoftext| >", ""]
    library = Tokenizer.from_file(file)
    expected = [library.encode(text, add_special_tokens=False).ids + [2] for text in texts]
    assert 50256 in expected[0]
    assert token_files.ByteLevelEncoder(file).encode(pa.array(texts), 2).to_pylist() == expected


@pytest.mark.parametrize("limit", [3, 1000])
def test_words_of_earlier_texts_are_not_encoded_again(monkeypatch, limit):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", limit)
    encoder, seen = token_files.ByteLevelEncoder(jobs.tokenizer_file("byte_bpe_50k.json")), []
    spaced = encoder._spaced
    monkeypatch.setattr(encoder, "_spaced", lambda words: seen.extend(words) or spaced(words))
    for texts in (["first some words"], ["then some words", "and more of them"], ["again more of them", "", "first some"]):
        assert encoder.encode(pa.array(texts), 2).to_pylist() == [
            encoder.tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    if limit == 1000:
        assert len(seen) == len(set(seen))


def test_token_files_hold_all_ids_in_order(spark, odd_docs):
    path, file = new_run_dir(spark, "t"), jobs.tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(odd_docs.repartition(5), path, file, end_id=2)
    encoder, start, expected = token_files.ByteLevelEncoder(file), 0, []
    rows = sorted(((-1 if i is None else i, t or "") for i, t in odd_docs.select("doc_id", "text").collect()))
    for doc_id, text in rows:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = token_files.token_file_digests(spark, path).fillna(-1).collect()
    assert sorted(map(tuple, found)) == expected
    assert {(x["doc_id"], x["start"], len(x["ids"])) for x in token_files.read_token_files(spark, path).fillna(-1).collect()} \
        == {x[:3] for x in expected}


def test_texts_encoded_by_words_equal_whole_texts():
    encoder = token_files.ByteLevelEncoder(jobs.tokenizer_file("byte_bpe_50k.json"))
    texts = ["", " ", "  ", "a", " a", " a b ", "a\n b", "a \nb", "\xa0x \xa0y", "a\x85 b", "a\x1c b", "x\u3000 y",
             "<|endoftext|> a <|endoftext|>", "it's 'll don 's", "a " * 5, "\n\n", "é è\t", "Ġ b Ġa Ġ", "word " * 9000]
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert encoder.encode(pa.array(texts), 2).to_pylist() == [x.ids + [2] for x in whole]
    assert token_files.portions(np.array([3, 9, 1, 1, 0]), 4) == [(0, 1), (1, 2), (2, 5)]
    assert token_files.portions(np.array([], int)) == []


def test_similar_texts_equal_all_pairs(spark):
    rng = random.Random(9)
    texts = []
    for base in sentences(12, 120, 1):
        texts.append(base)
        for _ in range(rng.randint(0, 6)):
            words = base.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words) + " tail" * rng.randint(0, 1))
    texts += ODD + ["a b c d", texts[0]]
    found = {r["doc_id"]: r for r in similar_texts.similar_texts(
        made_up_docs(spark, texts), new_run_dir(spark, "t")).collect()}

    def grams(text):
        words = WORD.findall(text or "")
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root, links = [grams(t) for t in texts], list(range(len(texts))), {i: set() for i in range(len(texts))}
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if x == old else x for x in root]
            if texts[a] != texts[b]:
                links[a].add(texts[b])
                links[b].add(texts[a])
    assert {i: r["class_id"] for i, r in found.items()} == dict(enumerate(root))
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(x) for i, x in links.items()}


def test_large_groups_are_compared_block_by_block(spark, monkeypatch):
    base = sentences(1, 300, 4)[0].split()
    texts = [" ".join(base[:i] + [f"new{i}"] + base[i + 1:]) for i in range(40)]
    monkeypatch.setattr(similar_texts, "BLOCK", 8)
    found = similar_texts.similar_texts(made_up_docs(spark, texts), new_run_dir(spark, "t")).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 39)}


def test_one_of_each_keeps_columns_and_wordless_texts(spark, odd_docs):
    kept = similar_texts.one_of_each(odd_docs.filter("doc_id IS NOT NULL"), new_run_dir(spark, "t"))
    assert set(kept.columns) == set(odd_docs.columns)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(range(len(ODD))) - {5})


def test_one_of_each_with_repeated_ids(spark):
    """Different texts under one doc_id are judged apart; repeated rows leave one."""
    a, b, c = sentences(3, 60, 12)
    rows = [(1, a), (1, a), (2, a), (2, b), (2, b), (3, b), (4, c), (4, c + " end"), (None, a), (5, ""), (5, "")]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id bigint, text_key string")
    kept = similar_texts.one_of_each(docs, new_run_dir(spark, "t"))
    found = sorted((r["doc_id"] or 0, r["text"][:60]) for r in kept.collect())
    assert kept.columns == docs.columns
    assert found == sorted([(1, a[:60]), (2, b[:60]), (4, c[:60]), (0, a[:60]), (5, ""), (5, "")])


def test_only_marked_texts_and_few_more_are_compared_with_the_marks(spark):
    docs = made_up_docs(spark, [f"text {i}" for i in range(2000)] + [None])
    marks = docs.filter("doc_id % 10 = 0 AND text IS NOT NULL").select(
        F.col("doc_id").alias("marked_id"), F.unhex(F.md5("text")).alias("marked_key"))
    unmarked, others = similar_texts._split_marked(docs, marks)
    assert unmarked.columns == others.columns == docs.columns
    left, met = [[r["doc_id"] for r in x.collect()] for x in (unmarked, others)]
    assert sorted(left + met) == list(range(2001))
    assert set(range(0, 2000, 10)) <= set(met) and len(met) <= 210


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a int, b int")
    found = {r["node"]: r["root"] for r in components(edges, new_run_dir(spark, "t")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_language_of_held_out_texts(spark):
    docs = table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    found = jobs.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    held = found.filter("held_out").join(docs, "doc_id")
    assert held.filter("lang_pred = lang").count() >= 0.95 * held.count()


def test_phrases_equal_greedy_parsing():
    samples = {"x": "abracadabra alakazam", "y": "hocus pocus"}
    model = languages.LanguageModel(samples)
    for text in ("abracad hocus", "zzz", "pocus alaka"):
        for column, name in enumerate(model.names):
            at, phrases = 0, 0
            while at < len(text):
                end = at + 1
                while end < len(text) and text[at:end + 1] in samples[name] + "\n":
                    end += 1
                at, phrases = end, phrases + 1
            assert model.phrases([text])[0, column] == phrases


def test_language_of_long_texts_only_and_large_alphabets(spark):
    rng = random.Random(4)
    terms = ["".join(map(chr, range(start, start + 3))) for start in range(0x4E00, 0x4E00 + 3000, 3)]
    long = [" ".join(rng.choices(["saga", "kvad", "hird"], k=3000)) for _ in range(3)]
    short = ["".join(rng.choices(terms, k=17)) for _ in range(2000)]
    docs = made_up_docs(spark, long, lang="is").unionByName(made_up_docs(spark, short, lang="zh"))
    model = languages.train_languages(docs)
    assert model.names == ["is", "zh"]
    assert model.predict(["kvad hird saga", short[0]])[0] == ["is", "zh"]
    assert sum(t.target.nbytes + t.owner.nbytes + t.base.nbytes for t in model.tables) < 5_000_000


def test_language_of_odd_texts(spark, odd_docs):
    rows = languages.identify_languages(odd_docs, languages.LanguageModel({"xx": "one two next", "yy": "日本"})).collect()
    assert len(rows) == odd_docs.count()
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (0, 1, 2)} == {"und"}
    assert languages.train_languages(odd_docs.limit(0)).names == []


def test_text_statistics_equal_brute_force(spark, odd_docs):
    extra = made_up_docs(spark, ["a b c a b c\na b c\n\n a\na b c", "A# <b>|* %$&", "x y " * 30 + "\nEnd"])
    for docs in (odd_docs, extra):
        texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
        for row in text_rules.judge_texts(docs, new_run_dir(spark, "t")).collect():
            text = texts[row["doc_id"]]
            words = WORD.findall(text)
            windows = list(zip(words, words[1:], words[2:]))
            often = Counter(windows)
            inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
            lines = [x for x in text.split("\n") if WORD.search(x)]
            assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
                len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))
            assert row["base_failed"] == (len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_outliers_are_rejected_and_their_columns_kept(spark):
    texts = sentences(200, 80, 2) + [re.sub(" ", "*** ", t) for t in sentences(10, 80, 6)]
    kept = text_rules.keep_good_texts(made_up_docs(spark, texts), new_run_dir(spark, "t"))
    assert set(kept.columns) == {x.split()[0] for x in DOCS.split(", ")}
    assert {r["doc_id"] for r in kept.collect()} == set(range(200))


@pytest.fixture(scope="module")
def rejected(spark):
    """Rejected and all doc_ids by kind of made-up text, from one table of several languages and sources."""
    rng = random.Random(8)

    def signed(text, root):
        """The text with about the square of ``root`` of its letters replaced by signs."""
        return "".join(rng.choice("#*$%&|<>") if c != " " and rng.random() < root ** 2 else c for c in text)

    junk = [re.sub(" ", "*** ", t) for t in sentences(140, 80, 6)]
    kinds = [("plain", "xx", "a", sentences(500, 80, 2)), ("small", "xx", "b", junk[:40]),
             ("good", "yy", "a", sentences(120, 80, 4)), ("junk", "yy", "a", junk[40:120]),
             ("wide", "zz", "a", [signed(t, rng.gauss(0.35, 0.08)) for t in sentences(300, 80, 5)]),
             ("odd", "zz", "a", [signed(t, 0.35 + 6 * 0.08) for t in sentences(5, 80, 3)]), ("alone", "ww", "a", junk[120:])]
    rows = [(f"{kind} {i}", t, lang, source) for kind, lang, source, texts in kinds for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")
    found = text_rules.judge_texts(docs, new_run_dir(spark, "t")).filter("NOT kept").collect()
    gone = Counter(r["doc_id"].split()[0] for r in found)
    return {kind: (gone[kind], len(texts)) for kind, _, _, texts in kinds}


def test_a_source_with_two_fifths_of_junk_loses_all_of_it(rejected):
    assert rejected["junk"] == (80, 80) and rejected["good"][0] <= 2


def test_cutoff_is_the_chi_square_quantile_in_groups_of_wide_spread(rejected):
    assert text_rules.chi_square_quantile(0.999) == pytest.approx(20.515, abs=1e-3)
    assert rejected["odd"] == (5, 5) and rejected["wide"][0] <= 6


def test_small_sources_are_judged_by_their_language_then_by_all(rejected):
    assert rejected["small"] == (40, 40) and rejected["alone"] == (20, 20) and rejected["plain"][0] <= 5


def test_urls_follow_rules_then_the_classifier(spark):
    urls = ["http://a.example.org/en/1?x", "https://EXAMPLE.org/en/2", "http://example.com/fr/3", "http://x.com/de/", None,
            "no host", "http://org", "http://casinonight.net/en", "http://garden.net/en", "http://xexample.org/es/1"]
    training = [(i, f"http://casino-{w}.net/en", "night casino garden") for i, w in enumerate(["night", "win"] * 20)]
    training += [(i, f"http://garden-{w}.net/en", None) for i, w in enumerate(["flower", "tree"] * 20)]
    pages = spark.createDataFrame(training, "page_id bigint, url string, html string")
    model = url_filter.train_url_model(pages, new_run_dir(spark, "t"))
    assert model.split("casinonight") == ("casino", "night")
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), model,
                                  new_run_dir(spark, "t"))
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found.orderBy("page_id").collect()] == [
        ("a.example.org", "/en/1", "example.org/en/1", "block"), ("example.org", "/en/2", "org/", "allow"),
        ("example.com", "/fr/3", "com/fr/", "allow"), ("x.com", "/de/", "com/de/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("org", "", None, "allow"), ("casinonight.net", "/en", None, "block"),
        ("garden.net", "/en", None, "allow"), ("xexample.org", "/es/1", "org/", "allow")]


def test_rare_url_tokens_count_as_frequent_ones_do(spark):
    """Rated URLs, scored by a model that carries few tokens, against naive Bayes by its formula."""
    rng = random.Random(6)
    urls = [(i, f"http://{rng.choice('pqrs')}{rng.choice('uvw')}-{'xyz'[i % 3]}.net/{rng.choice('klm')}") for i in range(120)]
    urls += [(200, None), (201, urls[0][1]), (201, urls[0][1])]
    pages = spark.createDataFrame([(i, u, None, i % 3 == 0 if i % 5 else None) for i, u in urls],
                                  "page_id bigint, url string, html string, bad boolean")
    model = url_filter.train_url_model(pages, new_run_dir(spark, "t"), rating=F.col("bad"), vocabulary=8)
    assert 0 < len(model.weights) <= 8
    tokens = {u: model.tokens(u[7:].partition("/")[0], "/" + u[7:].partition("/")[2]) for _, u in urls if u}
    rated = [(i % 3 == 0, tokens[u]) for i, u in urls if u and i % 5]
    counts = [Counter(t for bad, words in rated if bad == side for t in words) for side in (False, True)]
    size = len(counts[0] | counts[1]) + 1
    sides = Counter(bad for bad, _ in rated)

    def odds(words):
        good, bad = ([np.log((c[t] + 1) / (c.total() + size)) for t in words] for c in counts)
        return np.log(sides[True] / sides[False]) + sum(bad) - sum(good)

    found = url_filter.judge_urls(pages, model, new_run_dir(spark, "t"), rules=[]).collect()
    assert len(found) == len(urls)
    by_id = dict(urls)
    for row in found:
        expected = odds(tokens[by_id[row["page_id"]]]) if by_id[row["page_id"]] else -np.inf
        assert row["log_odds"] == pytest.approx(expected) and row["verdict"] == ("block" if expected > 0 else "allow")


def test_targets_are_capped_and_reshared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size bigint")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 20.0, "b": 430 / 6, "c": 430 / 3, None: 430 / 2} if 430 / 2 <= 180 else
                                  {"a": 20.0, "b": 250 / 3, "c": 500 / 3, None: 180.0})


def test_mix_meets_its_targets(spark, odd_docs):
    texts = [" ".join(["w"] * (i % 37)) for i in range(900)]
    docs = made_up_docs(spark, texts).withColumn("source", F.when(F.col("doc_id") % 3 > 0, "hot").otherwise(
        F.when(F.col("doc_id") % 2 == 0, "cold")))
    found = mixing.mix_sources(docs, new_run_dir(spark, "t"))
    rows = found.collect()
    assert len(rows) == 900 and all(r["taken"] <= 2 * r["size"] for r in rows)
    for size, target in {(r["source_size"], r["target"]) for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["source_size"] == size) - target) <= 37 / 2 + 1e-6
    again = mixing.mix_sources(docs.repartition(7), new_run_dir(spark, "t"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    mixed = mixing.mixed_documents(docs, new_run_dir(spark, "t"))
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.mix_sources(odd_docs, new_run_dir(spark, "t")).count() == odd_docs.count()


def test_grades_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, grades = table(spark, folder, "documents"), jobs.document_ratings(spark, folder)
    model = text_grades.train_grades(docs, grades.filter("doc_id % 4 > 0"))
    rated = docs.select("doc_id", "text").join(grades, "doc_id")
    found = text_grades.grade_texts(rated.filter("doc_id % 4 = 0"), model).join(rated.select("doc_id", "grade"), "doc_id")
    right = found.filter((F.col("top_chance") >= 0.5) == (F.col("grade") == 2)).count()
    assert right >= 0.93 * found.count()
    assert (np.diff(model.thresholds) > 0).all()


def test_grades_of_odd_texts(spark, odd_docs):
    texts = ["good text"] * 9 + [None, "bad", ""] * 9 + ["long " * 5000]
    rows = spark.createDataFrame([(i, t, int(i < 9)) for i, t in enumerate(texts)] * 2, "doc_id bigint, text string, grade int")
    model = text_grades.train_grades(rows, rows)
    good, bad = model.grades(pa.array(["good text", "bad"]))[0]
    assert good > 0.5 > bad
    assert text_grades.grade_texts(odd_docs, model).count() == odd_docs.count()
    assert text_grades.select_texts(odd_docs, None).count() == odd_docs.count()
    assert text_grades.train_grades(odd_docs, odd_docs.limit(0).select("doc_id", F.lit(1).alias("grade"))) is None
    assert len(model.grades(pa.array([], pa.string()))[0]) == 0


def test_licences_of_texts_and_lines(spark, odd_docs):
    mit = next(text for name, text in licences.KNOWN if name == "MIT" and len(text) > 500)
    texts = [mit, "Copyright (c) 2020 Some One\n" + mit.upper().replace(",", " "), "Text.\nreleased under the mit LICENCE",
             "Text about the MIT License.", None, "Copyright (c) 2020 Some One " + " ".join(mit.split()[2:]),
             "MIT License Copyright (c) 2020 Some One " + " ".join(mit.split()[2:])]
    found = licences.scan_licences(made_up_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["licence"] for r in found] == ["MIT", "MIT", None, None, None, None, "MIT"]
    assert found[2]["notices"] == ["MIT"] and found[3]["notices"] == []
    assert licences.scan_licences(odd_docs).count() == odd_docs.count()


def test_full_licence_texts_match_with_any_copyright_line(spark):
    full = [(name, text) for name, text in licences.KNOWN if len(text) > 500]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= {n for n, _ in full}
    docs = made_up_docs(spark, ["Copyright The Some Authors. All rights reserved.\n\n" + text for _, text in full] + ["Plain words."])
    found = licences.scan_licences(docs).orderBy("doc_id").collect()
    assert [r["licence"] for r in found] == [name for name, _ in full] + [None]
    own = licences.scan_licences(docs, [("own", "plain WORDS")]).filter("licence = 'own'").collect()
    assert [r["doc_id"] for r in own] == [len(full)]


def test_operators_take_empty_tables(spark):
    none = made_up_docs(spark, ["x"]).limit(0)
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    assert similar_texts.similar_texts(none, new_run_dir(spark, "t")).count() == 0
    assert pieces.encode_pieces(none, model, new_run_dir(spark, "t")).count() == 0
    assert text_rules.judge_texts(none, new_run_dir(spark, "t")).count() == 0
    assert mixing.mix_sources(none, new_run_dir(spark, "t")).count() == 0
    assert licences.scan_licences(none).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    urls = url_filter.train_url_model(pages, new_run_dir(spark, "t"))
    assert url_filter.judge_urls(pages, urls, new_run_dir(spark, "t")).count() == 0
    path = new_run_dir(spark, "t")
    token_files.write_token_files(none, path, jobs.tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert token_files.token_file_digests(spark, path).count() == 0


def test_pieces_are_decoded_in_portions():
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    texts = ["a b " * 75_000] * 3 + ["last"]
    ids = pieces._array(pieces.PieceEncoder(model).encode(texts))
    batch = pa.RecordBatch.from_arrays([pa.array(range(4)), ids], ["doc_id", "ids"])
    found = list(pieces._decoded(model)(iter([batch])))
    assert [x.num_rows for x in found] == [2, 2]
    assert pa.Table.from_batches(found)["text"].to_pylist() == texts
