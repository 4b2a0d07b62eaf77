"""License scans by canonical digest: entire texts and lines against known licence texts."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Licence texts and notices by SPDX identifier, in their usual wording.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""),
    *[(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in sorted(
        (files(__package__) / "licence_texts").iterdir(), key=lambda x: x.name) if file.name.endswith(".txt")],
]
#: Spellings that count as the same word, after lower-casing.
SPELLINGS = {"licence": "license", "sub-license": "sublicense", "non-infringement": "noninfringement",
             "merchantibility": "merchantability", "acknowledgement": "acknowledgment"}
#: What follows the word copyright inside licence texts; anything else is the name of a holder.
BODY = ("and|are|disclaimer|doctrines|holder|holders|if|interest|law|license|notice|notices|on|owner|"
        "ownership|permission|statement|treaty")
#: First words of licence texts and notices, which can follow a copyright notice on its line.
OPENINGS = ("permission is hereby granted|permission to use|redistribution and use|licensed under|released under|"
            "this (?:program|library|work|software|file) is")
COPYRIGHT = (r"(?m)(?:^[^\p{L}\p{N}\n]*(?:copyright\s*(?:\(c\)|©|\d)|\(c\)|©|all rights reserved\W*$|copyright[^\S\n]+(?=\p{L})"
             rf"(?!(?:{BODY})\b|the(?:\s+(?:software|library|program)\b|[^\S\n]*$)))"
             rf"|(?<=licen[cs]e)[^\S\n]+copyright\s*(?:\(c\)|©|\d)).*?(?=$|\b(?:{OPENINGS})\b)")


def canonical(text: Column) -> Column:
    """Lower case, without copyright notices, item numbers and punctuation, with one spelling of each word."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT, " "), r"(?m)^[^\S\n]*\d+\.[^\S\n]+", " ")
    for spelling, common in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(common))
    return F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def anchor(texts: list[str]) -> str:
    """A pattern that the lower-case original of each of the canonical ``texts`` has: few, long words."""
    left, words = [t for t in texts if t], set()
    while left:
        choice = {w for t in left for w in ([x for x in t.split() if len(x) > 6] or [max(t.split(), key=len)])}
        best = max(choice, key=lambda w: (sum(w in t for t in left), len(w), w))
        left = [t for t in left if best not in t]
        words.add(best)
    for spelling, common in reversed(SPELLINGS.items()):
        words |= {w.replace(common, spelling) for w in words}
    return "|".join(map(re.escape, sorted(words))) or "(?!)"


def canonical_texts(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """licence and canonical text of each known text that has words."""
    rows = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in known])
    return spark.range(1).select(F.inline(rows)).select("licence", canonical(F.col("text")).alias("text")).filter("text != ''")


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """digest and licence of each known text; equal texts count for the identifier that sorts first."""
    return canonical_texts(spark, known).groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """doc_id, licence and notices for every row of ``docs`` (doc_id, text).

    licence: the known text that the entire document is, or NULL. notices: the known
    texts that single lines of the document are, each once, in order of their names.
    Case, punctuation, white space, item numbers, copyright notices and equivalent spellings make no
    difference. NULL and empty texts match nothing. Rows that share a doc_id share their
    findings. ``known`` is a list of a few hundred texts at most.
    """
    digests = known_digests(docs.sparkSession, known)
    pattern = anchor([row["text"] for row in canonical_texts(docs.sparkSession, known).collect()])
    likely = docs.filter(F.lower("text").rlike(pattern)).select("doc_id", "text")
    whole = likely.select("doc_id", F.lit(True).alias("entire"), F.sha2(canonical(F.col("text")), 256).alias("digest"))
    lines = likely.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).filter(
        F.lower("line").rlike(pattern)).select(
        "doc_id", F.lit(False).alias("entire"), F.sha2(canonical(F.col("line")), 256).alias("digest"))
    found = whole.unionByName(lines).join(digests, "digest").groupBy("doc_id").agg(
        F.min(F.when(F.col("entire"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("entire"), F.col("licence")))).alias("notices"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
