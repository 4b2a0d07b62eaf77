"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds the substrings of its labelled sample. A
text is parsed into the longest phrases that occur in the sample. The fewer phrases a
text needs, normalised by the logarithm of the sample's length, the closer it is to the
language.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SEGMENT = 256
UNKNOWN = "und"


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of each state of all substrings of ``text``, an array of letter numbers.

    State 0 is the start; nothing leads back to it, so 0 can stand for a missing transition.
    """
    link, length = [-1], [0]
    moves: list[dict[int, int]] = [{}]
    last = 0
    for letter in text.tolist():
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = link[at]
        if at >= 0:
            met = moves[at][letter]
            if length[at] + 1 == length[met]:
                link[new] = met
            else:
                copy = len(moves)
                moves.append(dict(moves[met]))
                length.append(length[at] + 1)
                link.append(link[met])
                link[met] = link[new] = copy
                while at >= 0 and moves[at].get(letter) == met:
                    moves[at][letter] = copy
                    at = link[at]
        last = new
    return moves


class Transitions:
    """Transitions of all states, laid over each other in one array about twice their number.

    The transition of a state by a letter stands at ``base[state] + letter`` if ``owner``
    names the state there. The size follows from the number of transitions, not of letters.
    """

    def __init__(self, moves: list[dict[int, int]], letters: int):
        places = 2 * sum(map(len, moves)) + 1
        self.base = np.zeros(len(moves), np.int32)
        owner, target = [-1] * (places + letters), [0] * (places + letters)
        tries = random.Random(0)
        for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
            steps, base = moves[state], 0
            while any(owner[base + letter] >= 0 for letter in steps):
                base = int(tries.random() * places)
            self.base[state] = base
            for letter, to in steps.items():
                owner[base + letter], target[base + letter] = state, to
        self.owner, self.target = np.array(owner, np.int32), np.array(target, np.int32)

    def follow(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The state after each of ``states`` by each of ``letters``, 0 if there is none."""
        at = self.base[states] + letters
        return self.target[at] * (self.owner[at] == states)


class LanguageModel:
    """Suffix automata of several languages over a common alphabet."""

    def __init__(self, samples: dict[str, str]):
        self.names = sorted(samples)
        letters = sorted(c for c in set("".join(samples.values()).lower()) if c.isalpha())
        self.alphabet = {ord(c): i + 1 for i, c in enumerate([" ", *letters])}
        self.known = np.ones(max(self.alphabet) + 2, np.int32)
        self.known[list(self.alphabet)] = list(self.alphabet.values())
        self.tables = [Transitions(suffix_automaton(self.numbers(samples[n])), len(letters) + 2) for n in self.names]
        self.weights = np.array([np.log2(max(2, len(samples[n]))) for n in self.names])

    def numbers(self, text: str) -> np.ndarray:
        """Letter numbers of a text in lower case.

        Whatever no sample has as a letter counts as a space, and runs of spaces as one.
        """
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        out = self.known[np.minimum(codes, len(self.known) - 1)]
        return out[np.append(True, (out[1:] != 1) | (out[:-1] != 1))] if len(out) else out

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases that each text needs in each language (texts, languages).

        Texts are parsed in segments of SEGMENT characters side by side, so a long text
        costs no more steps than a short one. A letter that a language's sample lacks is a phrase.
        """
        each = [self.numbers(t) for t in texts]
        parts = [-(-len(x) // SEGMENT) for x in each]
        owner = np.repeat(np.arange(len(texts)), parts)
        grid = np.full((SEGMENT, int(sum(parts))), -1, np.int32)
        at = 0
        for numbers, n in zip(each, parts):
            padded = np.full(n * SEGMENT, -1, np.int32)
            padded[:len(numbers)] = numbers
            grid[:, at:at + n] = padded.reshape(n, SEGMENT).T
            at += n
        order = np.argsort(-(grid >= 0).sum(axis=0), kind="stable")
        grid, owner = np.ascontiguousarray(grid[:, order]), owner[order]
        active = (grid >= 0).sum(axis=1)
        out = np.zeros((len(texts), len(self.names)))
        for j, table in enumerate(self.tables):
            state = np.zeros(grid.shape[1], np.int32)
            count = np.zeros(grid.shape[1], np.int32)
            for letter, n in zip(grid, active):
                if not n:
                    break
                letter = letter[:n]
                found = table.follow(state[:n], letter)
                lost = np.flatnonzero(found == 0)
                found[lost] = table.follow(np.zeros(len(lost), np.int32), letter[lost])
                count[lost] += (state[lost] > 0) + (found[lost] == 0).astype(np.int32)
                state[:n] = found
            out[:, j] = np.bincount(owner, count + (state > 0), len(texts))
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: how far the winner is ahead of the next, from 0 to 1."""
        cost = self.phrases(texts) * self.weights
        order = np.argsort(cost, axis=1, kind="stable")
        best = np.take_along_axis(cost, order[:, :1], 1)[:, 0]
        rest = np.take_along_axis(cost, order[:, 1:2], 1)[:, 0] if len(self.names) > 1 else best * 0
        lead = np.where(rest > 0, 1 - best / np.where(rest > 0, rest, 1), 1.0 if len(self.names) == 1 else 0.0)
        return [self.names[i] for i in order[:, 0]], lead


def train_languages(labelled: DataFrame, characters: int = 30_000, longest: int = 4_000) -> LanguageModel:
    """Automata from a bounded sample of ``labelled`` (doc_id, text, lang).

    Each language gives texts in the order of a hash of doc_id until they reach
    ``characters``; a text of more than ``longest`` characters gives a passage of that
    length from its middle. Rows without lang or text are left out, and repeated
    passages count once.
    """
    size = F.char_length("text")
    start = F.greatest(F.lit(1), F.floor((size - longest) / 2).cast("int"))
    # Half of all documents have level 0, a quarter level 1 and so on, so few characters a language are collected.
    level = F.length(F.regexp_extract(F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64("doc_id"), 1)), 63, "0"), "^0*", 0))
    rows = labelled.filter("lang IS NOT NULL AND text != ''").select(
        "doc_id", "lang", "text", start.alias("start"), F.least(size, F.lit(longest)).alias("size"), level.alias("level"))
    lowest: dict[str, int] = {}
    reached: dict[str, int] = {}
    for row in rows.groupBy("lang", "level").agg(F.sum("size").alias("size")).orderBy("lang", F.desc("level")).collect():
        if reached.get(row["lang"], 0) < characters:
            lowest[row["lang"]] = row["level"]
            reached[row["lang"]] = reached.get(row["lang"], 0) + row["size"]
    if not lowest:
        return LanguageModel({})
    least = F.create_map(*[F.lit(x) for pair in lowest.items() for x in pair])
    chosen = rows.filter(F.col("level") >= least[F.col("lang")]).select(
        "doc_id", "lang", "level", F.substr("text", "start", F.lit(longest)).alias("text"))
    samples: dict[str, str] = {}
    for row in chosen.distinct().orderBy("lang", F.desc("level"), F.xxhash64("doc_id"), "doc_id", "text").collect():
        if len(samples.get(row["lang"], "")) < characters:
            samples[row["lang"]] = samples.get(row["lang"], "") + row["text"] + "\n"
    return LanguageModel(samples)


def _predicted(shared):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            low, total = 0, 0
            for row, text in enumerate(texts):
                total += len(text)
                if total < 1 << 21 and row + 1 < len(texts):
                    continue
                part = texts[low:row + 1]
                if model.names:
                    names, lead = model.predict(part)
                else:
                    names, lead = [UNKNOWN] * len(part), np.zeros(len(part))
                spoken = np.array([any(map(str.isalpha, text)) for text in part])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[low:row + 1],
                     pa.array([n if s else UNKNOWN for n, s in zip(names, spoken)]),
                     pa.array(np.where(spoken, lead, 0.0))], ["doc_id", "lang_pred", "score"])
                low, total = row + 1, 0
    return predict


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for every row of ``docs`` (doc_id, text).

    Only the text decides. A NULL text, or one without a letter, is ``und`` with score 0,
    and so is every text if the model knows no language. Equal costs go to the name
    that sorts first. Whole texts are parsed, whatever their length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _predicted(shared), f"doc_id {kind}, lang_pred string, score double")
