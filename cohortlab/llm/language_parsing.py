"""Language identification by cross-parsing against text of each language.

A suffix automaton holds every substring of a language's training text.  A
text is cut greedily into the longest phrases that the automaton knows; the
language that needs the fewest phrases, normalised by how much a phrase can say,
is the most likely one (Ziv and Merhav, "A measure of relative entropy between
individual sequences").
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Texts are parsed in stretches of this many letters, many stretches side by side.
STRETCH = 512
#: Letters parsed side by side at once, which bounds a task's memory.
LETTERS_AT_ONCE = 4_000_000
UNKNOWN = "und"


def normalise(text: str | None) -> str:
    """Lower-case words with one space between them; empty if there is no letter."""
    words = " ".join(re.findall(r"[^\W\d_]+", (text or "").lower()))
    return words if any(map(str.isalpha, words)) else ""


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    step, link, length, last = [{}], [-1], [0], 0
    for letter in text:
        state, new = last, len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        while state >= 0 and letter not in step[state]:
            step[state][letter] = new
            state = link[state]
        if state >= 0:
            target = step[state][letter]
            if length[target] != length[state] + 1:
                copy = len(step)
                step.append(dict(step[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and step[state].get(letter) == target:
                    step[state][letter] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return step


class LanguageModel:
    """Suffix automata of several languages as transition tables over a common alphabet."""

    def __init__(self, texts: dict[str, str]):
        """``texts`` holds normalised training text by language."""
        self.languages = sorted(texts)
        alphabet = sorted(set("".join(texts.values())))
        self.letters = np.array([ord(c) for c in alphabet], dtype=np.uint32)
        self.tables, self.bits = [], []
        for name in self.languages:
            steps = suffix_automaton(texts[name])
            start = {c: steps[0].get(c, 0) for c in alphabet}
            # A letter that continues no known phrase starts the next one: that is marked by inverting the state.
            row = np.array([~0, *(~start[c] for c in alphabet)], dtype=np.int32)
            table = np.tile(row, (len(steps), 1))
            code = {c: i + 1 for i, c in enumerate(alphabet)}
            for state, known in enumerate(steps):
                for letter, target in known.items():
                    table[state, code[letter]] = target
            self.tables.append(table.reshape(-1))
            self.bits.append(log2(len(texts[name]) + 2))

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Number of phrases that each language needs for each normalised text."""
        sizes = np.array([len(t) for t in texts])
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        found = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        codes = np.where(self.letters[found] == points, found + 1, 0).astype(np.int32)
        pieces = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(np.cumsum(sizes) - sizes, pieces) + nth * STRETCH
        length = np.minimum(STRETCH, sizes[owner] - nth * STRETCH)
        order = np.argsort(-length, kind="stable")
        owner, begin, length = owner[order], begin[order], length[order]
        active = np.searchsorted(-length, -np.arange(STRETCH), side="left")
        width, needed = len(self.letters) + 1, np.zeros((len(texts), len(self.languages)))
        states = [np.zeros(len(owner), dtype=np.int32) for _ in self.tables]
        counts = [np.ones(len(owner), dtype=np.int32) for _ in self.tables]
        for k in range(STRETCH):
            n = active[k]
            if not n:
                break
            letter = codes[begin[:n] + k]
            for state, count, table in zip(states, counts, self.tables):
                reached = table[state[:n] * width + letter]
                cut = reached >> 31
                count[:n] -= cut
                state[:n] = reached ^ cut
        for i, count in enumerate(counts):
            needed[:, i] = np.bincount(owner, count, len(texts))
        return needed

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and confidence of each text: how much fewer phrases it needs than the next best."""
        plain = [normalise(t) for t in texts]
        cost = self.phrases(plain) * np.array(self.bits)
        best = cost.argmin(axis=1)
        first = cost[np.arange(len(cost)), best]
        cost[np.arange(len(cost)), best] = np.inf
        score = 1 - first / np.maximum(cost.min(axis=1), 1e-9)
        known = [bool(t) for t in plain]
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                [float(s) if k else 0.0 for s, k in zip(score, known)])


def train_languages(docs: DataFrame, letters: int = 60_000, documents: int = 100, doc_id: str = "doc_id",
                    text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Fit on a bounded sample: up to ``documents`` rows of each language, and ``letters`` letters of these in all.

    Rows are chosen by a hash of their id, those of ordinary length first; rows
    without text or language are left out.  None if no row is left.
    """
    share = letters // documents * 3
    labelled = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        "lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.desc("usual"), F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang", F.length("text").between(200, 4 * share).alias("usual")).select(
        "doc_id", F.row_number().over(order).alias("nth")).where(F.col("nth") <= documents)
    # At most ``documents`` ids per language are sent to the tasks, so that no text has to be shuffled.
    rows = labelled.join(F.broadcast(chosen), "doc_id").select("lang", "nth", F.substring("text", 1, 4 * share).alias("text"))
    texts: dict[str, str] = {}
    for row in sorted(rows.collect(), key=lambda r: (r.lang, r.nth, r.text)):
        texts[row.lang] = (texts.get(row.lang, "") + " " + normalise(row.text)[:share])[:letters]
    texts = {name: sample for name, sample in texts.items() if sample.strip()}
    return LanguageModel(texts) if texts else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its whole text alone.

    A text that is null or has no letter, and any text without a model, is
    ``und`` with score 0.  Ties go to the language that sorts first.  With a
    single known language every score is 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum() // LETTERS_AT_ONCE
            for _, part in batch.groupby(size):
                texts = [t if isinstance(t, str) else None for t in part["text"]]
                names, scores = shared.value.predict(texts) if shared.value else ([UNKNOWN] * len(texts), 0.0)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "lang_pred": names, "score": scores})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        parse, "doc_id long, lang_pred string, score double")
