"""Spelling variants: words one letter apart, led to their most frequent form.

Candidates come from an index of variable-length grams.  Grams that many words
hold are split further: a dictionary keeps the frequent ones, and a word starts
at each of its letters the longest gram of the dictionary.  A gram depends only
on the letters read to choose it, so for each word the number of grams that one
edit can change is known exactly.  Two words one edit apart share all their
other grams, at the same place or moved by one; it is enough to look into the
lists of so many of the rarest ones that one of them must be shared.  Every
candidate is then verified.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.session import checkpoint

LETTERS = r"A-Za-zÀ-ÿ"
#: Shortest and longest gram; the letters of a gram are packed into one number.
SHORTEST, LONGEST = 2, 7
_BITS = 7


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters in ``text``; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[^{LETTERS}]+"), "")


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case and all other letters as they are."""
    return F.when(word.rlike("[A-Z]"), F.translate(word, string.ascii_uppercase, string.ascii_lowercase)).otherwise(word)


class _Letters:
    """The letters of many words in one array, with each letter's word and place."""

    def __init__(self, words: list[str]):
        self.size = np.array([len(w) for w in words], dtype=np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.word = np.repeat(np.arange(len(words)), self.size)
        self.place = np.arange(len(self.word)) - self.first[self.word]
        self.left = self.size[self.word] - self.place
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        self.letters = np.concatenate([letters % 127 + 1, np.zeros(LONGEST, dtype=np.int64)])

    def grams(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each length with the packed gram that starts at each letter; 0 where the word ends before."""
        packed = self.letters[: len(self.word)]
        for length in range(2, LONGEST + 1):
            packed = packed << _BITS | self.letters[length - 1 : length - 1 + len(packed)]
            yield length, np.where(self.left >= length, packed, 0)


def gram_dictionary(words: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted frequent grams and their frequencies, ``limit`` at most.

    A gram is kept from a frequency on that rises with the number of letters, so
    that no more than ``limit`` can reach it.  All beginnings of a kept gram are
    as frequent and therefore kept too.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.concatenate([packed for _, packed in _Letters(batch["word"].tolist()).grams()])
            gram, n = np.unique(found[found > 0], return_counts=True)
            yield pd.DataFrame({"gram": gram, "n": n})

    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    least = max(4, -(-letters * (LONGEST - 1) // limit))
    counts = words.select("word").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    kept = counts.where(F.col("n") >= least).toPandas().sort_values("gram")
    return kept["gram"].to_numpy(dtype=np.int64), kept["n"].to_numpy(dtype=np.int64)


def index_grams(words: list[str], longest_word: np.ndarray, known: np.ndarray, frequency: np.ndarray,
               min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams to look up for each word: the word's number, the packed gram, and the letter where it starts.

    ``longest_word`` is the length of the longer word of the pairs sought, which
    bounds the first gram: it has to leave the last two letters unread, so that
    an edit there can't change every gram of the shorter word.
    """
    at = _Letters(words)
    cap = np.where(at.place == 0, np.minimum(np.maximum(longest_word - 1, min_length)[at.word] - SHORTEST, LONGEST), LONGEST)
    length = np.full(len(at.word), SHORTEST)
    chosen = frequent = None
    for size, packed in at.grams():
        place = np.minimum(np.searchsorted(known, packed), max(len(known) - 1, 0))
        hit = (known[place] == packed) if len(known) else np.zeros(len(packed), dtype=bool)
        n = np.where(hit, frequency[place], 0) if len(known) else np.zeros(len(packed), dtype=np.int64)
        if size == SHORTEST:
            chosen, frequent = packed.copy(), n
            continue
        longer = hit & (packed > 0) & (length == size - 1) & (size <= cap)
        length[longer], chosen[longer], frequent[longer] = size, packed[longer], n[longer]

    starts = np.flatnonzero(chosen)
    word, read = at.word[starts], np.minimum(length[starts] + 1, cap[starts])
    # One more place per word stands for its end, which is read when a gram could not grow any further.
    slot = starts + word
    change = np.bincount(slot, minlength=len(at.word) + len(words) + 1) - np.bincount(
        slot + read, minlength=len(at.word) + len(words) + 1)
    affected = np.maximum.reduceat(np.cumsum(change), at.first + np.arange(len(words)))

    order = np.lexsort((chosen[starts], frequent[starts], word))
    word, gram, place = word[order], chosen[starts][order], at.place[starts][order]
    # All places of a gram are looked up if one of them is.
    fresh = np.concatenate([[True], (gram[1:] != gram[:-1]) | (word[1:] != word[:-1])])
    rank = np.maximum.accumulate(np.where(fresh, np.arange(len(word)), 0)) - np.searchsorted(word, word)
    needed = rank <= affected[word]
    return word[needed], gram[needed], place[needed]


def letter_sets(words: list[str]) -> np.ndarray:
    """A bit for each kind of letter in each word."""
    at = _Letters(words)
    return np.bitwise_or.reduceat(np.int64(1) << at.letters[: len(at.word)] % 64, at.first)


def near_words(words: DataFrame, min_length: int, dictionary_size: int) -> DataFrame:
    """``word, n, near, near_n``: all pairs of distinct words that one inserted, deleted or replaced letter parts, both ways."""
    known = words.sparkSession.sparkContext.broadcast(gram_dictionary(words, dictionary_size))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size, letters = batch["word"].str.len().to_numpy(), letter_sets(batch["word"].tolist())
            for added in (0, 1):
                at, gram, place = index_grams(batch["word"].tolist(), size + added, *known.value, min_length)
                # An added letter moves the grams behind it by one place.
                for moved in range(added + 1):
                    key = ((gram << 6 | (place + moved) % 64) << 6 | (size[at] + added) % 64) * np.int64(-7046029254386353131)
                    yield pd.DataFrame({"key": key, "word": batch["word"].to_numpy()[at], "n": batch["n"].to_numpy()[at],
                                        "letters": letters[at], "longer": added == 0})

    lists = words.select("word", "n").mapInPandas(look_up, "key long, word string, n long, letters long, longer boolean")
    a, b = lists.alias("a"), lists.alias("b")
    # Words of equal length meet where both are the longer one, others where one of them is.
    meets = (F.col("a.key") == F.col("b.key")) & F.col("a.longer") & (~F.col("b.longer") | (F.col("a.word") < F.col("b.word")))
    # One edit adds or removes two kinds of letters at most, which is cheaper to see than the distance.
    changed = F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters")))
    pairs = a.join(b, meets & (changed <= 2) & (F.levenshtein("a.word", "b.word", 1) == 1)).select(
        F.struct("a.word", "a.n").alias("one"), F.struct("b.word", "b.n").alias("other")).distinct()
    both = F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))
    return pairs.select(F.inline(both)).select("one.word", "one.n", F.col("other.word").alias("near"), F.col("other.n").alias("near_n"))


def group_variants(words: DataFrame, word: str = "word", min_length: int = 5, min_count: int = 3, ratio: int = 2,
                   dictionary_size: int = 1_000_000) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of a table with one row per occurrence.

    Words with fewer than ``min_length`` letters or ``min_count`` occurrences are
    left out, as are nulls.  A word's form is the most frequent word one edit away
    (ties: the first in code-point order), if it is at least ``ratio`` times as
    frequent, else null; its root is the end of the chain of forms.
    ``dictionary_size`` bounds the frequent grams that every task holds; it
    affects speed only.  An empty table gives no rows.
    """
    if min_length < 2 * SHORTEST:
        raise ValueError(f"words need at least {2 * SHORTEST} letters")
    counts = checkpoint(words.select(F.col(word).alias("word")).where(F.length("word") >= min_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    near = near_words(counts, min_length, dictionary_size).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    follows = F.col("best.near_n") >= ratio * F.col("n")
    found = checkpoint(counts.join(near, "word", "left").select(
        "word", F.when(follows, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, F.col("best.near_n")).alias("form_n")))
    roots = _chain_ends(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _chain_ends(step: DataFrame) -> DataFrame:
    """The last word of each chain ``word -> root``; every turn doubles the length of the steps."""
    while True:
        onward = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = checkpoint(step.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")))
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        step = step.select("word", "root")
