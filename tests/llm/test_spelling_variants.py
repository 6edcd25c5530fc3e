"""Spelling variants against comparing all words with each other; the words are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlab.llm.spelling_variants import group_variants, letter_runs, lower_ascii


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compared_with_all(words, min_length=5, min_count=3):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit_apart(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def made_up_words(seed: int, letters: str, longest: int) -> list[str]:
    rng = random.Random(seed)
    stems = ["".join(rng.choices(letters, k=rng.randint(4, longest))) for _ in range(250)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([1, 3, 7, 20])
        for _ in range(3):
            at, new = rng.randrange(len(stem) + 1), rng.choice(letters)
            changed = rng.choice([stem[:at] + new + stem[at:], stem[:at] + stem[at + 1 :], stem[:at] + new + stem[at + 1 :]])
            words += [changed] * rng.choice([2, 3, 9])
    return words


@pytest.mark.parametrize("letters, longest, dictionary_size", [
    ("ab", 9, 1_000_000), ("abcdeé", 7, 1_000_000), ("abcdefghijklmnoß", 14, 1_000_000), ("abc", 12, 300), ("aé", 80, 5_000)])
def test_all_near_words_are_found(spark, letters, longest, dictionary_size):
    words = made_up_words(len(letters), letters, longest) + [None, "", "x"] * 5
    found = group_variants(spark.createDataFrame([(w, 0) for w in words], "word string, n int"), dictionary_size=dictionary_size)
    assert {tuple(r) for r in found.collect()} == compared_with_all(words)


def test_chain_of_forms_ends_at_its_root(spark):
    words = ["aaaaab"] * 3 + ["aaaabb"] * 6 + ["aaabbb"] * 12 + ["aabbbb"] * 24 + ["abbbbb"] * 48
    rows = {r.word: r for r in group_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert {r.root for r in rows.values()} == {"abbbbb"} and rows["aaaaab"].form == "aaaabb" and rows["abbbbb"].form is None


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_latin_letters(spark):
    texts = spark.createDataFrame([("Élan-VITAL x2y Ünï_日本 ",), (None,), ("1 2",)], "text string")
    runs = texts.select(F.transform(letter_runs(F.col("text")), lower_ascii).alias("runs"))
    assert [r.runs for r in runs.collect()] == [["Élan", "vital", "x", "y", "Ünï"], [], []]
