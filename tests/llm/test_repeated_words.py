"""Repeated passages and periodic runs against brute force; all texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cohortlab.llm.periodic_runs import collapse_runs
from cohortlab.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "é ñ\x0b\x0cß", "½ 12 #$%", "日本 語　x", "word " * 3000]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id long, text string, kept string, version string")


def without_earlier_windows(rows, window):
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for p in range(len(w) - window + 1):
            key = tuple(w[p : p + window])
            first[key] = min(first.get(key, i), i)
    found = []
    for i, w in words:
        gone = set()
        for p in range(len(w) - window + 1):
            if first[tuple(w[p : p + window])] < i:
                gone.update(range(p, p + window))
        found.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    return sorted(found)


@pytest.mark.parametrize("window", [20, 50])
def test_words_of_earlier_documents_go(spark, window):
    rng = random.Random(window)
    words = lambda n, k=500: [f"w{rng.randrange(k)}" for _ in range(n)]
    shared = [words(n) for n in (window - 1, window, window + 1, 70, 300)]
    texts = []
    for _ in range(60):
        text = words(rng.randrange(80))
        for passage in rng.choices(shared, k=rng.randrange(4)):
            begin = rng.choice([0, 0, 5])
            text += passage[begin : rng.choice([len(passage), len(passage) - 3])] + words(rng.randrange(30))
        if rng.random() < 0.4:
            text[rng.randrange(len(text)) : 0] = ["new"] if text else []
        texts.append(text)
    texts += [t[:] for t in texts[:5]] + [words(200, 2) for _ in range(10)] + [["a"] * n for n in (49, 50, 51, 400)]
    rows = [(i * 7 % 1000, rng.choice([" ", "\n", "  "]).join(t)) for i, t in enumerate(texts)]
    rows += [(2000 + i, t) for i, t in enumerate(ODD + ODD[-1:])]
    # Rows that share an id, once with equal and once with different texts.
    rows += [rows[3], (rows[4][0], " ".join(shared[4] + shared[4]))]
    found = sorted(tuple(r) for r in remove_repeated_passages(documents(spark, rows), window).collect())
    assert found == without_earlier_windows(rows, window)


def all_runs(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_texts():
    rng = random.Random(1)
    pick = lambda letters, n: rng.choices(letters, k=n)
    for _ in range(25):
        yield pick("ab", rng.randrange(300))
        block = pick("abcdef", rng.randint(1, 120))
        yield [block[i % len(block)] for i in range(rng.randrange(500))] + ["a"] * rng.randrange(80)
        block = pick([str(i) for i in range(99)], rng.randint(30, 200))
        yield pick("xyz", 20) + block * 3 + block[: rng.randrange(30)] + pick("xyz", 20)
        # Two stretches with the same short period but another phase hold runs of many longer periods.
        yield (list("abc") * 30)[: rng.randint(60, 90)] + (list("abc") * 40)[: rng.randint(30, 120)]
        block = ["a"] * rng.randint(1, 60) + ["b"] * rng.randrange(60) + ["a"] * rng.randint(1, 60)
        yield block * rng.randint(1, 5) + block[: rng.randrange(len(block))]
    a, b = ["a"], ["a", "b"]
    while len(b) < 900:
        a, b = b, b + a
    yield b


def test_every_run_is_found_and_collapsed(spark):
    texts = [" ".join(t) for t in repetitive_texts()] + ODD[:-1]
    rows = {r.doc_id: r for r in collapse_runs(documents(spark, enumerate(texts))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = all_runs(words)
        gone = {p for start, length, period in runs for p in range(start + period, start + length)}
        assert sorted((r.start, r.length, r.period) for r in rows[i].runs) == runs
        assert rows[i].collapsed == " ".join(w for p, w in enumerate(words) if p not in gone)


def test_one_word_a_hundred_thousand_times(spark):
    row = collapse_runs(documents(spark, [(1, "so " * 100_000 + "end")])).select(
        "collapsed", F.inline("runs")).first()
    assert tuple(row) == ("so end", 0, 100_000, 1)


@pytest.mark.parametrize("operator", [remove_repeated_passages, collapse_runs])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [(1, "x")]).limit(0)).count() == 0
