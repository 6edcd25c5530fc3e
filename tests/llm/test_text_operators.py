"""Text operators against brute force, exact round trips and held-out accuracy; all texts are made up for the tests."""

import os
import random
import re
import textwrap
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import queries, shingle_join
from cohortlab.llm.language_parsing import identify_languages, train_languages
from cohortlab.llm.licence_scan import TEMPLATES, scan_licences
from cohortlab.llm.piece_tokens import token_ids
from cohortlab.llm.quality_outliers import reject_outliers
from cohortlab.llm.shingle_join import link_texts, overlap_bound, parity_bitmap, shingle_sets
from cohortlab.llm.source_mixing import mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "é ñ\x0b\x0cß", "a b a b a b a", "▁ marked▁text  with   runs ", "x\ny\nx\n\nx\n", "½ 12 #$%",
       "word " * 3000]


def documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", "en"), f"s{i % 3}" if i % 5 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id long")


@pytest.fixture(scope="module")
def mixed_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 8, 40, 90]))) for _ in range(60)]
    for t in texts[:40]:
        own = t.split()
        for changes in (0, 1, 2, 3):
            copy = own[:]
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper() if changes == 0 else " ".join(copy))
    return texts + ODD


def test_components_match_all_pairs(spark, mixed_texts):
    sets = []
    for t in mixed_texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in range(len(sets)):
        before = root[:]
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_texts(documents(spark, mixed_texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("last, end, common", [(300, 420, 196), (500, 650, 396)])
def test_bitmap_bound_is_never_below_the_overlap(last, end, common):
    a, b = shingle_sets([" ".join(f"w{i}" for i in range(last)), " ".join(f"w{i}" for i in range(100, end))])
    assert len(set(a.tolist()) & set(b.tolist())) == common
    assert common <= overlap_bound(len(a), parity_bitmap(a), len(b), parity_bitmap(b)) < len(a)


def test_quality_counts_and_outliers(spark):
    rng = random.Random(5)
    clean = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(80)) for _ in range(90)]
    junk = [" ".join(w + "$$$" for w in t.split()) for t in clean[:5]]
    rows = {r.doc_id: r for r in reject_outliers(documents(spark, clean + junk + ODD)).collect()}
    assert all(rows[i].kept for i in range(90)) and not any(rows[i].kept for i in range(90, 95 + len(ODD)))
    repeated = rows[95 + ODD.index("a b a b a b a")]
    assert (repeated.n_words, repeated.n_repeat_words) == (7, 7)
    assert rows[95 + ODD.index("x\ny\nx\n\nx\n")].n_dup_lines == 2
    assert rows[95].n_words == 0 and rows[95].base_failed


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs.where(kept_out), train_languages(docs.where(~kept_out))).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_or_model(spark):
    docs = documents(spark, ODD)
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, train_languages(docs)).collect()}
    assert {i for i, name in found.items() if name == "und"} == {0, 1, 2, ODD.index("½ 12 #$%")}
    assert train_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


def test_ids_equal_those_of_whole_texts(spark, mixed_texts):
    from sentencepiece import SentencePieceProcessor
    pieces = SentencePieceProcessor(model_file=queries.piece_model())
    texts = mixed_texts + ["  two  spaces\n\nlines ", " ", "▁", "日本語 text", "<s> </s>", "tab\there"]
    for row in token_ids(documents(spark, texts), queries.piece_model()).collect():
        ids = pieces.encode(texts[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, pieces.decode(ids)), texts[row.doc_id]


def test_licence_notices(spark):
    texts = ["Some text.\nReleased under the  MIT license\nmore", "all rights reserved", "nothing of the kind here"] + ODD
    found = {(r.doc_id, r.licence, r.score) for r in scan_licences(documents(spark, texts)).collect()}
    assert found == {(0, "MIT notice", 1.0), (1, "All rights reserved", 1.0)}


def wrapped_comment(text):
    return "\n".join(f" * {line}" for line in textwrap.wrap(" ".join(text.split()), 60))


#: Made up for the tests.
CODE = "\n".join(f"int value_{i} = compute(the_{i}, of_{i});" for i in range(2000))


def test_licences_wrapped_over_lines_of_longer_documents(spark):
    names = ["MIT", "ISC", "BSD-2-Clause", "Apache-2.0 header", "GPL-3.0 header"]
    texts = [f"/* Copyright Ann\n{wrapped_comment(TEMPLATES[n])}\n */\n{CODE}" for n in names]
    texts += ["\n".join(f"Part {i}\n{wrapped_comment(TEMPLATES['MIT'])}" for i in range(3)), f"{CODE} of the software and the license, of the software"]
    found = {(r.doc_id, r.licence): (r.score, r.n_passages) for r in scan_licences(documents(spark, texts)).collect()}
    assert all(found[i, n][0] > 0.97 and found[i, n][1] == 1 for i, n in enumerate(names))
    assert found[len(names), "MIT"][1] == 3 and not any(i == len(names) + 1 for i, _ in found)


def test_published_licence_texts(spark):
    names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "CC-BY-4.0"]
    ends = {"MIT": "dealings in the software", "ISC": "performance of this software", "BSD-2-Clause": "possibility of such damage"}
    assert all(" ".join(TEMPLATES[n].lower().split()).rstrip(".").endswith(end) for n, end in ends.items())
    found = {(r.doc_id, r.licence): r.score for r in scan_licences(documents(spark, [wrapped_comment(TEMPLATES[n]) for n in names])).collect()}
    assert all(found[i, n] > 0.99 for i, n in enumerate(names))


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (i % 50 + 1), "a" if i % 3 else "b") for i in range(900)] + [(900 + i, t, None) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(mix_sources(docs, block_words=8, shard_docs=100).collect()) for _ in range(2))
    assert first == again and len(first) == len(rows)
    total = sum(r["size"] for r in first)
    targets = {r.source_size: r.target for r in first}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6
    for size, target in targets.items():
        assert target <= 2 * size + 1e-6
        assert abs(sum(r.taken for r in first if r.source_size == size) - target) <= 100
    assert all(0 <= r.taken <= 2 * r["size"] for r in first)


@pytest.mark.parametrize("operator", [link_texts, reject_outliers, mix_sources, scan_licences])
def test_empty_table(spark, operator):
    assert operator(documents(spark, ["x"]).limit(0)).count() == 0


def test_tokenizer_folder_is_set():
    assert os.path.exists(queries.piece_model())


def test_shingles_of_many_texts_are_hashed_in_bounded_memory():
    # Made-up text of 8 MB, in documents of 100 KB.
    batch = pd.DataFrame({"id": range(80), "text": ["word " * 20_000] * 80})
    tracemalloc.start()
    try:
        sizes = [len(s) for _, sets in shingle_join._slices(batch) for s in sets]
        assert sizes == [1] * 80 and tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()


def test_shingles_that_occur_more_than_twice():
    found, n = shingle_join.often(np.array([5, 1, 5, 2, 5, 1, 9, 9, 9, 9], dtype=np.uint64))
    assert found.tolist() == [5, 9] and n.tolist() == [3, 4]
