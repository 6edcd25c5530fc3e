"""The corpus pipeline on a small table; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def texts():
    """Eighty texts of 90 words, half of them in each of two invented languages."""
    rng = random.Random(11)
    letters = {"aa": "abcdefgh", "bb": "mnopqrst"}
    words = {lang: ["".join(rng.choices(own, k=rng.randint(3, 7))) for _ in range(400)] for lang, own in letters.items()}
    return [(lang, " ".join(rng.choices(words[lang], k=90))) for lang in ("aa", "bb") for _ in range(40)]


def test_rows_with_one_id_share_the_decision_on_copies(spark, texts):
    a, b, c = (text for _, text in texts[:3])
    rows = [(1, a), (2, a + " more"), (3, b), (3, b), (4, c), (4, a.upper()), (5, None), (5, ""), (None, c)]
    docs = spark.createDataFrame([(i, t, "aa", "s") for i, t in rows], COLUMNS)
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted([(1, a), (3, b), (3, b), (5, ""), (5, "")])


def test_documents_reach_the_mix_or_leave_for_a_reason(spark, texts, scratch_dir):
    rows = [(i, text, lang, "s") for i, (lang, text) in enumerate(texts)]
    copies = [(100 + i, text + " more", lang, "s") for i, text, lang, _ in rows[:20]]
    rejected = [(200, None, "aa", "s"), (201, "12 34 " * 40, "aa", "s"), (202, "abc fed", "aa", "s"), (203, "", None, None)]
    spark.createDataFrame(rows + copies + rejected, COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(found) == set(range(80)) and min(found.values()) >= 90
