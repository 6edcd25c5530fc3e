import datetime as d

import pytest

from cohortlab.operators import sequences as SQ
from cohortlab.plans import visits as V

QUERIES = ["icd9_category_vocabulary", "visit_sequences", "visit_multi_hot", "padded_visit_batches",
           "visit_sequence_etl", "diagnosis_comorbidity"]


def test_worked_sequences(spark):
    dx = spark.createDataFrame(
        [(1, 1, "4019"), (2, 1, "E8798"), (3, 3, "V3001"), (4, 1, "4011"), (5, 1, None), (6, 2, "99999")],
        "row_id long, hadm_id long, icd9_code string")
    vocab = SQ.first_seen_vocabulary(dx.where("hadm_id != 2"), "icd9_code", "row_id")
    assert {r.category: r.idx for r in vocab.collect()} == {"401": 0, "E879": 1, "V30": 2}
    adm = spark.createDataFrame(
        [(1, 7, d.datetime(2020, 1, 1)), (2, 7, d.datetime(2020, 2, 1)), (3, 7, d.datetime(2020, 3, 1)),
         (4, 8, d.datetime(2020, 1, 1))], "hadm_id long, subject_id long, admittime timestamp")
    seqs = SQ.visit_sequences(adm, SQ.visit_codes(dx, vocab))
    got = {r.subject_id: r.visits for r in seqs.collect()}
    assert got == {7: [[0, 1, 0], [], [2]], 8: [[]]}
    hot = {(r.subject_id, r.visit_index): r.codes for r in SQ.multi_hot(seqs, 3).collect()}
    assert hot[(7, 0)] == [0, 1] and hot[(7, 1)] == [] and hot[(7, 2)] == [2]
    padded = {r.subject_id: r for r in SQ.pad_sequences(seqs.selectExpr("*", "'train' as split")).collect()}
    assert padded[8].length == 1 and padded[8].padded_visits == [[], [], []] and padded[7].rank == 1


def test_order_does_not_depend_on_partitioning(spark, sf001):
    a = {r.subject_id: r.visits for r in V.visit_sequences(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.subject_id: r.visits for r in V.visit_sequences(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_sequence_scoring_laws(spark, sf001):
    out = V.mortality_sequence_scoring(spark, sf001).collect()
    test_ids = {r.subject_id for r in spark.read.parquet(f"{sf001}/icu_mortality.parquet").where("split = 'test'").collect()}
    assert {r.SUBJECT_ID for r in out} == test_ids
    assert all(0.0 <= r.MORTALITY <= 1.0 for r in out)


def test_comorbidity_of_repeats_ties_and_nulls(spark):
    rows = [(1, "b", 1), (1, "b", 3), (1, "a", 2), (2, "a", 5), (2, "b", 5), (2, "b", 5), (3, "a", 1), (3, None, 1), (4, "c", 1)]
    table = spark.createDataFrame(rows, "subject_id long, category string, time int")
    assert [tuple(r) for r in SQ.comorbidity(table).collect()] == [("a", "b", 2, 0, 1, 2 / 3)]
    assert SQ.comorbidity(table.limit(0)).count() == 0
