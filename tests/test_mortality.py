import datetime as d

import pytest

from cohortlab.operators.features import align_to_index_date
from cohortlab.plans import mortality as M

QUERIES = ["index_dates", "aligned_events", "windowed_events", "event_feature_counts", "feature_vocabulary",
           "indexed_feature_counts", "normalized_features", "subject_labels", "patient_samples",
           "train_test_split", "parse_svmlight_samples", "mortality_feature_etl"]


@pytest.fixture()
def worked(spark):
    events = spark.createDataFrame(
        [("1", "DIAG1", d.date(2020, 1, 1), 1.0), ("1", "DIAG1", d.date(2020, 3, 1), 1.0),
         ("1", "LAB1", d.date(2020, 3, 1), 5.5), ("1", "LAB1", d.date(2020, 4, 1), None),
         ("2", "DIAG1", d.date(2020, 5, 31), 1.0), ("2", "DRUG1", d.date(2020, 6, 1), 1.0),
         ("2", "DRUG1", d.date(2014, 12, 9), 1.0), ("2", "LAB1", d.date(2014, 12, 8), 7.0)],
        "patient_id string, event_id string, event_time date, value double")
    deaths = spark.createDataFrame([("2", d.date(2020, 6, 30), 1)], "patient_id string, death_date date, label int")
    return M.MortalityFeatures(events, deaths)


def test_worked_alignment_and_window(worked):
    got = sorted((r.patient_id, r.event_id, r.time_difference) for r in worked.aligned.collect())
    assert got == [("1", "DIAG1", 31), ("1", "DIAG1", 91), ("1", "LAB1", 0), ("1", "LAB1", 31),
                   ("2", "DIAG1", 0), ("2", "DRUG1", -1), ("2", "DRUG1", 2000), ("2", "LAB1", 2001)]
    kept = sorted((r.patient_id, r.time_difference) for r in worked.windowed.collect())
    assert kept == [("1", 31), ("1", 31), ("1", 91), ("2", 0), ("2", 2000)]


def test_worked_samples(worked):
    vocab = {r.event_id: r.idx for r in worked.vocabulary.collect()}
    assert vocab == {"DIAG1": 0, "DRUG1": 1, "LAB1": 2}
    lines = {r.patient_id: r.line for r in worked.samples.collect()}
    assert lines == {"1": "0 0:1.000000 2:1.000000", "2": "1 0:0.500000 1:1.000000"}


def test_svmlight_round_trip_keeps_index_zero(spark, scratch_dir):
    from cohortlab.sources.text import read_svmlight, write_svmlight
    samples = spark.createDataFrame([(1, [1, 3], [1.0, 0.8]), (0, [1], [0.5]), (1, [0, 3], [1.0, 1.0])],
                                    "label int, indices array<int>, values array<double>")
    write_svmlight(samples, f"{scratch_dir}/s")
    got = sorted((r.label, tuple(r.indices), tuple(r.values)) for r in read_svmlight(spark, f"{scratch_dir}/s").collect())
    assert got == [(0, (1,), (0.5,)), (1, (0, 3), (1.0, 1.0)), (1, (1, 3), (1.0, 0.8))]
    text = sorted(r.value for r in spark.read.text(f"{scratch_dir}/s").collect())
    assert text == ["0 1:0.500000", "1 0:1.000000 3:1.000000", "1 1:1.000000 3:0.800000"]


def test_split_does_not_depend_on_partitioning(spark):
    from cohortlab.operators.features import train_test_split
    ids = spark.range(500).selectExpr("cast(id as string) as patient_id")
    a = {r.patient_id: r.split for r in train_test_split(ids.repartition(7)).collect()}
    b = {r.patient_id: r.split for r in train_test_split(ids.coalesce(1)).collect()}
    assert a == b and 0.1 < sum(v == "test" for v in a.values()) / 500 < 0.3


def test_global_index_is_dense_and_ordered(spark):
    from cohortlab.operators.indexing import global_index
    df = spark.range(1000).selectExpr("cast(id * 7919 % 1000 as string) as code").repartition(5)
    rows = global_index(df, ["code"]).collect()
    got = sorted((r.idx, r.code) for r in rows)
    assert [i for i, _ in got] == list(range(1000))
    assert [c for _, c in got] == sorted(c for _, c in got)


def test_outcome_label_rules(spark):
    events = spark.createDataFrame(
        [("a", "DIAG1", d.date(2020, 1, 10), 1.0), ("a", "DIAG1", None, 1.0),
         ("b", "DIAG1", d.date(2020, 1, 10), 1.0), ("c", "DIAG1", d.date(2020, 1, 10), 1.0)],
        "patient_id string, event_id string, event_time date, value double")
    deaths = spark.createDataFrame(
        [("a", d.date(2020, 3, 1), 1), ("a", d.date(2020, 2, 1), 1), ("a", d.date(2020, 2, 1), 1),
         ("b", d.date(2020, 3, 1), 0), ("c", d.date(2020, 3, 1), None)],
        "patient_id string, death_date date, label int")
    got = {r.patient_id: (r.label, r.death_date, r.index_date)
           for r in M.MortalityFeatures(events, deaths).index_dates.collect()}
    assert got["a"] == (1, d.date(2020, 2, 1), d.date(2020, 1, 2))
    assert got["b"] == (0, None, d.date(2020, 1, 10)) and got["c"] == (0, None, d.date(2020, 1, 10))
    aligned = M.MortalityFeatures(events, deaths).aligned.collect()
    assert len(aligned) == 4 and sum(r.time_difference is None for r in aligned) == 1


def test_events_are_not_sorted_to_be_aligned(spark, worked):
    index = spark.createDataFrame(worked.index_dates.collect(), worked.index_dates.schema)
    plan = align_to_index_date(worked.events, index)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_feature_job_returns_stored_samples(spark, worked, scratch_dir):
    plan = M.mortality_feature_job(worked, scratch_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
