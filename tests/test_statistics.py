import pytest

from cohortlab.plans import statistics as S
from tests.compare import assert_matches_sql

QUERIES = ["alive_events", "dead_events", "patient_activity_summary", "event_count_stats",
           "encounter_count_stats", "record_length_stats", "code_frequency_by_cohort", "top_codes",
           "cohort_event_statistics"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(S, name)(spark, sf001), sf001, name)


def test_worked_example(spark):
    import datetime as d
    events = spark.createDataFrame(
        [("1", "DIAG1", d.date(2020, 1, 1), 1.0), ("1", "DIAG1", d.date(2020, 3, 1), 1.0),
         ("1", "LAB1", d.date(2020, 3, 1), 5.5), ("1", "LAB1", d.date(2020, 4, 1), None),
         ("2", "DIAG1", d.date(2020, 5, 31), 1.0), ("2", "DRUG1", d.date(2020, 6, 1), 1.0),
         ("2", "DRUG1", d.date(2014, 12, 9), 1.0), ("2", "LAB1", d.date(2014, 12, 8), 7.0)],
        "patient_id string, event_id string, event_time date, value double")
    deaths = spark.createDataFrame([("2", d.date(2020, 6, 30), 1)],
                                   "patient_id string, death_date date, label int")
    from cohortlab.operators.cohorts import patient_activity
    got = {r.patient_id: (r.cohort, r.event_count, r.encounter_count, r.record_days)
           for r in patient_activity(events, deaths).collect()}
    assert got == {"1": ("alive", 4, 3, 91), "2": ("dead", 4, 4, 2002)}


def test_null_outcome_id_does_not_empty_alive_cohort(spark):
    from cohortlab.operators.cohorts import cohort_without_outcome
    events = spark.createDataFrame([("1", "DIAG1"), ("2", "DIAG2")], "patient_id string, event_id string")
    deaths = spark.createDataFrame([("2",), (None,)], "patient_id string")
    assert [r.patient_id for r in cohort_without_outcome(events, deaths).collect()] == ["1"]


def test_exact_median_even_count(spark):
    from cohortlab.operators.indexing import exact_median
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 10), ("b", 5)], "g string, v int")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    assert got == {"a": 2.5, "b": 5.0}


def test_job_writes_one_folder_per_result(spark, sf0001, scratch_dir):
    import os
    S.cohort_event_statistics(spark, sf0001, out_dir=f"{scratch_dir}/stats")
    folders = sorted(f for f in os.listdir(f"{scratch_dir}/stats") if f.startswith("result="))
    assert len(folders) == 12 and "result=dead_event_count" in folders and "result=alive_top_lab" in folders
    lines = spark.read.text(f"{scratch_dir}/stats/result=alive_top_diag").collect()
    assert 1 <= len(lines) <= 5 and all(len(r.value.split(",")) == 2 for r in lines)
