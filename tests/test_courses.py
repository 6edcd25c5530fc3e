from collections import defaultdict
from datetime import date, datetime
from statistics import median

import pytest

from cohortlab.operators.courses import survival_curve, treatment_turns
from cohortlab.operators.phenotype import TYPE1_MED, TYPE2_MED
from cohortlab.plans import phenotyping as P


def test_survival_equals_counting_by_hand(spark, sf001, scratch_dir):
    got = {(r.label, r.day): tuple(r)[2:] for r in P.phenotype_survival(spark, sf001, scratch_dir).collect()}
    dates, death = defaultdict(list), {}
    for r in P.load_clinical_records(spark, sf001).where("ts is not null").select("patient_id", "ts").collect():
        dates[r.patient_id].append(r.ts.date())
    for r in spark.read.parquet(f"{sf001}/mortality.parquet").where("label = 1").collect():
        death[r.patient_id] = min(r.death_date, death.get(r.patient_id, r.death_date))
    people = defaultdict(list)
    for r in P.t2dm_phenotype(spark, sf001).collect():
        if seen := dates.get(r.patient_id):
            days = (death.get(r.patient_id, max(seen)) - min(seen)).days
            if days >= 0:
                people[r.label].append((days, r.patient_id in death))
    want = {}
    for label, group in people.items():
        left = 1.0
        for day in sorted({d for d, dead in group if dead}):
            at_risk, deaths = sum(d >= day for d, _ in group), sum(dead and d == day for d, dead in group)
            left *= 1 - deaths / at_risk
            want[label, day] = (at_risk, deaths, pytest.approx(left, abs=1e-12))
    assert want and got == want


def test_survival_of_odd_subjects(spark):
    labels = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("d", 1), ("e", 1)], "patient_id string, label int")
    days = [("a", 1), ("a", 9), ("b", 1), ("b", 3), ("c", 5), ("d", None)]
    records = spark.createDataFrame([(p, d and datetime(2020, 1, d, 12)) for p, d in days], "patient_id string, ts timestamp")
    deaths = spark.createDataFrame([("a", date(2020, 1, 4), 1), ("a", date(2020, 1, 3), 1), ("b", date(2020, 1, 2), 0),
                                    ("c", date(2020, 1, 1), 1), ("d", date(2020, 1, 1), 1)], "patient_id string, death_date date, label int")
    assert [tuple(r) for r in survival_curve(labels, records, deaths).collect()] == [(1, 2, 2, 1, 0.5)]
    assert survival_curve(labels, records.limit(0), deaths).count() == 0


def _turns_by_hand(cases, orders):
    first = {}
    for person, drug, ts in orders:
        if ts is not None:
            first[person, drug] = min(ts, first.get((person, drug), ts))
    counts, gaps = defaultdict(int), defaultdict(list)
    for case in cases:
        taken = sorted((ts, drug) for (person, drug), ts in first.items() if person == case)
        names = ["start", *(drug for _, drug in taken), "end"]
        for step, turn in enumerate(zip(names, names[1:])):
            counts[step, *turn] += 1
            if 0 < step < len(taken):
                gaps[step, *turn].append((taken[step][0] - taken[step - 1][0]).total_seconds() / 86400)
    return {k: (n, pytest.approx(median(gaps[k])) if k in gaps else None) for k, n in counts.items()}


def test_pathways_equal_counting_by_hand(spark, sf001, scratch_dir):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in P.treatment_pathways(spark, sf001, scratch_dir).collect()}
    cases = [r.patient_id for r in P.phenotype_cases(spark, sf001).collect()]
    orders = P.load_clinical_records(spark, sf001).where("domain = 'med'").select("patient_id", "code", "ts").collect()
    want = _turns_by_hand(cases, [r for r in orders if r.code in TYPE1_MED + TYPE2_MED])
    assert want and got == want
    assert sum(n for (step, _, _), (n, _) in got.items() if step == 0) == len(cases)


def test_pathways_of_odd_orders(spark):
    orders = [("a", "y", datetime(2020, 1, 1)), ("a", "x", datetime(2020, 1, 1)), ("a", "x", datetime(2020, 1, 9)), ("a", "z", None),
              ("b", "x", datetime(2020, 1, 1)), ("b", "y", datetime(2020, 1, 2, 12)), ("d", "x", datetime(2020, 1, 1)), ("a", None, None)]
    table = spark.createDataFrame(orders, "patient_id string, code string, ts timestamp")
    cases = spark.createDataFrame([("a",), ("b",), ("c",)], "patient_id string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in treatment_turns(cases, table, ["x", "y", "z"]).collect()}
    assert got == _turns_by_hand("abc", orders[:-1]) and got[1, "x", "y"] == (2, 0.75) and got[0, "start", "end"] == (1, None)
