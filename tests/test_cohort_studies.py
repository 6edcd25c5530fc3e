from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortlab.functions.scalar import icd9_chapter
from cohortlab.plans import phenotyping as P
from cohortlab.plans import visits as V


def test_flow_adds_up_to_the_phenotype_labels(spark, sf0001):
    rows = P.phenotype_cohort_flow(spark, sf0001).collect()
    n = {r.step: r.patients for r in rows}
    assert sorted(n) == list(range(1, 12))
    assert n[4] + n[5] == n[3] and n[6] + n[7] == n[5] and n[4] + n[6] + n[8] + n[10] + n[11] == n[1]
    found = Counter((r.label, r.path) for r in P.t2dm_phenotype(spark, sf0001).collect())
    assert (n[4], n[6], n[8], n[10], n[11]) == tuple(found[k] for k in [(1, "a"), (1, "b"), (1, "c"), (2, None), (3, None)])


def test_matching_pairs_cases_and_controls_in_order(spark, sf0001):
    people = {r.subject_id: (r.sex, int(r.dob[:4])) for r in spark.read.parquet(
        f"{sf0001}/patients.parquet").collect() if r.sex and r.dob[:4].isdigit()}
    groups = defaultdict(lambda: ([], []))
    for r in sorted(P.t2dm_phenotype(spark, sf0001).collect()):
        if r.label < 3 and r.patient_id in people:
            groups[people[r.patient_id]][r.label - 1].append(r.patient_id)
    want = {(a, b, *key) for key, sides in groups.items() for a, b in zip(*sides)}
    got = [tuple(r) for r in P.case_control_matching(spark, sf0001).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_study_counts_discordant_pairs(spark, sf0001, scratch_dir):
    found = {(r.domain, r.code): tuple(r)[2:] for r in P.matched_case_control_study(spark, sf0001, scratch_dir).collect()}
    held = defaultdict(set)
    for r in P.load_clinical_records(spark, sf0001).select("patient_id", "domain", "code").distinct().collect():
        held[r.patient_id].add((r.domain, r.code))
    pairs = [(r.case_id, r.control_id) for r in spark.read.parquet(f"{scratch_dir}/pairs").collect()]
    want = {}
    for code in set().union(*(held[i] for pair in pairs for i in pair)):
        sides = Counter((code in held[a], code in held[b]) for a, b in pairs)
        case, control = sides[True, False], sides[False, True]
        want[code] = (sides[True, True], case, control, case / control if control else None)
    assert want and found == want
    unmatched = {r[0] for r in spark.read.parquet(f"{scratch_dir}/unmatched_cases").collect()}
    cases = {r.patient_id for r in spark.read.parquet(f"{scratch_dir}/labels").where("label = 1").collect()}
    assert unmatched == cases - {a for a, _ in pairs}


def test_saved_sequences_are_scored_one_by_one(spark, sf0001, scratch_dir):
    got = {r.subject_id: r for r in V.saved_sequence_scoring(spark, sf0001, scratch_dir).collect()}
    test = V.labelled_sequences(spark, sf0001).where("split = 'test'").collect()
    assert test and set(got) == {r.subject_id for r in test}
    for r in test:
        h = 0.0
        for visit in r.visits:
            h = np.tanh(0.5 * h + sum(((37 * c) % 129 - 64) / 64 for c in set(visit)))
        row = got[r.subject_id]
        assert row.length == len(r.visits) and row.logits == pytest.approx([-h, h])
        assert row.predicted == int(h > 0) and row.probability == pytest.approx(1 / (1 + np.exp(-2 * h)))
    written = spark.read.option("header", "true").csv(f"{scratch_dir}/predictions")
    assert written.columns == ["SUBJECT_ID", "MORTALITY"] and written.count() == len(test)


def test_chapters_and_a_grouping_of_the_caller(spark, sf0001):
    codes = spark.createDataFrame([("0389",), ("E8798",), ("V3001",), ("99999",), ("000",), ("4x",), ("",), (None,)], "c string")
    assert [r[0] for r in codes.select(icd9_chapter("c")).collect()] == ["001-139", "E", "V", "800-999", None, None, None, None]
    died = {r.subject_id: r.mortality for r in spark.read.parquet(f"{sf0001}/icu_mortality.parquet").collect()}
    members = defaultdict(set)
    for r in spark.read.parquet(f"{sf0001}/diagnoses_icd.parquet").collect():
        if r.icd9_code and r.subject_id in died:
            members[r.icd9_code[0]].add(r.subject_id)
    got = {r.chapter: (r.subjects, r.deaths) for r in V.icd9_chapter_mortality(
        spark, sf0001, lambda code: code.substr(1, 1)).collect()}
    assert got == {k: (len(v), sum(died[s] == 1 for s in v)) for k, v in members.items()}
