import datetime as d

import pytest

from cohortlab.operators import phenotype as PH
from cohortlab.plans import phenotyping as P

QUERIES = ["load_clinical_records", "load_code_filters", "patient_universe", "abnormal_lab_flags",
           "first_medication_dates", "phenotype_cases", "phenotype_controls", "t2dm_phenotype", "phenotype_counts",
           "diagnostic_features", "medication_features", "lab_features", "filtered_features",
           "diabetes_phenotyping", "patient_feature_vectors", "filtered_feature_vectors"]


def _records(spark, rows):
    return spark.createDataFrame(rows, "patient_id string, domain string, code string, ts timestamp, value double")


def test_truth_table(spark):
    def day(n):
        return d.datetime(2020, 1, n)

    rows = [("a", "dx", "250.00", day(1), None),
            ("b", "dx", "250.00", day(1), None), ("b", "med", "lantus", day(1), None),
            ("c", "dx", "250.00", day(1), None), ("c", "med", "metformin", day(1), None), ("c", "med", "lantus", day(2), None),
            ("d", "dx", "250.00", day(1), None), ("d", "med", "metformin", day(1), None), ("d", "med", "lantus", day(1), None),
            ("e", "dx", "250.00", day(1), None), ("e", "dx", "250.01", day(1), None),
            ("f", "lab", "glucose", day(1), 110.0),
            ("g", "lab", "fasting glucose", day(1), 110.0),
            ("h", "lab", "glucose", day(1), 90.0), ("h", "lab", "glucose", day(1), 200.0),
            ("i", "lab", "glucose", day(1), 90.0), ("i", "lab", "hba1c", day(1), 9.0),
            ("j", "dx", "790.21", day(1), None), ("j", "lab", "glucose", day(1), 90.0),
            ("k", "dx", "250.30", day(1), None), ("k", "lab", "glucose", day(1), 90.0),
            ("l", "med", "metformin", day(1), None)]
    recs = _records(spark, rows)
    got = {r.patient_id: (r.label, r.path) for r in PH.phenotype(recs).collect()}
    assert got == {"a": (1, "a"), "b": (1, "b"), "c": (1, "c"), "d": (3, None), "e": (3, None), "f": (2, None),
                   "g": (3, None), "h": (2, None), "i": (2, None), "j": (3, None), "k": (3, None), "l": (3, None)}
    strict = {r.patient_id: r.label for r in PH.phenotype(recs, strict_controls=True).collect()}
    assert strict["h"] == 3 and strict["f"] == 2


def test_timestamp_parsing_rejects_bad_text(spark):
    from cohortlab.functions.scalar import parse_iso_timestamp
    texts = ["2011-04-05T10:00:00Z", "2011-04-05T10:00:00-05", "2011-04-05T10:00:00-0500", "2011-04-05T10:00:00-05:00",
             "2011/04/05", "04/05/2011", "2011-04-05T25:00:00Z", "", None, "2011-04-05 10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_iso_timestamp("t").alias("ts")).collect()]
    assert got[0] == d.datetime(2011, 4, 5, 10) and got[1] == got[2] == got[3] == d.datetime(2011, 4, 5, 15)
    assert got[4:] == [None] * 6


def test_lab_values_drop_empty_nan_and_text(spark):
    from cohortlab.operators.records import lab_records
    labs = spark.createDataFrame([("1", "2011-01-01T00:00:00Z", "Glucose", v) for v in
                                  ["1,250.0", "", None, "NaN", "<0.5", "see note", "7"]],
                                 "member_id string, date_resulted string, result_name string, numeric_result string")
    assert sorted(r.value for r in lab_records(labs).collect()) == [7.0, 1250.0]


def test_allow_lists_fold_case_but_keep_spaces(spark):
    features = spark.createDataFrame(
        [("1", "dx", "V77.1", 1.0), ("1", "lab", "Glucose", 5.0), ("1", "lab", " glucose", 4.0),
         ("1", "med", "LANTUS ", 1.0)], "patient_id string, domain string, code string, value double")
    filters = spark.createDataFrame([("icd9", "v77.1"), ("lab", "glucose"), ("med", "lantus")],
                                    "list_name string, entry string")
    got = sorted((r.domain, r.code) for r in P.restrict_to_allow_lists(features, filters).collect())
    assert got == [("dx", "V77.1"), ("lab", "Glucose")]


def test_first_drug_times_compare_strictly(spark):
    t = d.datetime(2020, 1, 1, 8)
    recs = _records(spark, [("x", "dx", "250.00", t, None), ("x", "med", "metformin", None, None),
                            ("x", "med", "lantus", t, None)])
    assert PH.phenotype(recs).first().label == 3
