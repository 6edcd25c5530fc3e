"""Intake of delivered text files; all rows are made up for the tests."""

import json
import os

import pytest

from cohortlab.plans.intake import intake_files
from cohortlab.sources.tables import SCHEMAS
from cohortlab.sources.text import load_csv_table, read_csv_inferred, read_delimited, write_quoted

FILES = {
    "event_log": 'p1,DIAG1,"fever, ""high""",2010-01-02,1.0\np1,LAB1,,,2.0\np1,LAB1,x,2010-01-02,NaN\np1,LAB1,x\np2,LAB1,x,yesterday,1\n',
    "mortality": "p1,2011-01-01,1\np2,2011-01-01,\n",
    "med_orders": "member_id,order_date,drug_name\np1,2010-01-02T03:04:05Z, Café 10 mg \np1,2010/01/02,aspirin\np1\n",
    "lab_results": 'member_id,date_resulted,result_name,numeric_result\np1,2010-01-02T03:04:00Z,HbA1c,"1,250.0"\np1,,HbA1c,5\n'
                   "p1,,HbA1c,<5\np1,,Sodium,NaN\np1,,HbA1c,\n",
    "encounters": "encounter_id,member_id,encounter_datetime\ne1,p1,2010-01-02T03:04:05-05\ne2,p1,2010-01-02T25:04:05Z\ne3,p1,2010-01-02T03:04:05Z\n",
    "encounter_dx": "encounter_id,code\ne1,250.00\ne2,V77.1\ne3,\ne9,401.9\n",
    "code_filters/med": " CAFÉ 10 mg \ncafé 10 mg\naspirin\nAspirin\n",
    "code_filters/lab": "hba1c\nsodium\n",
    "code_filters/icd9": "v77.1\n401.9\n",
}
EXPECTED = {
    ("event_log", "ok"): 1, ("event_log", "no_time"): 1, ("event_log", "no_value"): 1, ("event_log", "malformed"): 2,
    ("mortality", "ok"): 1, ("mortality", "no_label"): 1,
    ("med_orders", "ok"): 1, ("med_orders", "no_time"): 1, ("med_orders", "malformed"): 1,
    ("lab_results", "ok"): 1, ("lab_results", "no_time"): 1, ("lab_results", "bad_result"): 2, ("lab_results", "no_result"): 1,
    ("encounters", "ok"): 1, ("encounters", "no_time"): 1, ("encounters", "no_diagnosis"): 1,
    ("encounter_dx", "ok"): 2, ("encounter_dx", "no_code"): 1, ("encounter_dx", "no_encounter"): 1,
    ("code_filters", "ok"): 5, ("code_filters", "unknown"): 3,
}


@pytest.fixture()
def delivery(scratch_dir):
    for name, text in FILES.items():
        os.makedirs(f"{scratch_dir}/{name}")
        with open(f"{scratch_dir}/{name}/part-0", "w", encoding="utf-8") as file:
            file.write(text)
    return scratch_dir


def test_every_row_gets_its_first_reason(spark, delivery):
    found = {(r.source, r.status): r.row_count for r in intake_files(spark, delivery, f"{delivery}/out").collect()}
    assert found == EXPECTED
    quarantine = spark.read.parquet(f"{delivery}/out/quarantine")
    held = {(r.source, r.status): r["count"] for r in quarantine.groupBy("source", "status").count().collect()}
    assert held == {key: n for key, n in EXPECTED.items() if key[1] != "ok"}
    late = quarantine.where("source = 'event_log' and status = 'malformed'").collect()
    assert {json.loads(r.row)["malformed_line"] for r in late} == {"p1,LAB1,x", "p2,LAB1,x,yesterday,1"}


def test_text_survives_the_files(spark, scratch_dir):
    texts = ['a, "b"', " outer ", "back\\slash", '"', "ünï\t", "#no comment", "'", None, "", "NaN"]
    rows = [("p", t, t, None, float(i)) for i, t in enumerate(texts)]
    events = spark.createDataFrame(rows, SCHEMAS["event_log"])
    write_quoted(events, f"{scratch_dir}/typed")
    write_quoted(events, f"{scratch_dir}/named", header=True)
    typed = read_delimited(spark, f"{scratch_dir}/typed", SCHEMAS["event_log"], quoted=True, malformed="line").orderBy("value").collect()
    assert [(r.event_id, r.event_description, r.line) for r in typed] == [(t or None, t or None, None) for t in texts]
    named = load_csv_table(spark, f"{scratch_dir}/named", "named_events")
    assert {r.event_id for r in named.collect()} == {t or None for t in texts} and spark.table("named_events").columns == events.columns


def test_readers_drop_or_infer(spark, delivery):
    assert load_csv_table(spark, f"{delivery}/med_orders").count() == 2 == spark.table("med_orders").count()
    codes = read_csv_inferred(spark, f"{delivery}/encounter_dx", ["code"])
    assert dict(codes.dtypes) == {"code": "string"}
    unquoted = read_delimited(spark, f"{delivery}/mortality", SCHEMAS["mortality"])
    assert [(r.patient_id, r.label) for r in unquoted.collect()] == [("p1", 1), ("p2", None)]
