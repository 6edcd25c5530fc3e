"""Stored state and results: reruns replace them, and a broken model store is an error."""

import os

import pytest
from cohortlab.plans import statistics
from cohortlab.session import job_dir
from cohortlab.streaming.online_kmeans import _state


def test_rerun_replaces_the_statistics_results(spark, sf0001):
    for _ in range(2):
        statistics.cohort_event_statistics(spark, sf0001)
    folders = [f for f in os.listdir(job_dir(spark, "cohort_statistics")) if f.startswith("result=")]
    assert len(folders) == 12
    text = spark.read.text(job_dir(spark, "cohort_statistics") + "/result=dead_event_count").collect()
    assert len(text) == 1 and len(text[0][0].split(",")) == 3


def test_missing_model_store_is_a_new_start_but_a_broken_one_is_an_error(spark, scratch_dir):
    assert _state(spark, f"{scratch_dir}/none") is None
    os.makedirs(f"{scratch_dir}/broken/models")
    with open(f"{scratch_dir}/broken/models/part-0.parquet", "w") as file:
        file.write("not a parquet file")
    with pytest.raises(Exception):
        _state(spark, f"{scratch_dir}/broken")
