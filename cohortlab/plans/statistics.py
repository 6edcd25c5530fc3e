"""Cohort statistics: how active are subjects with and without the outcome?

Reads ``event_log`` and ``mortality``.  Subjects listed in ``mortality`` form
the 'dead' cohort, all others the 'alive' cohort.  The per-subject activity
table is computed once and every statistic is a small aggregate over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohorts as C
from cohortlab.session import job_dir
from cohortlab.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "event_log"), read_table(spark, tables_dir, "mortality")


def alive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of subjects never listed in the mortality table."""
    events, deaths = _inputs(spark, tables_dir)
    return C.cohort_without_outcome(events, deaths).select("patient_id", "event_id", "event_time")


def dead_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of subjects listed in the mortality table, each event once."""
    events, deaths = _inputs(spark, tables_dir)
    return C.cohort_with_outcome(events, deaths).select("patient_id", "event_id", "event_time")


def patient_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject: cohort, events, distinct dates, first and last date, record days."""
    return C.patient_activity(*_inputs(spark, tables_dir)).select(
        "patient_id", "cohort", "event_count", "encounter_count", "first_date", "last_date", "record_days")


def event_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.event_count_stats(C.patient_activity(*_inputs(spark, tables_dir)))


def encounter_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.encounter_count_stats(C.patient_activity(*_inputs(spark, tables_dir)))


def record_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.record_length_stats(C.patient_activity(*_inputs(spark, tables_dir)))


def code_frequency_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event and subject counts of every code in each cohort."""
    return C.code_frequency(*_inputs(spark, tables_dir))


def top_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent diagnosis, lab and drug codes per cohort."""
    return C.top_codes(C.code_frequency(*_inputs(spark, tables_dir)), k=5)


def _long_form(stats: DataFrame, metrics: dict[str, str]) -> DataFrame:
    parts = [stats.select("cohort", F.lit(metric).alias("metric"), F.col(column).cast("double").alias("value"))
             for metric, column in metrics.items()]
    return reduce(DataFrame.unionByName, parts)


def _lines(df: DataFrame, result: Column, columns: list[str]) -> DataFrame:
    return df.select(result.alias("result"), F.concat_ws(",", *[F.col(c).cast("string") for c in columns]).alias("line"))


def _write_results(events_stats: DataFrame, encounter_stats: DataFrame, record_stats: DataFrame, top: DataFrame,
                   out_dir: str) -> None:
    """Every result in its own folder ``result=<cohort>_<name>`` as headerless comma text, in one job."""
    stats = {"event_count": (events_stats, ["avg_events", "min_events", "max_events"]),
             "encounter_count": (encounter_stats, ["avg_encounters", "median_encounters", "min_encounters",
                                                   "max_encounters"]),
             "record_length": (record_stats, ["avg_days", "median_days", "min_days", "max_days"])}
    parts = [_lines(df, F.concat(F.col("cohort"), F.lit(f"_{name}")), cols).withColumn("rank", F.lit(0))
             for name, (df, cols) in stats.items()]
    ranked_top = top.select(F.concat("cohort", F.lit("_top_"), F.lower("domain")).alias("result"),
                            F.concat_ws(",", "event_id", F.col("event_count").cast("string")).alias("line"), "rank")
    lines = reduce(DataFrame.unionByName, parts + [ranked_top])
    lines.orderBy("result", "rank").select("result", "line").write.mode("overwrite").partitionBy("result").text(out_dir)


def cohort_statistics(events: DataFrame, outcomes: DataFrame, out_dir: str | None = None,
                      k: int = 5) -> tuple[DataFrame, DataFrame]:
    """The whole statistics job on DataFrames.

    Returns the statistics in long form (cohort, metric, value) and the top-k
    code lists.  With ``out_dir`` each of the six statistics results (three
    per cohort) and the six top-code lists is written to its own folder
    ``result=<cohort>_<name>`` as headerless comma text, in a single write
    job; reruns overwrite.
    """
    activity = C.patient_activity(events, outcomes).persist()
    events_stats = C.event_count_stats(activity)
    encounter_stats = C.encounter_count_stats(activity)
    record_stats = C.record_length_stats(activity)
    top = C.top_codes(C.code_frequency(events, outcomes), k=k)
    long = reduce(DataFrame.unionByName, [
        _long_form(events_stats, {"event_avg": "avg_events", "event_min": "min_events",
                                  "event_max": "max_events"}),
        _long_form(encounter_stats, {"encounter_avg": "avg_encounters",
                                     "encounter_median": "median_encounters",
                                     "encounter_min": "min_encounters",
                                     "encounter_max": "max_encounters"}),
        _long_form(record_stats, {"record_avg": "avg_days", "record_median": "median_days",
                                  "record_min": "min_days", "record_max": "max_days"}),
    ])
    if out_dir:
        _write_results(events_stats, encounter_stats, record_stats, top, out_dir)
    return long, top


def cohort_event_statistics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the statistics job, writing its result folders, and return the long-form statistics."""
    events, deaths = _inputs(spark, tables_dir)
    long, _ = cohort_statistics(events, deaths, out_dir or job_dir(spark, "cohort_statistics"))
    return long
