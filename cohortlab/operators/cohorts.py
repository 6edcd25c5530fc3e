"""Cohort split by outcome and the activity statistics of each cohort.

A subject listed in the outcome table at all (any label, any date) belongs
to the 'dead' cohort; every other subject of the event log is 'alive'.  The
split is a semi or anti join on the distinct listed ids, so a subject listed
twice never multiplies events, and a null id in the outcome table cannot
empty the alive cohort the way ``NOT IN`` would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.indexing import exact_median

DOMAIN_PREFIXES = ("DIAG", "LAB", "DRUG")


def listed_ids(outcomes: DataFrame, id_col: str = "patient_id") -> DataFrame:
    """Distinct non-null subject ids of the outcome table."""
    return outcomes.select(id_col).where(F.col(id_col).isNotNull()).distinct()


def cohort_with_outcome(events: DataFrame, outcomes: DataFrame, id_col: str = "patient_id") -> DataFrame:
    """Events of subjects listed in the outcome table (semi join)."""
    return events.join(listed_ids(outcomes, id_col), id_col, "left_semi")


def cohort_without_outcome(events: DataFrame, outcomes: DataFrame, id_col: str = "patient_id") -> DataFrame:
    """Events of subjects never listed in the outcome table (anti join)."""
    return events.join(listed_ids(outcomes, id_col), id_col, "left_anti")


def tag_cohort(events: DataFrame, outcomes: DataFrame, id_col: str = "patient_id") -> DataFrame:
    """Add ``cohort`` = 'dead' or 'alive' to every event."""
    listed = listed_ids(outcomes, id_col).withColumn("_listed", F.lit(True))
    return (events.join(listed, id_col, "left")
            .withColumn("cohort", F.when(F.col("_listed"), F.lit("dead")).otherwise(F.lit("alive")))
            .drop("_listed"))


def code_domain(code_col: str = "event_id", prefixes: Sequence[str] = DOMAIN_PREFIXES):
    """Domain of a code by case-sensitive prefix; null when no prefix matches."""
    expr = None
    for p in prefixes:
        cond = F.col(code_col).startswith(p)
        expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
    return expr


def patient_activity(events: DataFrame, outcomes: DataFrame, id_col: str = "patient_id",
                     code_col: str = "event_id", date_col: str = "event_time") -> DataFrame:
    """One row per subject: cohort, events, distinct dates, first and last date, record days.

    Events are aggregated before the cohort is joined, so a subject with a
    large share of all rows is reduced where its rows are read.
    """
    per_subject = events.groupBy(id_col).agg(
        F.count(code_col).alias("event_count"),
        F.count_distinct(date_col).alias("encounter_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
    return tag_cohort(per_subject, outcomes, id_col).withColumn("record_days", F.datediff("last_date", "first_date"))


def event_count_stats(activity: DataFrame) -> DataFrame:
    """Average, least and greatest events per subject for each cohort."""
    return activity.groupBy("cohort").agg(
        F.avg("event_count").alias("avg_events"),
        F.min("event_count").cast("long").alias("min_events"),
        F.max("event_count").cast("long").alias("max_events"),
    )


def encounter_count_stats(activity: DataFrame) -> DataFrame:
    """Average, exact median, least and greatest distinct dates per subject for each cohort."""
    basic = activity.groupBy("cohort").agg(
        F.avg("encounter_count").alias("avg_encounters"),
        F.min("encounter_count").cast("long").alias("min_encounters"),
        F.max("encounter_count").cast("long").alias("max_encounters"),
    )
    median = exact_median(activity, ["cohort"], "encounter_count", "median_encounters")
    return basic.join(median, "cohort").select(
        "cohort", "avg_encounters", "median_encounters", "min_encounters", "max_encounters")


def record_length_stats(activity: DataFrame) -> DataFrame:
    """Average, exact median, least and greatest record days; subjects without dates left out."""
    dated = activity.where(F.col("record_days").isNotNull())
    basic = dated.groupBy("cohort").agg(
        F.avg("record_days").alias("avg_days"),
        F.min("record_days").cast("int").alias("min_days"),
        F.max("record_days").cast("int").alias("max_days"),
    )
    median = exact_median(dated, ["cohort"], "record_days", "median_days")
    return basic.join(median, "cohort").select("cohort", "avg_days", "median_days", "min_days", "max_days")


def code_frequency(events: DataFrame, outcomes: DataFrame, id_col: str = "patient_id",
                   code_col: str = "event_id") -> DataFrame:
    """Per (cohort, code): domain, event rows and distinct subjects."""
    per_subject = events.where(F.col(code_col).isNotNull()).groupBy(id_col, code_col).agg(F.count(F.lit(1)).alias("_n"))
    return tag_cohort(per_subject, outcomes, id_col).groupBy("cohort", code_col).agg(
        F.sum("_n").alias("event_count"),
        F.count(id_col).alias("patient_count"),
    ).select("cohort", code_col, code_domain(code_col).alias("domain"), "event_count", "patient_count")


def top_codes(frequency: DataFrame, k: int = 5, code_col: str = "event_id") -> DataFrame:
    """The k most frequent codes per (cohort, domain); ties go to the smaller code.

    The ``rank <= k`` filter over ``row_number`` lets Spark keep only k rows
    per group on the map side before the shuffle.
    """
    ranked = frequency.where(F.col("domain").isNotNull()).withColumn(
        "rank", F.row_number().over(Window.partitionBy("cohort", "domain")
                                    .orderBy(F.desc("event_count"), F.asc(code_col))))
    return ranked.where(F.col("rank") <= k).select(
        "cohort", "domain", F.col("rank").cast("int"), code_col, "event_count")
