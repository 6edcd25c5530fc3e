"""What happens to groups of subjects over time: survival, and the order in which treatments start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.indexing import global_index


def survival_curve(labels: DataFrame, records: DataFrame, mortality: DataFrame) -> DataFrame:
    """``label, day, at_risk, deaths, survival`` for each day after which a subject of the label died (Kaplan-Meier).

    Days count from a subject's first record to the earliest death date, even if
    records follow it, or to the last record of the living.  Subjects without a
    dated record, or who died before their first one, are left out.  People are
    counted by label and day first, so the running sums see at most one row per
    calendar day.
    """
    seen = records.where("ts is not null").groupBy("patient_id").agg(
        F.to_date(F.min("ts")).alias("first"), F.to_date(F.max("ts")).alias("last"))
    died = mortality.where("label = 1").groupBy("patient_id").agg(F.min("death_date").alias("death"))
    people = labels.select("patient_id", "label").join(seen, "patient_id").join(died, "patient_id", "left").select(
        "label", F.datediff(F.coalesce("death", "last"), "first").alias("day"), F.col("death").isNotNull().alias("dead"))
    days = people.where("day >= 0").groupBy("label", "day").agg(F.count("*").alias("leaving"), F.count_if("dead").alias("deaths"))
    at_risk = F.sum("leaving").over(Window.partitionBy("label").orderBy(F.desc("day")))
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(Window.partitionBy("label").orderBy("day"))
    return days.withColumn("at_risk", at_risk).where("deaths > 0").select("label", "day", "at_risk", "deaths", survival.alias("survival"))


def grouped_median(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """``(*by, name)``: exact interpolated median of the non-null values of each group.

    Places come from one distributed numbering, so no group has to fit in one task.
    """
    placed = global_index(df.where(F.col(value).isNotNull()).select(*by, value), [*by, value], "place", dtype="long")
    middle = placed.groupBy(*by).agg((F.min("place") + F.max("place")).alias("ends"))
    return placed.join(middle, list(by)).where(F.abs(2 * F.col("place") - F.col("ends")) <= 1).groupBy(*by).agg(
        F.avg(value).alias(name))


def treatment_turns(subjects: DataFrame, orders: DataFrame, drugs: Sequence[str]) -> DataFrame:
    """In which order subjects start ``drugs``: ``step, from_drug, to_drug, patients, median_days``.

    A drug starts with its first dated order; equal times go by name.  Step 0 leads
    from 'start' to the first drug, and the last drug leads to 'end', as does step 0
    of a subject without any.  ``median_days`` is the time between the two starts,
    null beside 'start' and 'end'.
    """
    starts = orders.where(F.col("code").isin(list(drugs)) & F.col("ts").isNotNull()).groupBy("patient_id", "code").agg(F.min("ts").alias("ts"))
    # At most one entry per listed drug.
    taken = starts.groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct("ts", "code"))).alias("taken"))
    turn = lambda i: F.struct(
        i.alias("step"), F.coalesce(F.get("taken", i - 1)["code"], F.lit("start")).alias("from_drug"),
        F.coalesce(F.get("taken", i)["code"], F.lit("end")).alias("to_drug"),
        ((F.unix_micros(F.get("taken", i)["ts"]) - F.unix_micros(F.get("taken", i - 1)["ts"])) / 86400e6).alias("days"))
    steps = F.sequence(F.lit(0), F.coalesce(F.size("taken"), F.lit(0)))
    turns = subjects.select("patient_id").join(taken, "patient_id", "left").withColumn(
        "taken", F.coalesce("taken", F.array().cast(taken.schema["taken"].dataType))).select(F.inline(F.transform(steps, turn)))
    key = ["step", "from_drug", "to_drug"]
    return turns.groupBy(*key).agg(F.count("*").alias("patients")).join(grouped_median(turns, key, "days", "median_days"), key, "left")
