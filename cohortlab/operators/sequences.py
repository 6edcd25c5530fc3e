"""Visit sequences: per subject, time-ordered admissions, each a list of code ids.

Codes are mapped to categories by a caller-supplied column transform and
numbered by first appearance in the training split.  Sequences are built
with two grouped aggregations (codes per admission, admissions per subject),
each sorting a bounded list, so no step depends on file order or on how the
rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.scalar import icd9_category
from cohortlab.operators.indexing import global_index, lookup_join


def first_seen_vocabulary(rows: DataFrame, code_col: str, order_col: str,
                          transform: Callable[[Column], Column] = icd9_category,
                          name: str = "category") -> DataFrame:
    """Non-null transformed codes numbered 0.. by the smallest ``order_col`` at which each appears."""
    mapped = rows.select(transform(F.col(code_col)).alias(name), order_col).where(F.col(name).isNotNull())
    first = mapped.groupBy(name).agg(F.min(order_col).alias("_first"))
    return global_index(first, ["_first", name], "idx").select(name, "idx")


def visit_codes(dx: DataFrame, vocab: DataFrame, code_col: str = "icd9_code", visit_col: str = "hadm_id",
                order_col: str = "row_id", transform: Callable[[Column], Column] = icd9_category) -> DataFrame:
    """Per visit, the vocabulary ids of its diagnoses in ``order_col`` order; unknown and null codes dropped."""
    mapped = dx.select(visit_col, order_col, transform(F.col(code_col)).alias("category")).where(
        F.col("category").isNotNull())
    encoded = lookup_join(mapped, vocab, "category")
    return encoded.groupBy(visit_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col("idx").alias("i")))).alias("_c")
    ).select(visit_col, F.col("_c.i").alias("codes"))


def visit_sequences(admissions: DataFrame, codes: DataFrame, subject_col: str = "subject_id",
                    visit_col: str = "hadm_id", time_col: str = "admittime") -> DataFrame:
    """Per subject, visits ordered by (time, visit id); a visit without codes is an empty list."""
    visits = admissions.join(codes, visit_col, "left").select(
        subject_col, time_col, visit_col, F.coalesce("codes", F.array().cast("array<int>")).alias("codes"))
    ordered = visits.groupBy(subject_col).agg(
        F.array_sort(F.collect_list(F.struct(time_col, visit_col, "codes"))).alias("_v"))
    return ordered.select(subject_col, F.col("_v.codes").alias("visits"))


def num_features(sequences: DataFrame, visits_col: str = "visits") -> int | None:
    """Largest code id in any visit + 1 (None when there is no code at all)."""
    top = sequences.agg(F.max(F.array_max(F.flatten(visits_col)))).first()[0]
    return None if top is None else int(top) + 1


def multi_hot(sequences: DataFrame, n_features: int | None, subject_col: str = "subject_id",
              visits_col: str = "visits") -> DataFrame:
    """One row per (subject, visit): the distinct code ids present (the 1s of its 0/1 row)."""
    return sequences.select(subject_col, F.posexplode(visits_col).alias("visit_index", "_codes")).select(
        subject_col, F.col("visit_index").cast("int"), F.array_sort(F.array_distinct("_codes")).alias("codes"),
        F.lit(n_features).cast("int").alias("num_features"))


def dense_multi_hot(codes: Column, n_features: int) -> Column:
    """The 0/1 row of length ``n_features`` for a visit's code list."""
    return F.transform(F.sequence(F.lit(0), F.lit(n_features - 1)),
                       lambda j: F.when(F.array_contains(codes, j), 1).otherwise(0))


def pad_sequences(sequences: DataFrame, batch_col: str = "split", subject_col: str = "subject_id",
                  visits_col: str = "visits") -> DataFrame:
    """Pad visits with empty lists to the longest sequence of the batch; rank by length descending.

    The rank is a global numbering by (batch, length desc, subject) shifted
    by each batch's first position, so a batch of any size is ranked without
    sending it to one task.
    """
    rows = sequences.where(F.col(batch_col).isNotNull()).withColumn("length", F.size(visits_col).cast("int"))
    longest = rows.groupBy(batch_col).agg(F.max("length").alias("_max"))
    padded = rows.join(F.broadcast(longest), batch_col).withColumn(
        "padded_visits", F.concat(F.col(visits_col), F.array_repeat(F.array().cast("array<int>"),
                                                                     F.col("_max") - F.col("length"))))
    numbered = global_index(padded.drop("_max"), [batch_col, F.desc("length"), subject_col], "_pos", dtype="long")
    starts = numbered.groupBy(batch_col).agg(F.min("_pos").alias("_start"))
    return numbered.join(F.broadcast(starts), batch_col).withColumn(
        "rank", (F.col("_pos") - F.col("_start") + 1).cast("int")).drop("_pos", "_start")


def comorbidity(categories: DataFrame) -> DataFrame:
    """How often two categories occur in the same subject, and which of them comes first.

    Takes ``subject_id, category, time`` and returns ``category_a, category_b, subjects,
    a_first, b_first, jaccard`` for each pair in ascending order that a subject has.
    Equal first times count for neither.  Repeats are merged before pairs are
    formed, so a subject has at most as many entries as there are categories.
    """
    firsts = categories.where("category is not null").groupBy("subject_id", "category").agg(F.min("time").alias("time"))
    held = firsts.groupBy("subject_id").agg(F.array_sort(F.collect_list(F.struct("category", "time"))).alias("held"))
    pairs = held.select("held", F.posexplode("held").alias("at", "a")).select(
        "a", F.explode(F.slice("held", F.col("at") + 2, F.size("held"))).alias("b"))
    counts = pairs.groupBy(F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b")).agg(
        F.count("*").alias("subjects"), F.count_if(F.col("a.time") < F.col("b.time")).alias("a_first"),
        F.count_if(F.col("a.time") > F.col("b.time")).alias("b_first"))
    total = firsts.groupBy("category").agg(F.count("*").alias("n"))
    side = lambda name: total.select(F.col("category").alias(f"category_{name}"), F.col("n").alias(f"n_{name}"))
    either = F.col("n_a") + F.col("n_b") - F.col("subjects")
    return counts.join(side("a"), "category_a").join(side("b"), "category_b").select(
        "category_a", "category_b", "subjects", "a_first", "b_first", (F.col("subjects") / either).alias("jaccard"))
