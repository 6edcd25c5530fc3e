"""Typed clinical records from raw text tables, and set operations on subjects.

Raw medication, lab and encounter tables arrive as text.  Each is cast by
hand into one long form ``(patient_id, domain, code, ts, value)``: drug and
lab names lower-cased, lab results parsed as numbers (commas removed; empty,
NaN and unparsable results dropped), diagnoses joined to their encounter for
a subject and time.  Timestamps are ISO-8601 with an offset, read in UTC.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.scalar import clean_name, parse_iso_timestamp, parse_number

RECORD_COLUMNS = ["patient_id", "domain", "code", "ts", "value"]


def medication_records(orders: DataFrame) -> DataFrame:
    """Every order: code = lower-cased drug name, no value."""
    return orders.select(F.col("member_id").alias("patient_id"), F.lit("med").alias("domain"),
                         clean_name("drug_name").alias("code"), parse_iso_timestamp("order_date").alias("ts"),
                         F.lit(None).cast("double").alias("value"))


def drop_missing(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop rows whose value is null, empty text or NaN."""
    kind = df.schema[col].dataType.simpleString()
    cond = F.col(col).isNotNull()
    if kind == "string":
        cond = cond & (F.col(col) != "")
    elif kind in ("double", "float"):
        cond = cond & ~F.isnan(col)
    return df.where(cond)


def lab_records(labs: DataFrame) -> DataFrame:
    """Lab results with a parsable, non-NaN number; code = lower-cased test name."""
    typed = drop_missing(labs, "numeric_result").select(
        F.col("member_id").alias("patient_id"), F.lit("lab").alias("domain"),
        clean_name("result_name").alias("code"), parse_iso_timestamp("date_resulted").alias("ts"),
        parse_number("numeric_result").alias("value"))
    return drop_missing(typed, "value")


def encounter_diagnoses(encounters: DataFrame, dx: DataFrame) -> DataFrame:
    """Diagnoses joined to their encounter (inner, exact id); null codes dropped, codes as written."""
    coded = dx.where(F.col("code").isNotNull())
    return encounters.join(coded, "encounter_id").select(
        F.col("member_id").alias("patient_id"), F.lit("dx").alias("domain"), F.col("code"),
        parse_iso_timestamp("encounter_datetime").alias("ts"), F.lit(None).cast("double").alias("value"))


def union_features(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def clinical_records(orders: DataFrame, labs: DataFrame, encounters: DataFrame, dx: DataFrame) -> DataFrame:
    """One long table of typed records from the four raw tables; repeats kept."""
    return union_features(medication_records(orders), lab_records(labs), encounter_diagnoses(encounters, dx))


def code_filters(filters: DataFrame) -> DataFrame:
    """Distinct (list_name, lower-cased entry); white space kept as typed."""
    return filters.select("list_name", F.lower("entry").alias("entry")).where(
        F.col("entry").isNotNull()).distinct()


def subject_universe(*dfs: DataFrame, id_col: str = "patient_id") -> DataFrame:
    """Distinct subjects seen in any of the tables."""
    return union_features(*[d.select(id_col) for d in dfs]).distinct()


def cohort_intersect(*cohorts: DataFrame) -> DataFrame:
    """Subjects present in every cohort."""
    return reduce(lambda a, b: a.intersect(b), cohorts)


def cohort_except(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct subjects of ``a`` that are not in ``b``."""
    return a.subtract(b)


def filter_code_pattern(df: DataFrame, prefix: str | None = None, contains: str | None = None,
                        code_col: str = "code") -> DataFrame:
    """Case-sensitive prefix and/or substring match on the code."""
    cond = F.lit(True)
    if prefix is not None:
        cond = cond & F.col(code_col).startswith(prefix)
    if contains is not None:
        cond = cond & F.col(code_col).contains(contains)
    return df.where(cond)


def filter_code_set(df: DataFrame, codes, code_col: str = "code", fold_case: bool = False,
                    code_set_col: str = "code") -> DataFrame:
    """Keep rows whose code is in a set: a Python collection, or a one-column DataFrame (semi join).

    ``fold_case`` lower-cases the codes before matching; the set is taken as given.
    """
    key = F.lower(code_col) if fold_case else F.col(code_col)
    if isinstance(codes, DataFrame):
        return df.join(F.broadcast(codes.select(F.col(code_set_col).alias("_code")).distinct()),
                       key == F.col("_code"), "left_semi")
    return df.where(key.isin(list(codes)))
