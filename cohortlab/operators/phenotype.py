"""Rule-based phenotyping: case, control or other for every subject with a record.

All rules are evaluated in one aggregation per subject over the long record
table: flags for each code list, the first time of each drug list, and
whether a normal glucose lab or a related diagnosis exists.  The labels are
then plain ``when`` expressions over those flags, so the set algebra of
cases, controls and the universe costs a single shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.indexing import global_index

# Type 1 diabetes diagnoses: 250.x1 and 250.x3 for x = 0..9.
TYPE1_DX = ("250.01", "250.03", "250.11", "250.13", "250.21", "250.23", "250.31", "250.33", "250.41", "250.43",
            "250.51", "250.53", "250.61", "250.63", "250.71", "250.73", "250.81", "250.83", "250.91", "250.93")

# Type 2 diabetes diagnoses: 250.00, 250.02, and 250.x, 250.x2 for x = 2..9 (250.30 is not one).
TYPE2_DX = ("250.00", "250.02", "250.2", "250.22", "250.3", "250.32", "250.4", "250.42", "250.5", "250.52",
            "250.6", "250.62", "250.7", "250.72", "250.8", "250.82", "250.9", "250.92")

# Type 1 diabetes drugs (lower-cased names).
TYPE1_MED = ("lantus", "insulin glargine", "insulin aspart", "insulin detemir", "insulin lente", "insulin nph",
             "insulin reg", "insulin,ultralente")

# Type 2 diabetes drugs (lower-cased names); "glucatrol " keeps its trailing space.
TYPE2_MED = ("chlorpropamide", "diabinese", "diabanase", "diabinase", "glipizide", "glucotrol", "glucotrol xl",
             "glucatrol ", "glyburide", "micronase", "glynase", "diabetamide", "diabeta", "glimepiride", "amaryl",
             "repaglinide", "prandin", "nateglinide", "metformin", "rosiglitazone", "pioglitazone", "acarbose",
             "miglitol", "sitagliptin", "exenatide", "tolazamide", "acetohexamide", "troglitazone", "tolbutamide",
             "avandia", "actos")

# Diabetes-related diagnoses that exclude a control, besides every code starting with "250.".
RELATED_DX = ("790.21", "790.22", "790.2", "790.29", "648.81", "648.82", "648.83", "648.84", "648.0", "648.00",
              "648.01", "648.02", "648.03", "648.04", "791.5", "277.7", "V77.1", "256.4")

# Abnormal lab results: (lower-cased test names, comparison, threshold).
ABNORMAL_LABS = (
    (("hba1c", "hemoglobin a1c"), ">=", 6.0),
    (("fasting glucose", "fasting blood glucose", "fasting plasma glucose"), ">=", 110.0),
    (("glucose", "glucose, serum"), ">", 110.0),
)


@dataclass(frozen=True)
class PhenotypeRules:
    type1_dx: tuple[str, ...] = TYPE1_DX
    type2_dx: tuple[str, ...] = TYPE2_DX
    type1_med: tuple[str, ...] = TYPE1_MED
    type2_med: tuple[str, ...] = TYPE2_MED
    related_dx: tuple[str, ...] = RELATED_DX
    related_prefix: str = "250."
    control_lab: str = "glucose"
    abnormal_labs: tuple = ABNORMAL_LABS


T2DM = PhenotypeRules()


def abnormal_flag(rules: PhenotypeRules = T2DM, code: str = "code", value: str = "value") -> Column:
    """True when the lab's own threshold is crossed; unknown tests are normal."""
    expr = None
    for names, op, threshold in rules.abnormal_labs:
        crossed = F.col(value) >= threshold if op == ">=" else F.col(value) > threshold
        cond = F.col(code).isin(list(names))
        expr = F.when(cond, crossed) if expr is None else expr.when(cond, crossed)
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))


def flag_abnormal(labs: DataFrame, rules: PhenotypeRules = T2DM) -> DataFrame:
    """Add ``abnormal`` to lab records."""
    return labs.withColumn("abnormal", abnormal_flag(rules))


def _any(cond: Column) -> Column:
    return F.coalesce(F.max(F.when(cond, F.lit(True))), F.lit(False))


def phenotype_flags(records: DataFrame, rules: PhenotypeRules = T2DM) -> DataFrame:
    """One row per subject with every flag the labels need, in one aggregation."""
    domain, code = F.col("domain"), F.col("code")
    dx, med, lab = domain == "dx", domain == "med", domain == "lab"
    t1_med = med & code.isin(list(rules.type1_med))
    t2_med = med & code.isin(list(rules.type2_med))
    glucose = lab & code.contains(rules.control_lab)
    return records.groupBy("patient_id").agg(
        _any(dx & code.isin(list(rules.type1_dx))).alias("type1_dx"),
        _any(dx & code.isin(list(rules.type2_dx))).alias("type2_dx"),
        _any(t1_med).alias("type1_med"),
        _any(t2_med).alias("type2_med"),
        F.min(F.when(t1_med, F.col("ts"))).alias("first_type1"),
        F.min(F.when(t2_med, F.col("ts"))).alias("first_type2"),
        _any(glucose & ~abnormal_flag(rules)).alias("normal_glucose"),
        _any(glucose & abnormal_flag(rules)).alias("abnormal_glucose"),
        _any(dx & (code.startswith(rules.related_prefix) | code.isin(list(rules.related_dx)))).alias("related_dx"),
    )


def _case_path(flags: DataFrame) -> Column:
    base = ~F.col("type1_dx") & F.col("type2_dx")
    return (F.when(base & ~F.col("type1_med"), F.lit("a"))
            .when(base & ~F.col("type2_med"), F.lit("b"))
            .when(base & (F.col("first_type2") < F.col("first_type1")), F.lit("c")))


def phenotype(records: DataFrame, rules: PhenotypeRules = T2DM, strict_controls: bool = False) -> DataFrame:
    """One label per subject with a record: 1 case (with path), 2 control, 3 other.

    A control has a normal glucose lab and no related diagnosis; with
    ``strict_controls`` any abnormal glucose lab also excludes it.  A subject
    that satisfies both the case and control rules is a case.
    """
    flags = phenotype_flags(records, rules)
    path = _case_path(flags)
    control = F.col("normal_glucose") & ~F.col("related_dx")
    if strict_controls:
        control = control & ~F.col("abnormal_glucose")
    return flags.select(
        "patient_id",
        F.when(path.isNotNull(), F.lit(1)).when(control, F.lit(2)).otherwise(F.lit(3)).alias("label"),
        path.alias("path"))


def phenotype_cases(records: DataFrame, rules: PhenotypeRules = T2DM) -> DataFrame:
    return phenotype(records, rules).where(F.col("label") == 1).select("patient_id", "path")


def phenotype_controls(records: DataFrame, rules: PhenotypeRules = T2DM) -> DataFrame:
    """Subjects with a normal glucose lab and no related diagnosis (before case precedence)."""
    flags = phenotype_flags(records.where(F.col("domain").isin("lab", "dx")), rules)
    return flags.where(F.col("normal_glucose") & ~F.col("related_dx")).select("patient_id")


def first_occurrence(records: DataFrame, code_sets: dict[str, tuple[str, ...]], domain: str | None = None) -> DataFrame:
    """Earliest time per subject for each named code set; subjects with none of the codes are dropped."""
    in_any = F.lit(False)
    aggs = []
    for name, codes in code_sets.items():
        cond = F.col("code").isin(list(codes))
        in_any = in_any | cond
        aggs.append(F.min(F.when(cond, F.col("ts"))).alias(name))
    rows = records if domain is None else records.where(F.col("domain") == domain)
    return rows.where(in_any).groupBy("patient_id").agg(*aggs)


def cohort_flow(records: DataFrame, rules: PhenotypeRules = T2DM) -> DataFrame:
    """Patients left after each inclusion and exclusion step, empty steps included: ``step, name, patients``."""
    flags = phenotype_flags(records, rules)
    path, typed = _case_path(flags), ~F.col("type1_dx") & F.col("type2_dx")
    control = F.col("normal_glucose") & ~F.col("related_dx")
    steps = {"all": F.lit(True), "no_type1_diagnosis": ~F.col("type1_dx"), "type2_diagnosis": typed, "case_a": path == "a",
             "type1_drug": typed & F.col("type1_med"), "case_b": path == "b",
             "both_drugs": typed & F.col("type1_med") & F.col("type2_med"), "case_c": path == "c",
             "normal_glucose": F.col("normal_glucose"), "control": control, "other": path.isNull() & ~control}
    counts = flags.agg(*[F.count_if(kept).alias(name) for name, kept in steps.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("name"), F.col(name).alias("patients"))
        for i, name in enumerate(steps, 1)])))


def match_controls(labels: DataFrame, patients: DataFrame) -> DataFrame:
    """Pair each case with one control of the same sex and birth year, both in ascending id order.

    Positions come from one distributed numbering, so a large group isn't
    ranked in one task.  Patients without a sex or birth year stay unmatched.
    """
    known = patients.select(F.col("subject_id").alias("patient_id"), "sex", F.regexp_extract(
        "dob", "^([0-9]{4})", 1).try_cast("int").alias("birth_year")).where("sex is not null and birth_year is not null")
    people = labels.where(F.col("label").isin(1, 2)).select("patient_id", "label").join(known, "patient_id")
    group = ["label", "sex", "birth_year"]
    placed = global_index(people, [*group, "patient_id"], "place", dtype="long")
    first = placed.groupBy(*group).agg(F.min("place").alias("first"))
    placed = placed.join(first, group).withColumn("nth", F.col("place") - F.col("first"))
    side = lambda label, name: placed.where(F.col("label") == label).select(
        F.col("patient_id").alias(name), "sex", "birth_year", "nth")
    return side(1, "case_id").join(side(2, "control_id"), ["sex", "birth_year", "nth"]).select(
        "case_id", "control_id", "sex", "birth_year")


def compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """How often each code occurs in matched cases and controls.

    Returns ``domain, code, both_hold, case_only, control_only, odds_ratio`` for every
    code that a matched patient has a record of.  The odds ratio of paired data
    is the number of pairs where only the case holds the code, divided by those
    where only the control does; it is null when there are none of the latter.
    """
    person = lambda column, case: F.struct(F.col(column).alias("patient_id"), F.lit(case).alias("case"))
    people = pairs.select(F.col("case_id").alias("pair"), F.inline(F.array(person("case_id", True), person("control_id", False))))
    held = records.where("code is not null").select("patient_id", "domain", "code").distinct().join(people, "patient_id")
    sides = held.groupBy("domain", "code", "pair").agg(F.bool_or("case").alias("case"), F.bool_or(~F.col("case")).alias("control"))
    counts = sides.groupBy("domain", "code").agg(
        F.count_if(F.col("case") & F.col("control")).alias("both_hold"), F.count_if(~F.col("control")).alias("case_only"),
        F.count_if(~F.col("case")).alias("control_only"))
    return counts.withColumn("odds_ratio", F.try_divide(F.col("case_only").cast("double"), F.col("control_only").cast("double")))
