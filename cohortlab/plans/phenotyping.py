"""Type 2 diabetes phenotyping and per-subject clinical features.

Reads the raw text tables ``med_orders``, ``lab_results``, ``encounters`` and
``encounter_dx`` (and ``code_filters`` for allow-lists).  Records are cast by
hand into one long table; phenotype labels come from one aggregation over it;
features are counts of diagnoses and drug orders and means of lab results per
(subject, code), optionally restricted to allow-lists, and become one sparse
vector per subject over a sorted (domain, code) vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import courses as CO
from cohortlab.operators import features as FE
from cohortlab.operators import phenotype as PH
from cohortlab.operators import records as R
from cohortlab.session import checkpoint, output_dir
from cohortlab.sources.tables import read_table
from cohortlab.sources.text import write_delimited

# Allow-list names per record domain.
FILTER_LISTS = {"dx": "icd9", "med": "med", "lab": "lab"}


def clinical_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, n) for n in ("med_orders", "lab_results", "encounters", "encounter_dx")]
    return R.clinical_records(*tables)


def load_clinical_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clinical_records(spark, tables_dir)


def load_code_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.code_filters(read_table(spark, tables_dir, "code_filters"))


def patient_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.subject_universe(clinical_records(spark, tables_dir))


def abnormal_lab_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    labs = R.lab_records(read_table(spark, tables_dir, "lab_results"))
    return PH.flag_abnormal(labs).select("patient_id", "code", "ts", "value", "abnormal")


def first_medication_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    meds = R.medication_records(read_table(spark, tables_dir, "med_orders"))
    return PH.first_occurrence(meds, {"first_type1": PH.TYPE1_MED, "first_type2": PH.TYPE2_MED})


def phenotype_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PH.phenotype_cases(clinical_records(spark, tables_dir))


def phenotype_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PH.phenotype_controls(clinical_records(spark, tables_dir))


def t2dm_phenotype(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PH.phenotype(clinical_records(spark, tables_dir))


def t2dm_phenotype_strict_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phenotype labels where any abnormal glucose result also excludes a control."""
    return PH.phenotype(clinical_records(spark, tables_dir), strict_controls=True)


def phenotype_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t2dm_phenotype(spark, tables_dir).groupBy("label", "path").agg(F.count(F.lit(1)).alias("patients"))


def _domain_features(records: DataFrame) -> DataFrame:
    """(patient_id, domain, code, value): counts for dx and med, means for lab."""
    counted = records.where(F.col("domain").isin("dx", "med")).groupBy("patient_id", "domain", "code").agg(
        F.count(F.lit(1)).cast("double").alias("value"))
    means = records.where(F.col("domain") == "lab").groupBy("patient_id", "domain", "code").agg(
        F.avg("value").alias("value"))
    return counted.unionByName(means)


def _features_of(spark: SparkSession, tables_dir: str, domain: str) -> DataFrame:
    records = clinical_records(spark, tables_dir).where(F.col("domain") == domain)
    return _domain_features(records).select("patient_id", "code", "value")


def diagnostic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features_of(spark, tables_dir, "dx")


def medication_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features_of(spark, tables_dir, "med")


def lab_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features_of(spark, tables_dir, "lab")


def restrict_to_allow_lists(features: DataFrame, filters: DataFrame) -> DataFrame:
    """Keep features whose lower-cased code is an entry of its domain's list.

    The allow-lists are configuration, a few hundred entries, so they are
    broadcast.
    """
    lists = filters.select(
        F.when(F.col("list_name") == "icd9", "dx").when(F.col("list_name") == "med", "med")
        .when(F.col("list_name") == "lab", "lab").alias("domain"), F.col("entry").alias("_entry"))
    keyed = features.withColumn("_key", F.lower("code"))
    return keyed.join(F.broadcast(lists), (keyed["domain"] == lists["domain"]) & (F.col("_key") == F.col("_entry")),
                      "left_semi").drop("_key")


def all_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _domain_features(clinical_records(spark, tables_dir))


def allow_listed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restrict_to_allow_lists(all_features(spark, tables_dir), load_code_filters(spark, tables_dir))


def filtered_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allow_listed_features(spark, tables_dir).select("patient_id", "domain", "code", "value")


def feature_vectors(features: DataFrame) -> DataFrame:
    """Sparse vectors over the (domain, code) vocabulary sorted by domain then code.

    The feature table is materialized first: the vocabulary, its size and the
    vectors all read it.
    """
    features = checkpoint(features)
    vocab = FE.sorted_vocabulary(features, ["domain", "code"])
    size = FE.vocabulary_size(vocab)
    indexed = FE.encode_codes(features, vocab, ["domain", "code"])
    return FE.sparse_vectors(indexed, size, "patient_id", "idx", "value")


def patient_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_vectors(all_features(spark, tables_dir))


def filtered_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_vectors(allow_listed_features(spark, tables_dir))


def diabetes_phenotyping(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole phenotyping job: label every subject and write the label and feature tables."""
    out = out_dir or output_dir(spark, "phenotyping")
    records = clinical_records(spark, tables_dir).persist()
    labels = PH.phenotype(records)
    write_delimited(labels.orderBy("patient_id"), f"{out}/phenotype")
    features = _domain_features(records)
    for domain, name in (("dx", "diagnostic"), ("med", "medication"), ("lab", "lab")):
        write_delimited(features.where(F.col("domain") == domain).select("patient_id", "code", "value")
                        .orderBy("patient_id", "code"), f"{out}/{name}_features")
    return labels


def phenotype_cohort_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many patients each step of the phenotype rules leaves."""
    return PH.cohort_flow(clinical_records(spark, tables_dir))


def case_control_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases, each with one control of the same sex and birth year."""
    return PH.match_controls(t2dm_phenotype(spark, tables_dir), read_table(spark, tables_dir, "patients"))


def matched_case_control_study(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole study job: label patients, match cases to controls, and compare the codes that the two groups hold.

    Labels, matched pairs and unmatched cases are also written.
    """
    out, records = out_dir or output_dir(spark, "case_control_study"), clinical_records(spark, tables_dir)
    PH.phenotype(records).write.mode("overwrite").parquet(f"{out}/labels")
    labels = spark.read.parquet(f"{out}/labels")
    PH.match_controls(labels, read_table(spark, tables_dir, "patients")).write.mode("overwrite").parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    cases = labels.where("label = 1").select("patient_id")
    R.cohort_except(cases, pairs.select("case_id")).write.mode("overwrite").parquet(f"{out}/unmatched_cases")
    return PH.compare_pairs(pairs, records)


def phenotype_survival(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole survival job: label patients, store the labels, and follow each group from the first record to death."""
    out, records = out_dir or output_dir(spark, "survival"), clinical_records(spark, tables_dir)
    PH.phenotype(records).write.mode("overwrite").parquet(f"{out}/labels")
    return CO.survival_curve(spark.read.parquet(f"{out}/labels"), records, read_table(spark, tables_dir, "mortality"))


def treatment_pathways(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole pathway job: find the diabetes cases, store them, and count in which order they start their drugs."""
    out = out_dir or output_dir(spark, "pathways")
    phenotype_cases(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/cases")
    orders = R.medication_records(read_table(spark, tables_dir, "med_orders"))
    return CO.treatment_turns(spark.read.parquet(f"{out}/cases"), orders, PH.TYPE1_MED + PH.TYPE2_MED)
