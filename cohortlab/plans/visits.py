"""ICU visit sequences for mortality prediction.

Reads ``admissions``, ``diagnoses_icd`` and ``icu_mortality``.  Diagnosis
codes become ICD-9 categories (first 4 characters of E codes, else 3),
numbered by first appearance among training subjects' rows.  Each subject
gets its admissions in time order, each the category ids of its diagnoses;
multi-hot and padded forms feed sequence models, and a recency-weighted
logistic model scores the test subjects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.scalar import icd9_category, icd9_chapter, map_codes
from cohortlab.operators import clustering as CL
from cohortlab.operators import sequences as SQ
from cohortlab.operators.signals import fading_memory, score_batches
from cohortlab.session import checkpoint, job_dir, output_dir
from cohortlab.sources.tables import read_table
from cohortlab.sources.text import load_dataset, save_dataset, write_predictions

RECENCY_DECAY = 0.5


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = read_table(spark, tables_dir, "icu_mortality").where(F.col("split") == "train").select("subject_id")
    return read_table(spark, tables_dir, "diagnoses_icd").join(train, "subject_id", "left_semi")


def icd9_category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SQ.first_seen_vocabulary(_training_rows(spark, tables_dir), "icd9_code", "row_id")


def _sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = icd9_category_vocabulary(spark, tables_dir)
    codes = SQ.visit_codes(read_table(spark, tables_dir, "diagnoses_icd"), vocab)
    return SQ.visit_sequences(read_table(spark, tables_dir, "admissions"), codes)


def visit_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "icu_mortality")
    return _sequences(spark, tables_dir).join(labels, "subject_id", "left").select(
        "subject_id", "mortality", "split", "visits")


def visit_multi_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    seqs = _sequences(spark, tables_dir)
    return SQ.multi_hot(seqs, SQ.num_features(seqs))


def padded_visit_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SQ.pad_sequences(visit_sequences(spark, tables_dir)).select(
        "subject_id", "split", "rank", "length", "mortality", "padded_visits")


def labelled_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subject with a mortality row; subjects without admissions have no visits."""
    labels = read_table(spark, tables_dir, "icu_mortality")
    return labels.join(_sequences(spark, tables_dir), "subject_id", "left").select(
        "subject_id", "split", "mortality", F.coalesce("visits", F.array().cast("array<array<int>>")).alias("visits"))


def visit_sequence_etl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the category map and ids, labels and sequences partitioned by split; return the sequences."""
    out = out_dir or job_dir(spark, "visit_sequences")
    seqs = labelled_sequences(spark, tables_dir)
    save_dataset(seqs, icd9_category_vocabulary(spark, tables_dir), out)
    return seqs


def recency_features(seqs: DataFrame, n_features: int, decay: float = RECENCY_DECAY) -> DataFrame:
    """Per subject, each category's sum of decay^(visits after it): recent visits weigh most."""
    visits = seqs.select("subject_id", F.size("visits").alias("_n"), F.posexplode("visits").alias("_pos", "_codes"))
    codes = visits.select("subject_id", F.explode("_codes").alias("idx"),
                          F.pow(F.lit(decay), F.col("_n") - 1 - F.col("_pos")).alias("w"))
    weights = codes.groupBy("subject_id", "idx").agg(F.sum("w").alias("value"))
    vectors = weights.groupBy("subject_id").agg(F.array_sort(F.collect_list(F.struct("idx", "value"))).alias("_e"))
    vectors = vectors.select("subject_id", F.col("_e.idx").alias("indices"), F.col("_e.value").alias("values"))
    subjects = seqs.select("subject_id", "split", "mortality", F.size("visits").alias("n_visits"))
    dense = CL.densify(subjects.join(vectors, "subject_id", "left"), n_features)
    return dense.select("subject_id", "split", "mortality",
                        array_to_vector(F.concat("dense", F.array(F.log1p(F.coalesce(
                            F.col("n_visits").cast("double"), F.lit(0.0)))))).alias("features"))


def mortality_sequence_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on 'train', score 'test', write SUBJECT_ID,MORTALITY predictions; return them."""
    out = out_dir or output_dir(spark, "sequence_mortality")
    seqs = labelled_sequences(spark, tables_dir)
    n = SQ.num_features(seqs) or 0
    data = recency_features(seqs, n).persist()
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01).fit(
        data.where(F.col("split") == "train").withColumn("label", F.col("mortality").cast("double")))
    scored = model.transform(data.where(F.col("split") == "test")).select(
        "subject_id", vector_to_array("probability")[1].alias("probability"))
    write_predictions(scored, out, "subject_id", "probability")
    return scored.select(F.col("subject_id").alias("SUBJECT_ID"), F.col("probability").alias("MORTALITY"))


def saved_sequence_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           make_predictor: Callable | None = None) -> DataFrame:
    """Save the sequences, load the test split back, score it with a supplied model and write the predictions."""
    out = out_dir or output_dir(spark, "saved_sequence_scoring")
    visit_sequence_etl(spark, tables_dir, f"{out}/dataset")
    seqs, _ = load_dataset(spark, f"{out}/dataset", "test")
    scored = score_batches(seqs.select("subject_id", F.size("visits").alias("length"), "visits"),
                           make_predictor or fading_memory(), "visits", "subject_id", 2, ["length"])
    scored = checkpoint(scored.select("subject_id", "length", "logits", "predicted",
                                      F.col("probabilities")[1].alias("probability")))
    write_predictions(scored, f"{out}/predictions")
    return scored


def icd9_chapter_mortality(spark: SparkSession, tables_dir: str,
                           grouping: Callable[[Column], Column] = icd9_chapter) -> DataFrame:
    """Subjects with a diagnosis of each code group, and the share of them who died."""
    groups = read_table(spark, tables_dir, "diagnoses_icd").select(
        "subject_id", map_codes("icd9_code", grouping).alias("chapter")).where("chapter is not null").distinct()
    counts = groups.join(read_table(spark, tables_dir, "icu_mortality"), "subject_id").groupBy("chapter").agg(
        F.count("*").alias("subjects"), F.count_if(F.col("mortality") == 1).alias("deaths"))
    return counts.select("*", (F.col("deaths") / F.col("subjects")).alias("mortality_rate"))


def diagnosis_comorbidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole comorbidity job: overlap and order of any two diagnosis categories within ICU subjects."""
    stays = read_table(spark, tables_dir, "admissions").select("hadm_id", "subject_id", F.col("admittime").alias("time"))
    codes = read_table(spark, tables_dir, "diagnoses_icd").select("hadm_id", icd9_category("icd9_code").alias("category"))
    return SQ.comorbidity(codes.join(stays, "hadm_id"))
