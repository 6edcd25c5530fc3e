"""Mortality features: from the event log to labelled SVMLight samples and a seeded split.

Reads ``event_log`` and ``mortality``.  Index date: 30 days before death for
subjects with a label-1 outcome, the last event date otherwise.  Events with
a value inside the 2000 days up to the index date are counted per (subject,
code); codes are numbered in ascending order; each count is divided by its
code's largest count; each subject becomes one sparse vector and one SVMLight
line; and an md5-keyed draw puts 20 percent of subjects into the test split.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import features as FE
from cohortlab.session import checkpoint, job_dir, output_dir
from cohortlab.sources.tables import read_table
from cohortlab.sources.text import read_svmlight, write_delimited, write_lines

GAP_DAYS = 30
WINDOW_DAYS = 2000
TEST_SHARE = 0.2
SPLIT_SEED = 6505


@dataclass
class MortalityFeatures:
    """The stages of the feature job over one pair of event and outcome tables.

    Stages are built lazily and shared, so a caller asking for several of them
    plans the vocabulary only once.  The per-(subject, code) counts, which
    every later stage reads, are materialized once in the checkpoint folder.
    """

    events: DataFrame
    outcomes: DataFrame
    gap_days: int = GAP_DAYS
    window_days: int = WINDOW_DAYS
    _cache: dict = field(default_factory=dict)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "MortalityFeatures":
        return cls(read_table(spark, tables_dir, "event_log"), read_table(spark, tables_dir, "mortality"))

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def index_dates(self) -> DataFrame:
        return self._get("index", lambda: FE.index_dates(self.events, self.outcomes, self.gap_days))

    @property
    def aligned(self) -> DataFrame:
        return self._get("aligned", lambda: FE.align_to_index_date(
            self.events.select("patient_id", "event_id", "event_time", "value"), self.index_dates))

    @property
    def windowed(self) -> DataFrame:
        return self._get("windowed", lambda: FE.observation_window(self.aligned, self.window_days))

    @property
    def counts(self) -> DataFrame:
        return self._get("counts", lambda: checkpoint(
            FE.windowed_counts(self.events, self.index_dates, self.window_days)))

    @property
    def vocabulary(self) -> DataFrame:
        return self._get("vocab", lambda: FE.sorted_vocabulary(self.counts, "event_id"))

    @property
    def vocabulary_size(self) -> int:
        return self._get("size", lambda: FE.vocabulary_size(self.vocabulary))

    @property
    def indexed(self) -> DataFrame:
        return self._get("indexed", lambda: FE.encode_codes(self.counts, self.vocabulary, "event_id")
                         .select("patient_id", "idx", "feature_value"))

    @property
    def normalized(self) -> DataFrame:
        return self._get("normalized", lambda: FE.max_normalize(self.indexed)
                         .select("patient_id", "idx", "value"))

    @property
    def labels(self) -> DataFrame:
        return self._get("labels", lambda: FE.subject_labels(
            self.counts.select("patient_id").distinct().join(self.index_dates, "patient_id")))

    @property
    def samples(self) -> DataFrame:
        return self._get("samples", lambda: FE.labelled_samples(
            FE.sparse_vectors(self.normalized, self.vocabulary_size), self.index_dates))

    @property
    def split(self) -> DataFrame:
        return self._get("split", lambda: FE.train_test_split(
            self.samples.select("patient_id"), "patient_id", TEST_SHARE, SPLIT_SEED))

    @property
    def split_samples(self) -> DataFrame:
        return self._get("split_samples", lambda: self.samples.join(self.split, "patient_id"))


def index_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MortalityFeatures.from_tables(spark, tables_dir).index_dates


def aligned_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MortalityFeatures.from_tables(spark, tables_dir).aligned


def windowed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MortalityFeatures.from_tables(spark, tables_dir).windowed


def event_feature_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MortalityFeatures.from_tables(spark, tables_dir).counts


def feature_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MortalityFeatures.from_tables(spark, tables_dir).vocabulary.select("event_id", "idx")


def indexed_feature_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MortalityFeatures.from_tables(spark, tables_dir).indexed


def normalized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MortalityFeatures.from_tables(spark, tables_dir).normalized


def subject_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MortalityFeatures.from_tables(spark, tables_dir).labels


def patient_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MortalityFeatures.from_tables(spark, tables_dir).samples


def train_test_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The seeded split; train and test samples are also written as SVMLight folders."""
    mf = MortalityFeatures.from_tables(spark, tables_dir)
    out = out_dir or output_dir(spark, "train_test_split")
    for part in ("train", "test"):
        write_lines(mf.split_samples.where(F.col("split") == part), "line", f"{out}/{part}")
    return mf.split.select("patient_id", "draw", "split")


def parse_svmlight_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sample lines as text and read them back as label and sparse vector."""
    out = out_dir or output_dir(spark, "svmlight_samples")
    write_lines(MortalityFeatures.from_tables(spark, tables_dir).samples, "line", f"{out}/samples")
    return read_svmlight(spark, f"{out}/samples")


def mortality_feature_job(mf: MortalityFeatures, out_dir: str) -> DataFrame:
    """Run the whole feature job, writing every stage; return (patient_id, label, line, split).

    Stage tables are comma text sorted by subject then code; the vocabulary is
    'idx event_id' lines; samples, train and test are SVMLight folders.
    """
    write_delimited(mf.aligned.orderBy("patient_id", "event_id", "time_difference"), f"{out_dir}/aligned")
    write_delimited(mf.windowed.orderBy("patient_id", "event_id", "time_difference"), f"{out_dir}/windowed")
    write_delimited(mf.counts.orderBy("patient_id", "event_id"), f"{out_dir}/feature_counts")
    write_delimited(mf.indexed.orderBy("patient_id", "idx"), f"{out_dir}/indexed_counts")
    write_delimited(mf.normalized.orderBy("patient_id", "idx"), f"{out_dir}/normalized")
    write_lines(mf.vocabulary.orderBy("idx").select(F.concat_ws(" ", "idx", "event_id").alias("line")),
                "line", f"{out_dir}/vocabulary")
    # Three folders and the caller read the samples, and each sort reads its input twice.
    result = checkpoint(mf.split_samples.select("patient_id", "label", "line", "split"))
    write_lines(result.orderBy("patient_id"), "line", f"{out_dir}/samples")
    for part in ("train", "test"):
        write_lines(result.where(F.col("split") == part).orderBy("patient_id"), "line", f"{out_dir}/{part}")
    return result


def mortality_feature_etl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return mortality_feature_job(MortalityFeatures.from_tables(spark, tables_dir),
                                 out_dir or job_dir(spark, "mortality_features"))
