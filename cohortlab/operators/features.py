"""Index dates, observation windows and normalized sparse features for outcome prediction.

The stages follow one another as DataFrames: index dates per subject, events
aligned to them, the observation window, counts per (subject, code), a sorted
vocabulary, max normalization, and one sparse vector per subject.  Every
per-subject or per-code step is an aggregation or a join on that key, so no
window ever holds all events of one subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.scalar import keyed_draw, svmlight_line
from cohortlab.operators.indexing import global_index, lookup_join


def index_dates(events: DataFrame, outcomes: DataFrame, gap_days: int = 30, id_col: str = "patient_id",
                date_col: str = "event_time") -> DataFrame:
    """Per subject of ``events``: label, death date and index date.

    A subject with an outcome row of label 1 has label 1, the earliest such
    date as death date, and index date = death date - ``gap_days``.  Everyone
    else, including subjects listed only with another label, has label 0 and
    the latest event date as index date (events without a value count).
    """
    deaths = (outcomes.where(F.col("label") == 1).groupBy(id_col)
              .agg(F.min("death_date").alias("death_date")))
    last = events.groupBy(id_col).agg(F.max(date_col).alias("_last"))
    return last.join(deaths, id_col, "left").select(
        id_col,
        F.when(F.col("death_date").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("label"),
        "death_date",
        F.coalesce(F.date_sub("death_date", gap_days), F.col("_last")).alias("index_date"),
    )


def align_to_index_date(events: DataFrame, index: DataFrame, id_col: str = "patient_id",
                        code_col: str = "event_id", date_col: str = "event_time") -> DataFrame:
    """Every event with its subject's label and ``time_difference`` = index date - event date in days.

    A task hashes its subjects' index dates and streams the events past them, which needs no sort of the events.
    """
    return events.join(index.select(id_col, "label", "index_date").hint("shuffle_hash"), id_col).select(
        id_col, code_col, "value", "label",
        F.datediff("index_date", date_col).alias("time_difference"))


def observation_window(aligned: DataFrame, days: int = 2000) -> DataFrame:
    """Aligned events with a value (not null, not NaN) and 0 <= time_difference <= ``days``."""
    return aligned.where(F.col("value").isNotNull() & ~F.isnan("value")
                         & F.col("time_difference").between(0, days))


def windowed_counts(events: DataFrame, index: DataFrame, days: int = 2000, id_col: str = "patient_id",
                    code_col: str = "event_id", date_col: str = "event_time") -> DataFrame:
    """Events per (subject, code) inside the observation window, as ``feature_value``.

    Events are counted per day before the index dates are joined, so a subject
    with very many events does not reach the join row by row.
    """
    daily = events.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy(id_col, code_col, date_col).agg(
        F.count(F.lit(1)).alias("_n"))
    age = F.datediff("index_date", date_col)
    return daily.join(index.select(id_col, "index_date"), id_col).where(age.between(0, days)).groupBy(
        id_col, code_col).agg(F.sum("_n").alias("feature_value"))


def subject_labels(windowed: DataFrame, id_col: str = "patient_id") -> DataFrame:
    """Distinct (subject, label) among windowed events."""
    return windowed.select(id_col, "label").distinct()


def count_features(records: DataFrame, id_col: str = "patient_id", code_col: str = "event_id",
                   name: str = "feature_value") -> DataFrame:
    """Rows per (subject, code), repeats counted."""
    return records.groupBy(id_col, code_col).agg(F.count(F.lit(1)).alias(name))


def mean_features(records: DataFrame, id_col: str = "patient_id", code_col: str = "code",
                  value_col: str = "value", name: str = "value") -> DataFrame:
    """Mean value per (subject, code)."""
    return records.groupBy(id_col, code_col).agg(F.avg(value_col).alias(name))


def sorted_vocabulary(features: DataFrame, code_cols: list[str] | str = "event_id",
                      name: str = "idx") -> DataFrame:
    """Distinct codes numbered 0..n-1 in ascending code-point order of ``code_cols``."""
    cols = [code_cols] if isinstance(code_cols, str) else list(code_cols)
    distinct = features.select(*cols).where(F.col(cols[-1]).isNotNull()).distinct()
    return global_index(distinct, [F.col(c).asc() for c in cols], name=name)


def encode_codes(df: DataFrame, vocab: DataFrame, code_cols: list[str] | str = "event_id") -> DataFrame:
    """Replace codes with their vocabulary index; codes not in the vocabulary are dropped."""
    cols = [code_cols] if isinstance(code_cols, str) else list(code_cols)
    return lookup_join(df, vocab, cols, "inner").drop(*cols)


def max_normalize(features: DataFrame, idx_col: str = "idx", value_col: str = "feature_value",
                  name: str = "value") -> DataFrame:
    """value / the largest value of that feature over all subjects.

    The maximum is a partial aggregation by feature, joined back; a very
    common feature never gathers its rows in one task.
    """
    top = features.groupBy(idx_col).agg(F.max(value_col).alias("_max"))
    return features.join(top, idx_col).withColumn(
        name, F.try_divide(F.col(value_col).cast("double"), F.col("_max").cast("double"))).drop("_max")


def sparse_vectors(features: DataFrame, size: int, id_col: str = "patient_id", idx_col: str = "idx",
                   value_col: str = "value") -> DataFrame:
    """One sparse vector (size, ascending indices, values) per subject."""
    entries = features.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(idx_col).alias("i"), F.col(value_col).alias("v"))))
        .alias("_e"))
    return entries.select(id_col, F.lit(size).cast("int").alias("size"),
                          F.col("_e.i").cast("array<int>").alias("indices"),
                          F.col("_e.v").cast("array<double>").alias("values"))


def labelled_samples(vectors: DataFrame, labels: DataFrame, id_col: str = "patient_id") -> DataFrame:
    """Join labels to vectors and add the SVMLight line."""
    return vectors.join(labels.select(id_col, "label"), id_col).select(
        id_col, "label", "size", "indices", "values",
        svmlight_line("label", "indices", "values").alias("line"))


def train_test_split(df: DataFrame, key: str = "patient_id", test: float = 0.2, seed: int = 6505) -> DataFrame:
    """Add ``draw`` and ``split``: 'test' when the keyed draw is <= ``test``, else 'train'."""
    draw = keyed_draw(seed, key)
    return df.withColumn("draw", draw).withColumn(
        "split", F.when(F.col("draw") <= test, F.lit("test")).otherwise(F.lit("train")))


def vocabulary_size(vocab: DataFrame, name: str = "idx") -> int:
    """Number of entries of a 0-based vocabulary (its largest index + 1)."""
    top = vocab.agg(F.max(name)).first()[0]
    return 0 if top is None else int(top) + 1
