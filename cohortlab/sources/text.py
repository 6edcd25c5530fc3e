"""Delimited text, header CSV, code lists and SVMLight, read and written by Spark.

Text stays at the edges of a job: readers apply a schema (declared, all
strings, or inferred) and turn unparsable fields into nulls; writers
overwrite their folder so that a rerun replaces its earlier results.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import PurePath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.scalar import svmlight_line


#: Quoted text that keeps every field as it is: quotes are doubled, outer white space stays.
QUOTED = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", quoted: bool = False,
                   malformed: str | None = None) -> DataFrame:
    """Headerless typed text; a field that does not parse becomes null.

    Quotes have no meaning unless ``quoted`` is set.  A column named by
    ``malformed`` holds the whole line where a field does not parse or the number
    of fields is wrong, else null.
    """
    reader = spark.read.option("sep", sep).option("header", "false").option("mode", "PERMISSIVE").option("columnPruning", "false")
    reader = reader.options(**QUOTED) if quoted else reader.option("quote", "")
    if malformed:
        schema = T.StructType([*schema.fields, T.StructField(malformed, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", malformed)
    return reader.schema(schema).csv(path)


def load_csv_table(spark: SparkSession, path: str, name: str | None = None, malformed: str | None = None) -> DataFrame:
    """Header CSV read as strings and registered as a temp view, whose name defaults to the file stem.

    Rows with too few or too many fields are dropped, or kept with their line in
    the column named by ``malformed``.  The parser reads all columns whatever a
    query asks for, so that these rows are always the same.
    """
    reader = spark.read.option("header", "true").option("columnPruning", "false").options(**QUOTED)
    if malformed:
        header = reader.csv(path).schema
        reader = reader.schema(T.StructType([*header.fields, T.StructField(malformed, T.StringType())])).option(
            "columnNameOfCorruptRecord", malformed)
    df = reader.option("mode", "PERMISSIVE" if malformed else "DROPMALFORMED").csv(path)
    df.createOrReplaceTempView(name or PurePath(path).stem)
    return df


def read_csv_inferred(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                      as_text: Sequence[str] = ()) -> DataFrame:
    """Header CSV with inferred types; ``as_text`` columns are read back as strings."""
    df = spark.read.option("header", "true").option("inferSchema", "true").csv(path)
    if as_text:
        df = spark.read.schema(T.StructType([
            T.StructField(f.name, T.StringType() if f.name in as_text else f.dataType, True)
            for f in df.schema.fields])).option("header", "true").csv(path)
    return df.select(*columns) if columns else df


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """One code per line, lower-cased and deduplicated; blank lines dropped."""
    lines = spark.read.text(path)
    return lines.select(F.lower("value").alias("code")).where(F.col("code") != "").distinct()


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Headerless delimited text, replacing the folder."""
    df.write.mode("overwrite").option("sep", sep).option("header", "false").csv(path)


def write_quoted(df: DataFrame, path: str, header: bool = False) -> None:
    """Comma text that ``read_delimited`` (quoted) and ``load_csv_table`` read back unchanged, but for empty text, which becomes null."""
    df.write.mode("overwrite").options(**QUOTED).option("header", str(header).lower()).csv(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """One text line per row from a string column, replacing the folder."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_svmlight(samples: DataFrame, path: str, label: str = "label", indices: str = "indices",
                   values: str = "values") -> None:
    """``label idx:value ...`` lines, one per sample, values with 6 decimals."""
    write_lines(samples.select(svmlight_line(label, indices, values).alias("line")), "line", path)


def parse_svmlight(lines: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Parse SVMLight lines into label, indices and values; blank lines are skipped.

    Tokens split on runs of white space; index 0 is valid.  A token that does
    not parse gives a null entry instead of failing the job.
    """
    text = F.trim(F.col(column))
    tokens = F.split(text, r"\s+")
    entries = F.transform(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
                          lambda t: F.split(t, ":"))
    parsed = lines.where(F.col(column).isNotNull() & (text != "")).select(
        *keep, F.element_at(tokens, 1).try_cast("int").alias("label"), entries.alias("_e"))
    return parsed.select(
        *keep, "label",
        F.transform("_e", lambda e: F.element_at(e, 1).try_cast("int")).alias("indices"),
        F.transform("_e", lambda e: F.element_at(e, 2).try_cast("double")).alias("values"),
    )


def read_svmlight(spark: SparkSession, path: str) -> DataFrame:
    """Read an SVMLight folder written by ``write_svmlight``."""
    return parse_svmlight(spark.read.text(path))


def write_predictions(scores: DataFrame, path: str, id_col: str = "subject_id",
                      score_col: str = "probability") -> None:
    """CSV with header ``SUBJECT_ID,MORTALITY``, replacing the folder."""
    (scores.select(F.col(id_col).alias("SUBJECT_ID"), F.col(score_col).alias("MORTALITY"))
     .write.mode("overwrite").option("header", "true").csv(path))


def save_dataset(sequences: DataFrame, vocab: DataFrame, path: str, split_col: str = "split") -> None:
    """Store a code map and per-split ids, labels and sequences as Parquet."""
    vocab.write.mode("overwrite").parquet(f"{path}/code_map")
    sequences.write.mode("overwrite").partitionBy(split_col).parquet(f"{path}/sequences")


def load_dataset(spark: SparkSession, path: str, split: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load what ``save_dataset`` wrote; a split filter prunes the other partitions."""
    seqs = spark.read.parquet(f"{path}/sequences")
    if split is not None:
        seqs = seqs.where(F.col("split") == split)
    return seqs, spark.read.parquet(f"{path}/code_map")


def save_models(weights: DataFrame, path: str) -> None:
    """Store model weights ``(model_id, idx, weight)`` as Parquet, partitioned by model."""
    weights.write.mode("overwrite").partitionBy("model_id").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("model_id", "idx", "weight")
