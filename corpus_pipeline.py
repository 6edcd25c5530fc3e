"""From raw documents to token counts of a mixed, deduplicated corpus.

Each stage takes the documents that the one before it kept, as written to
Parquet, and returns documents again; the last returns their tokens.  Rows with
the same id share a decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.language_parsing import UNKNOWN, identify_languages, train_languages
from cohortlab.llm.piece_tokens import token_digests
from cohortlab.llm.quality_outliers import reject_outliers
from cohortlab.llm.queries import piece_model
from cohortlab.llm.shingle_join import link_texts
from cohortlab.llm.source_mixing import mix_sources
from cohortlab.operators.indexing import lookup_join
from cohortlab.session import checkpoint, output_dir
from cohortlab.sources.tables import read_table


def _decide(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents with a decision, and its columns; texts are shuffled only if the decisions are too many to broadcast."""
    return lookup_join(docs, checkpoint(decisions), "doc_id")


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and label the others with it."""
    found = identify_languages(docs, train_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    named = found.groupBy("doc_id").agg(F.min("lang_pred").alias("lang_pred"))
    return _decide(docs, named).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _decide(docs, reject_outliers(docs).where("kept").select("doc_id").distinct()).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return _decide(docs, link_texts(docs).where("doc_id = component_id").select("doc_id").distinct()).select(docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights.

    A document of which the mix takes only a part is kept when that is at least half.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = mix_sources(docs).where("size > 0").groupBy("doc_id").agg(F.max(times).alias("times")).where("times > 0")
    return _decide(docs, taken).select(*docs.columns, F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count and digests of every document of the mix."""
    return token_digests(docs, piece_model())


STAGES = [("language", language), ("quality", quality), ("near_duplicates", near_duplicates), ("mixture", mixture),
          ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to shared storage and read again."""
    folder, docs = output_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
