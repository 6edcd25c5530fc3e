"""The operators applied to the tables of a folder, one row per document, vector or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.language_parsing import identify_languages, train_languages
from cohortlab.llm.licence_scan import scan_licences
from cohortlab.llm.page_text import extract_main_text
from cohortlab.llm.piece_tokens import token_digests
from cohortlab.llm.quality_outliers import reject_outliers
from cohortlab.llm.repeated_passages import remove_repeated_passages
from cohortlab.llm.shingle_join import link_texts
from cohortlab.llm.source_mixing import mix_sources
from cohortlab.llm.vector_links import link_vectors
from cohortlab.llm.warc_packages import read_packages, write_packages
from cohortlab.session import output_dir
from cohortlab.sources.tables import read_table


def piece_model() -> str:
    """Path of the SentencePiece model in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return reject_outliers(read_table(spark, tables_dir, "documents"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs, train_languages(docs.where(~_held_out()))).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    return token_digests(read_table(spark, tables_dir, "documents"), piece_model())


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that a mix of the sources at weights 5, 2, 1 takes."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return link_texts(read_table(spark, tables_dir, "documents"))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document in passages of 50 words that an earlier document holds, and a digest of the other words."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to packaged web archives and list the records read back from them."""
    packages = write_packages(read_table(spark, tables_dir, "pages"), output_dir(spark, "page-archive"))
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).cast("long")
    return read_packages(packages, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
