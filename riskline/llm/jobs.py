"""Corpus jobs over a folder of tables, each ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import decontamination, jaccard, languages, mixing, pseudonyms, quality, simhash, suffix_dedup, token_counts, topk, warc, whitening
from riskline.session import fresh_path, shared_dir, table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table; makes sure that there is a folder for checkpoints."""
    shared_dir(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 512."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), token_counts.default_vocabulary())


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten-word passages of benchmark items."""
    return decontamination.contamination_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality.quality_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, by exact inner product."""
    return topk.nearest_vectors(table(spark, tables_dir, "embeddings"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, then list the records read back."""
    return warc.archive_round_trip(table(spark, tables_dir, "pages"), fresh_path(spark, "archives"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(table(spark, tables_dir, "documents"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"), F.array("source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every page from its text, markup and host."""
    return languages.identify_languages(table(spark, tables_dir, "pages"), table(spark, tables_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(table(spark, tables_dir, "documents").select("doc_id", "text"), pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the session's setting ``riskline.pseudonym.secret``.

    Without it, a random key is drawn for the application: its pseudonyms are
    linked with each other, and nobody can undo them.
    """
    return spark.conf.get("riskline.pseudonym.secret", None) or _drawn_key(spark.sparkContext.applicationId)


@cache
def _drawn_key(application: str) -> str:
    return secrets.token_hex(32)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages that occur elsewhere are gone."""
    return suffix_dedup.repeat_report(table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to four fifths or more."""
    return jaccard.similar_documents(table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight leading principal components."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"))
