"""Each operator applied to the tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerworks.llm import (
    archives,
    collocations,
    decontamination,
    licenses,
    mixing,
    personal_data,
    quality_model,
    quality_rules,
    secret_scan,
    similarity_join,
    token_files,
    whitening,
)
from layerworks.llm import repeated_passages as passages
from layerworks.sources.tables import work_root

#: Key of the surrogates in :func:`private_documents`; a deployment passes its own.
SURROGATE_KEY = "documents"
#: File in the folder ``TOKENIZER_DIR`` that :func:`tokenized_documents` encodes with.
TOKENIZER = "byte_bpe_50k.json"
#: When the crawl behind the page table is taken to have run.
CAPTURED = "2024-01-01T00:00:00Z"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secrets_report(table(spark, folder, "documents"))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return personal_data.replace_personal_data(docs, SURROGATE_KEY)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states."""
    return licenses.license_report(table(spark, folder, "documents"))


def archive_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain-text records of every crawled page."""
    return archives.derive_records(archives.responses_of(table(spark, folder, "pages"), CAPTURED))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_model.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Order in which training reads the documents, with sources at their target weights."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies that every document belongs to."""
    return similarity_join.similar_documents(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that occur in several documents, or several times in one."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.collocations(table(spark, folder, "documents").select("text", "lang"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the files of token ids, with a checksum of its ids as read back."""
    path = f"{work_root(spark)}/tokens-{uuid.uuid4().hex[:12]}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer)
    tokens = token_files.read_documents(spark, path)
    size = (F.octet_length("tokens") / 4).cast("bigint")
    return tokens.select("doc_id", "start", size.alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings on their four strongest components; a deviation beyond 64 bits is NULL."""
    white = whitening.whiten(table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
