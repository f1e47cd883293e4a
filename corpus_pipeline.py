"""Turn raw documents into a training corpus: filter, deduplicate, decontaminate, mask, mix.

Every stage is a function of (spark, docs, sf_dir), where ``sf_dir`` holds the labels and the
benchmark, and works on all documents that the stage before kept.  ``run`` writes each result to the
cluster's shared folder and reads it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerworks.llm import decontamination, mixing, quality_rules, secret_scan, similarity_join
from layerworks.llm.queries import table
from layerworks.sources.tables import work_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or score below the threshold."""
    return quality_rules.keep_good(docs, table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id from each group of near copies."""
    return similarity_join.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mask and keep the documents."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources to their target weights, in training order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made from the documents of ``sf_dir``."""
    root = f"{work_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
