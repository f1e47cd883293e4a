"""Lineage columns stamped on bronze and silver rows.

Lineage and other metadata columns are named with a leading underscore; quality checks treat
every other column as a business column.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIPELINE_VERSION = "1.0.0"
SILVER_JOB_NAME = "silver_pipeline"
INGESTION_COLUMNS = ("_ingestion_timestamp", "_source", "_source_path", "_pipeline_version")
CARRIED_COLUMNS = ("_ingestion_timestamp", "_source", "_source_path")


def is_business(name: str) -> bool:
    return not name.startswith("_")


def business_columns(df: DataFrame) -> DataFrame:
    """Only the columns whose names do not start with '_', in input order, unchanged."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if is_business(c)])


def ingestion_lineage(
    df: DataFrame, run_time: datetime, source: str, source_path: str, version: str = PIPELINE_VERSION
) -> DataFrame:
    """Stamp a raw batch with ingestion time, source label, source location and version.

    ``run_time`` is one literal for the whole run (never re-evaluated per row or per action);
    input columns of the same names are replaced, not duplicated.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c not in INGESTION_COLUMNS]
    return df.select(
        *kept,
        F.lit(run_time).cast("timestamp").alias("_ingestion_timestamp"),
        F.lit(source).alias("_source"),
        F.lit(source_path).alias("_source_path"),
        F.lit(version).alias("_pipeline_version"),
    )


def processing_lineage(df: DataFrame, run_time: datetime, job_name: str = SILVER_JOB_NAME) -> DataFrame:
    """Silver lineage: business columns, processing time and job, then the carried bronze columns."""
    business = [F.col(f"`{c}`") for c in df.columns if is_business(c)]
    carried = [
        F.col(c) if c in df.columns else F.lit(None).cast("timestamp" if c == "_ingestion_timestamp" else "string").alias(c)
        for c in CARRIED_COLUMNS
    ]
    return df.select(
        *business,
        F.lit(run_time).cast("timestamp").alias("_processed_timestamp"),
        F.lit(job_name).alias("_processing_pipeline"),
        *carried,
    )
