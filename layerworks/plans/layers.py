"""The layered job: raw feeds -> bronze -> silver -> gold -> quality report.

Each step reads stored tables and writes stored tables, so any step can be rerun on its own
and every returned frame reads durable data.  One run time is used for every lineage column of
a run.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerworks.operators import quality as q
from layerworks.operators.cleaning import clean_customers, clean_sales
from layerworks.operators.gates import DeclaredColumn, offending_columns
from layerworks.operators.lineage import ingestion_lineage
from layerworks.operators.maintenance import expired_copies, optimize_bronze_table, optimize_table
from layerworks.operators.marts import customer_summary, product_summary
from layerworks.sources.tables import (
    DEFAULT_TARGET_FILE_BYTES,
    Lake,
    append_evolve,
    overwrite_enforce,
    overwrite_evolve,
    read_table,
    stored_schema,
    table_exists,
)

log = logging.getLogger("layerworks")

LAYER_ORDER = ("bronze", "silver", "gold", "quality")
CUSTOMERS = "customers"
SALES = "sales"
CUSTOMER_SUMMARY = "customer_summary"
PRODUCT_SUMMARY = "product_summary"
S3_SOURCE = "s3"
DATALAKE_SOURCE = "azure_datalake"
REPORT = "report"


@dataclass(frozen=True)
class Feed:
    """A raw feed: where it lands, how its source is labelled, and the rows as read."""

    frame: DataFrame
    location: str
    source: str


@dataclass
class Settings:
    """Per-run settings; every threshold is an argument, none is read from globals."""

    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES
    silver_cluster_by: dict[str, Sequence[str]] = field(default_factory=dict)
    retention_hours: float = 168


def ingest(lake: Lake, table: str, feed: Feed, run_time: datetime) -> DataFrame:
    """Append a stamped feed batch to a bronze table; returns this run's rows, read back."""
    spark = feed.frame.sparkSession
    path = lake.path("bronze", table)
    written = append_evolve(ingestion_lineage(feed.frame, run_time, feed.source, feed.location), path)
    log.info("bronze %s: appended %d rows from %s", table, written.rows, feed.location)
    stamp = F.lit(run_time).cast("timestamp")
    return read_table(spark, path).where(F.col("_ingestion_timestamp") == stamp)


def _input(spark: SparkSession, lake: Lake, layer: str, name: str) -> DataFrame:
    """A stored table as the input of a later layer's job."""
    return read_table(spark, lake.path(layer, name))


@dataclass(frozen=True)
class CheckedBatch:
    """Outcome of a checked landing: rows offered, columns that broke the schema, rows stored after it."""

    batch_records: int
    failed: list[str]
    table_records: int


def ingest_checked(lake: Lake, table: str, feed: Feed, declared: Mapping[str, DeclaredColumn], run_time: datetime) -> CheckedBatch:
    """Append a batch to a bronze table if it honours the declared schema; else leave the table as it is."""
    spark = feed.frame.sparkSession
    path = lake.path("bronze", table)
    batch = ingestion_lineage(feed.frame, run_time, feed.source, feed.location)
    failed = offending_columns(batch.schema, declared, stored_schema(spark, path))
    if failed:
        log.warning("bronze %s: refused %s for columns %s", table, feed.location, ", ".join(failed))
        rows = feed.frame.count()
    else:
        rows = append_evolve(batch, path).rows
    return CheckedBatch(rows, failed, read_table(spark, path).count() if table_exists(spark, path) else 0)


def _store_quality(spark: SparkSession, lake: Lake, name: str, frame: DataFrame) -> DataFrame:
    path = lake.path("quality", name)
    overwrite_evolve(frame, path)
    return read_table(spark, path)


def bronze_job(spark: SparkSession, lake: Lake, customers: Feed, orders: Feed, run_time: datetime, settings: Settings | None = None) -> DataFrame:
    """Ingest both feeds, validate both bronze tables, optimize both; one validation row each."""
    settings = settings or Settings()
    ingest(lake, CUSTOMERS, customers, run_time)
    ingest(lake, SALES, orders, run_time)
    checks = q.union_all([q.validate_bronze(_input(spark, lake, "bronze", t), t) for t in (CUSTOMERS, SALES)])
    stored = _store_quality(spark, lake, "bronze_validation", checks)
    for t in (CUSTOMERS, SALES):
        optimize_bronze_table(spark, lake.path("bronze", t), settings.target_file_bytes)
    return stored


def silver_customers_build(spark: SparkSession, lake: Lake, run_time: datetime) -> tuple[DataFrame, DataFrame]:
    """Rebuild silver customers from bronze; returns (stored table, its profile)."""
    path = lake.path("silver", CUSTOMERS)
    written = overwrite_evolve(clean_customers(_input(spark, lake, "bronze", CUSTOMERS), run_time), path)
    log.info("silver %s: wrote %d rows", CUSTOMERS, written.rows)
    table = read_table(spark, path)
    return table, _store_quality(spark, lake, "silver_customers_profile", q.validate_generic(table))


def silver_sales_build(spark: SparkSession, lake: Lake, run_time: datetime) -> tuple[DataFrame, DataFrame]:
    """Rebuild silver sales from bronze; returns (stored table, its sales-rule check).

    The write itself counts what the check needs, so the stored rows are not read again.
    """
    path = lake.path("silver", SALES)
    sales = clean_sales(_input(spark, lake, "bronze", SALES), run_time)
    written = overwrite_evolve(sales, path, observe=q.sales_rule_aggregates())
    log.info("silver %s: wrote %d rows", SALES, written.rows)
    counts = spark.createDataFrame(
        [tuple(written.metrics[name] for name in q.SALES_COUNTS)], ", ".join(f"{name} bigint" for name in q.SALES_COUNTS)
    )
    return read_table(spark, path), _store_quality(spark, lake, "silver_sales_check", q.scored_sales_counts(counts))


def silver_layer(spark: SparkSession, lake: Lake, run_time: datetime, settings: Settings | None = None) -> None:
    settings = settings or Settings()
    silver_customers_build(spark, lake, run_time)
    silver_sales_build(spark, lake, run_time)
    for t in (CUSTOMERS, SALES):
        optimize_table(spark, lake.path("silver", t), settings.silver_cluster_by.get(t), settings.target_file_bytes)


def gold_customer_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    path = lake.path("gold", CUSTOMER_SUMMARY)
    summary = customer_summary(_input(spark, lake, "silver", CUSTOMERS), _input(spark, lake, "silver", SALES))
    written = overwrite_enforce(summary, path)
    log.info("gold %s: wrote %d rows", CUSTOMER_SUMMARY, written.rows)
    return read_table(spark, path)


def gold_product_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    path = lake.path("gold", PRODUCT_SUMMARY)
    written = overwrite_enforce(product_summary(_input(spark, lake, "silver", SALES)), path)
    log.info("gold %s: wrote %d rows", PRODUCT_SUMMARY, written.rows)
    return read_table(spark, path)


def gold_layer(spark: SparkSession, lake: Lake) -> None:
    gold_customer_summary(spark, lake)
    gold_product_summary(spark, lake)


LAKE_TABLES = (
    ("bronze", CUSTOMERS),
    ("bronze", SALES),
    ("silver", CUSTOMERS),
    ("silver", SALES),
    ("gold", CUSTOMER_SUMMARY),
    ("gold", PRODUCT_SUMMARY),
)


def quality_layer(spark: SparkSession, lake: Lake, run_time: datetime, tables: Sequence[tuple[str, str]] = LAKE_TABLES) -> DataFrame:
    """Score every stored table with its layer's check; the report is stored and returned."""
    frames = [(layer, name, _input(spark, lake, layer, name)) for layer, name in tables]
    report = q.quality_report(spark, frames, run_time=run_time)
    path = lake.path("quality", REPORT)
    overwrite_evolve(report, path)
    return read_table(spark, path)


def retention_report(spark: SparkSession, lake: Lake, as_of: datetime, retention_hours: float) -> DataFrame:
    """Retired copies of the lake's tables that are past the retention period: one row per copy."""
    expired = [
        (layer, name, copy, when)
        for layer, name in LAKE_TABLES
        for copy, when in expired_copies(spark, lake.path(layer, name), as_of, retention_hours)
    ]
    return spark.createDataFrame(expired, "layer string, table_name string, path string, retired_at timestamp")


class LayerFailed(RuntimeError):
    """A layer of the run failed; later layers did not run."""

    def __init__(self, layer: str, cause: BaseException):
        super().__init__(f"layer {layer} failed: {cause}")
        self.layer = layer


def medallion_run(
    spark: SparkSession,
    lake: Lake,
    customers: Feed,
    orders: Feed,
    run_time: datetime,
    layers: Sequence[str] = LAYER_ORDER,
    settings: Settings | None = None,
) -> DataFrame:
    """Run the chosen layers in the fixed order bronze, silver, gold, quality.

    Stops at the first failing layer (raising :class:`LayerFailed`), and logs the retired copies
    that are past retention at the end; :func:`retention_report` lists them.  Returns one row per
    stored table: layer, table_name, total_records and, when the quality layer ran, its score.
    """
    unknown = [x for x in layers if x not in LAYER_ORDER]
    if unknown:
        raise ValueError(f"unknown layers {unknown}; choose from {LAYER_ORDER}")
    settings = settings or Settings()
    steps = {
        "bronze": lambda: bronze_job(spark, lake, customers, orders, run_time, settings),
        "silver": lambda: silver_layer(spark, lake, run_time, settings),
        "gold": lambda: gold_layer(spark, lake),
        "quality": lambda: quality_layer(spark, lake, run_time),
    }
    for layer in LAYER_ORDER:
        if layer in layers:
            try:
                steps[layer]()
            except Exception as exc:
                raise LayerFailed(layer, exc) from exc
    for layer, name in LAKE_TABLES:
        for copy, when in expired_copies(spark, lake.path(layer, name), run_time, settings.retention_hours):
            log.info("%s %s: copy retired at %s is past retention: %s", layer, name, when, copy)
    if "quality" in layers:
        return read_table(spark, lake.path("quality", REPORT)).select("layer", "table_name", "total_records", "quality_score")
    present = [(layer, name) for layer, name in LAKE_TABLES if layer in layers]
    return q.union_all(
        [
            q.row_count(read_table(spark, lake.path(layer, name))).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "total_records", F.lit(None).cast("double").alias("quality_score")
            )
            for layer, name in present
        ]
    )
