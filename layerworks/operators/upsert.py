"""One up-to-date row per customer, kept by merging batches into the stored table.

Every value carries the time at which it landed, and the later one wins.  Merging is therefore the
same in any order, and merging a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerworks.operators.cleaning import CUSTOMER_SPEC
from layerworks.operators.history import TRACKED_COLUMNS
from layerworks.sources.tables import merged_schema, overwrite_evolve, read_table, replace_files, restore, stored_schema, table_exists

#: Columns that only some feeds have; each keeps its own landing time in ``_{name}_at``.
PARTIAL_COLUMNS = ("zip_code", "loyalty_tier", "preferences", "tags")


def _timed(at: Column, *values: Column) -> Column:
    return F.when(at.isNotNull(), F.struct(at.alias("at"), *values))


def _latest(rows: DataFrame, partial: list[str]) -> DataFrame:
    """The latest values per customer, from rows whose values are (landing time, value) pairs.

    Of values that landed at one instant the greatest is taken, so no order of rows matters.
    """
    best = rows.groupBy("customer_id").agg(*[F.max(c).alias(c) for c in ("record", *partial)])
    return best.select(
        "customer_id",
        *[F.col(f"record.{c}") for c in TRACKED_COLUMNS],
        *[F.col(f"{c}.value").alias(c) for c in partial],
        F.col("record.at").alias("updated_at"),
        *[F.col(f"{c}.at").alias(f"_{c}_at") for c in partial],
    )


def _timed_feed(feed: DataFrame) -> tuple[DataFrame, list[str]]:
    """A raw customer feed as timed values, and the partial columns it has."""
    partial = [c for c in PARTIAL_COLUMNS if c in feed.columns]
    at = F.col("landed_at")
    values = {c: CUSTOMER_SPEC[c].column(feed.schema) if c in CUSTOMER_SPEC else F.col(c) for c in (*TRACKED_COLUMNS, *partial)}
    rows = feed.where("customer_id is not null").select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        _timed(at, *[values[c].alias(c) for c in TRACKED_COLUMNS]).alias("record"),
        *[_timed(at, values[c].alias("value")).alias(c) for c in partial],
    )
    return rows, partial


def _timed_table(stored: DataFrame) -> tuple[DataFrame, list[str]]:
    partial = [c for c in PARTIAL_COLUMNS if c in stored.columns]
    rows = stored.select(
        "customer_id",
        _timed(F.col("updated_at"), *[F.col(c) for c in TRACKED_COLUMNS]).alias("record"),
        *[_timed(F.col(f"_{c}_at"), F.col(c).alias("value")).alias(c) for c in partial],
    )
    return rows, partial


def upsert_customers(feed: DataFrame, path: str, files: int | None = None) -> list[str]:
    """Merge a raw customer feed into the stored customers; returns the data files that were replaced.

    A new table is laid out by ranges of ids (over ``files`` files, or as many as its size asks for),
    so that a batch of neighbouring ids meets few files.  Later, only files that hold a customer of
    the batch are read in full and rewritten; new customers join the rewritten rows.  Columns that
    the batch brings join the table, and columns it lacks keep their values.  Rows without an id are
    left out.
    """
    spark = feed.sparkSession
    restore(spark, path)
    rows, partial = _timed_feed(feed)
    by_id = [files, "customer_id"] if files else ["customer_id"]
    if not table_exists(spark, path):
        overwrite_evolve(_latest(rows, partial), path, prepare=lambda d: d.repartitionByRange(*by_id))
        return []
    stored = read_table(spark, path).select("*", F.col("_metadata.file_path").alias("_file"))
    ids = rows.select("customer_id").distinct()
    met = sorted(r[0] for r in stored.select("customer_id", "_file").join(ids, "customer_id", "left_semi").select("_file").distinct().collect())
    held, before = _timed_table(spark.read.schema(stored_schema(spark, path)).parquet(*met) if met else read_table(spark, path).limit(0))
    columns = [c for c in PARTIAL_COLUMNS if c in {*partial, *before}]
    merged = _latest(held.unionByName(rows, allowMissingColumns=True), columns)
    if merged.isEmpty():
        return []
    schema = merged_schema(stored_schema(spark, path), merged.schema)
    replace_files(merged.repartitionByRange("customer_id"), path, met, schema)
    return met
