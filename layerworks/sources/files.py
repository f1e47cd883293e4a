"""Listings of a table's data files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerworks.sources.tables import partition_columns, read_table, stored_schema

LISTING_COLUMNS = "layer string, table_name string, file_path string, size_bytes bigint, record_count bigint, modified_at timestamp, retired_at timestamp, date_partition string"


def list_table_files(spark: SparkSession, path: str, layer: str, table_name: str) -> DataFrame:
    """One row per live data file of a table: size and modification time from a ``binaryFile``
    listing (file contents are not read), record counts from the rows' ``_metadata``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select(F.col("path").alias("file_path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    counts = read_table(spark, path).select(F.col("_metadata.file_path").alias("file_path")).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("record_count")
    )
    partition = F.regexp_extract(F.col("file_path"), r"date_partition=([^/]+)/", 1)
    return files.join(counts, on="file_path", how="left").select(
        F.lit(layer).alias("layer"),
        F.lit(table_name).alias("table_name"),
        "file_path",
        "size_bytes",
        F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
        "modified_at",
        F.lit(None).cast("timestamp").alias("retired_at"),
        F.when(partition != "", partition).alias("date_partition"),
    )


def describe_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """A stored table in one row, from its own files: where it lies, its schema as JSON text, the
    columns that name its folders, and its live files, bytes and rows."""
    schema = read_table(spark, path).schema
    files = list_table_files(spark, path, "", table_name)
    return files.agg(
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("size_in_bytes"),
        F.coalesce(F.sum("record_count"), F.lit(0)).alias("total_records"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(path).alias("path"),
        F.lit(schema.json()).alias("schema"),
        F.array(*[F.lit(c) for c in partition_columns(stored_schema(spark, path) or schema)]).cast("array<string>").alias("partition_columns"),
        "num_files",
        "size_in_bytes",
        "total_records",
    )
