"""Reports over a listing of a lake's data files.

A listing has one row per data file: ``layer, table_name, file_path, size_bytes,
record_count, modified_at, retired_at, date_partition``.  ``retired_at`` NULL means the file is
live; otherwise it is when the table stopped using it.  :func:`layerworks.sources.files.list_table_files`
builds such a listing from table folders; the reports only aggregate it, so they scale with the
number of files, not with the data.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RETENTION_HOURS = 168
DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def _live() -> Column:
    return F.col("retired_at").isNull()


def _file_totals(listing: DataFrame, keys: list[str]) -> DataFrame:
    live = _live()
    return listing.groupBy(*keys).agg(
        F.count_if(live).cast("bigint").alias("num_files"),
        F.coalesce(F.sum(F.when(live, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("size_in_bytes"),
        F.when(
            F.count_if(live & F.col("record_count").isNull()) > 0, F.lit(None)
        ).otherwise(F.coalesce(F.sum(F.when(live, F.col("record_count"))), F.lit(0))).cast("bigint").alias("total_records"),
        F.when(F.count_if(live & F.col("date_partition").isNotNull()) > 0, F.array(F.lit("date_partition")))
        .otherwise(F.array().cast("array<string>"))
        .alias("partition_columns"),
    )


def table_info(listing: DataFrame, layer: str, root: str = "lake") -> DataFrame:
    """Per table of a layer: path, partition columns, live files, bytes and records.

    ``total_records`` is NULL when any live file's count is unknown.
    """
    totals = _file_totals(listing.where(F.col("layer") == layer), ["table_name"])
    return totals.select(
        "table_name",
        F.concat(F.lit(f"{root}/{layer}/"), F.col("table_name")).alias("path"),
        "partition_columns",
        "num_files",
        "size_in_bytes",
        "total_records",
    )


def table_stats(listing: DataFrame, expected_columns: DataFrame, layer: str) -> DataFrame:
    """Per table of a layer: live records, files, bytes, partition columns and declared columns."""
    totals = _file_totals(listing.where(F.col("layer") == layer), ["table_name"])
    prefix = f"{layer}."
    declared = (
        expected_columns.where(F.col("table_name").startswith(prefix))
        .groupBy("table_name", "column_name")
        .agg(F.min("ordinal").alias("ordinal"))
        .groupBy(F.substring(F.col("table_name"), len(prefix) + 1, 1 << 20).alias("table_name"))
        .agg(F.array_sort(F.collect_list(F.struct("ordinal", "column_name"))).alias("_cols"))
        .select("table_name", F.transform("_cols", lambda s: s["column_name"]).alias("columns"))
    )
    return totals.join(declared, on="table_name", how="left").select(
        "table_name",
        "total_records",
        "num_files",
        "size_in_bytes",
        "partition_columns",
        F.coalesce(F.col("columns"), F.array().cast("array<string>")).alias("columns"),
    )


def small_file_report(listing: DataFrame, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Per (layer, table): live files, files below the target, live bytes, files after compaction."""
    live = _live()
    agg = listing.groupBy("layer", "table_name").agg(
        F.count_if(live).cast("bigint").alias("num_files"),
        F.count_if(live & (F.col("size_bytes") < F.lit(target_bytes))).cast("bigint").alias("small_files"),
        F.coalesce(F.sum(F.when(live, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("total_bytes"),
    )
    return agg.withColumn("files_after", F.ceil(F.col("total_bytes") / F.lit(float(target_bytes))).cast("bigint"))


def vacuum_candidates(listing: DataFrame, as_of: datetime, retention_hours: float = DEFAULT_RETENTION_HOURS) -> DataFrame:
    """Files retired at or before ``as_of - retention_hours``; live files never qualify.

    Age runs from retirement, never from the file's modification time.
    """
    cutoff = as_of - timedelta(hours=retention_hours)
    return listing.where(F.col("retired_at").isNotNull() & (F.col("retired_at") <= F.lit(cutoff).cast("timestamp")))
