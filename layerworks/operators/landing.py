"""Reconciliation of landed feeds: late lines, per-file counts, repeated records, layer counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerworks.functions.times import hours_between, parse_timestamp
from layerworks.operators.quality import union_all

DEFAULT_ALLOWED_DELAY_HOURS = 24.0
CUSTOMER_RECORD_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "country",
)


def late_order_lines(feed: DataFrame, allowed_delay_hours: float = DEFAULT_ALLOWED_DELAY_HOURS) -> DataFrame:
    """Lines that landed more than the allowed delay after their (parsed) order time.

    A narrow filter: works unchanged on a batch or a streaming frame.
    """
    order_time = parse_timestamp(F.col("order_timestamp"))
    rows = feed.select("order_id", "customer_id", order_time.alias("order_timestamp"), "landed_at")
    delay = hours_between(F.col("landed_at"), F.col("order_timestamp"))
    # A NULL order time gives a NULL delay, which the filter drops.
    return rows.where(delay > F.lit(float(allowed_delay_hours))).select(
        "order_id", "customer_id", "order_timestamp", "landed_at", delay.alias("delay_hours")
    )


def ingest_file_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per (feed, landed file): rows and first/last landing time, all feeds in one plan."""

    def one(name: str, df: DataFrame) -> DataFrame:
        return df.groupBy("source_path").agg(
            F.count(F.lit(1)).alias("records"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        ).select(F.lit(name).alias("table_name"), "source_path", "records", "first_landed", "last_landed")

    return union_all([one(n, d) for n, d in feeds.items()])


def duplicate_rows_detail(df: DataFrame, columns: Sequence[str] = CUSTOMER_RECORD_COLUMNS, time_column: str = "landed_at") -> DataFrame:
    """Each distinct tuple of ``columns`` seen in more than one row, with copies and landing range.

    Columns compare exactly as stored; NULL equals NULL.  Partial aggregation merges the copies
    of a hot record on the map side, so no task receives all its rows.
    """
    return (
        df.groupBy(*[F.col(f"`{c}`") for c in columns])
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(time_column).alias("first_landed"),
            F.max(time_column).alias("last_landed"),
        )
        .where(F.col("copies") > 1)
    )


def layer_reconciliation(entities: Mapping[str, tuple[DataFrame, DataFrame, DataFrame]]) -> DataFrame:
    """Per entity: feed, bronze and silver row counts and whether all three agree."""

    def one(name: str, feed: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
        tagged = union_all(
            [
                feed.select(F.lit(0).alias("_layer")),
                bronze.select(F.lit(1).alias("_layer")),
                silver.select(F.lit(2).alias("_layer")),
            ]
        )
        counts = tagged.agg(*[F.count_if(F.col("_layer") == i).cast("bigint").alias(a) for i, a in enumerate(("feed_records", "bronze_records", "silver_records"))])
        return counts.select(
            F.lit(name).alias("table_name"),
            "feed_records",
            "bronze_records",
            "silver_records",
            ((F.col("feed_records") == F.col("bronze_records")) & (F.col("bronze_records") == F.col("silver_records"))).alias("consistent"),
        )

    return union_all([one(n, *frames) for n, frames in entities.items()])


def latest_versions(
    df: DataFrame,
    key: str = "customer_id",
    columns: Sequence[str] = CUSTOMER_RECORD_COLUMNS[1:] + ("source_path",),
    time_column: str = "landed_at",
) -> DataFrame:
    """The newest version of each key by landing time, with how many versions arrived.

    Rows with a NULL key are left out (they cannot be told apart).  Among rows landed at the
    same instant the greatest values win, NULL below any value, so the pick is deterministic.
    Written as ``max_by`` in a grouped aggregate: partial aggregation keeps one candidate per
    key and task before the shuffle, so a key with very many versions never gathers its rows
    in one task (a window over the key would).
    """
    order = F.struct(
        F.col(time_column),
        *[x for c in columns for x in (F.col(f"`{c}`").isNotNull(), F.col(f"`{c}`").cast("string"))],
    )
    value = F.struct(*[F.col(f"`{c}`").alias(c) for c in columns], F.col(time_column).alias(time_column))
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max_by(value, order).alias("_latest"),
            F.count(F.lit(1)).alias("versions"),
            F.min(time_column).alias("first_landed"),
        )
    )
    return picked.select(
        key,
        *[F.col(f"_latest.`{c}`").alias(c) for c in columns],
        F.col(f"_latest.{time_column}").alias(time_column),
        "versions",
        "first_landed",
    )
