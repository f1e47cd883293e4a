"""Versions of customer records over time, and sales by what was on record at order time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerworks.functions.times import utc_date
from layerworks.operators.cleaning import CUSTOMER_SPEC
from layerworks.operators.quality import union_all

TRACKED_COLUMNS = ("first_name", "last_name", "email", "phone", "address", "city", "state", "country")


def customer_history(feeds: Sequence[DataFrame]) -> DataFrame:
    """One row per version of a customer's record, with the period in which it was valid.

    Rows that landed at one instant give one record, the greatest by the tracked columns, so the
    result does not depend on the order of reading.  Successive equal records are one version.
    """
    records = union_all(
        [
            feed.where("customer_id is not null").select(
                F.col("customer_id").cast("bigint").alias("customer_id"),
                "landed_at",
                F.struct(*[CUSTOMER_SPEC[c].column(feed.schema).alias(c) for c in TRACKED_COLUMNS]).alias("record"),
            )
            for feed in feeds
        ]
    )
    landed = Window.partitionBy("customer_id").orderBy("landed_at")
    versions = (
        records.groupBy("customer_id", "landed_at")
        .agg(F.max("record").alias("record"))
        .withColumn("before", F.lag("record").over(landed))
        .where(~F.col("record").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("landed_at").over(landed))
    )
    return versions.select(
        "customer_id", "record.*", F.col("landed_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def state_sales_at_order_time(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Lines and revenue per order month and the state on record when the order was placed.

    The history is first reduced to the periods in which a customer's state stayed the same; they
    do not overlap, so each line meets one at most.  Orders before the first record take its state.
    """
    since = Window.partitionBy("customer_id").orderBy("valid_from")
    known = F.struct("state")
    periods = (
        history.select("customer_id", "valid_from", "state")
        .withColumn("before", F.lag(known).over(since))
        .where(~known.eqNullSafe(F.col("before")))
        .select(
            F.col("customer_id").cast("string").alias("id"),
            "state",
            F.when(F.col("before").isNotNull(), F.col("valid_from")).alias("begin"),
            F.lead("valid_from").over(since).alias("end"),
        )
    )
    placed = F.col("order_timestamp")
    within = (F.col("begin").isNull() | (F.col("begin") <= placed)) & (F.col("end").isNull() | (placed < F.col("end")))
    lines = sales.select("customer_id", "order_timestamp", "total_amount")
    return (
        lines.join(periods, (F.col("customer_id") == F.col("id")) & placed.isNotNull() & within, "left")
        .groupBy(F.trunc(utc_date(placed), "month").alias("order_month"), "state")
        .agg(F.count(F.lit(1)).alias("total_lines"), F.sum("total_amount").alias("total_revenue"))
    )
