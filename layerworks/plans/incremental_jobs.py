"""Jobs that keep stored tables current batch by batch, each a function of ``(spark, feeds_dir)``.

A feed is worked through by landing period, oldest first, as scheduled runs would meet it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerworks.functions.times import utc_date
from layerworks.operators.cleaning import SALES_SPEC
from layerworks.operators.drift import DriftGate
from layerworks.operators.restatement import DailySales
from layerworks.operators.running_profile import RunningProfile
from layerworks.operators.upsert import upsert_customers
from layerworks.plans import feeds, layers
from layerworks.sources import fs
from layerworks.sources.tables import Lake, read_table, work_root


_PERIOD = "_landed_period"
SALES_NUMBERS = ("unit_price", "quantity", "total_amount")


def landed_periods(feed: DataFrame, unit: str) -> Iterator[tuple[date, DataFrame]]:
    """The rows of each UTC landing period (``month``, ``quarter``, ...) that has some, oldest first, with its first day.

    The feed is read once and kept in a folder per period, so a period's rows are found without the others.
    """
    spark = feed.sparkSession
    kept = f"{work_root(spark)}/landed-{uuid.uuid4().hex[:12]}"
    dated = feed.withColumn(_PERIOD, F.trunc(utc_date(F.col("landed_at")), unit))
    dated.hint("rebalance", _PERIOD).write.partitionBy(_PERIOD).parquet(kept)
    folders = [c for c in fs.children(spark, kept) if f"{_PERIOD}=" in c]
    for day, folder in sorted((date.fromisoformat(c.rsplit("=", 1)[1]), c) for c in folders):
        yield day, spark.read.schema(feed.schema).parquet(folder)


def daily_sales_restatement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily sales, restated after each landed quarter for the order dates it touches."""
    lake = Lake.fresh(spark)
    sales = DailySales(lake.path("silver", "dated_lines"), lake.path("gold", "daily_sales"))
    for period, batch in landed_periods(feeds.feed(spark, feeds_dir, feeds.ORDER_FEED), "quarter"):
        sales.add(batch, f"landed-{period}")
    names = ["order_date", "total_lines", "total_orders", "total_revenue", "first_landed_date", "last_landed_date"]
    return read_table(spark, sales.figures_path).select(*names)


def customer_upsert(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver customers built from the first customer feed, with the later one merged in by landing quarter."""
    path = Lake.fresh(spark).path("silver", layers.CUSTOMERS)
    upsert_customers(feeds.feed(spark, feeds_dir, feeds.CUSTOMER_FEED), path)
    for _, batch in landed_periods(feeds.feed(spark, feeds_dir, feeds.CUSTOMER_FEED_EVOLVED), "quarter"):
        upsert_customers(batch, path)
    columns = ["customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code", "country"]
    stored = read_table(spark, path)
    return stored.select(*columns, "loyalty_tier", "preferences", "tags", "updated_at")


def sales_values(feed: DataFrame) -> DataFrame:
    """Cleaned sales columns of raw order lines, without lineage."""
    return feed.select(*[rule.column(feed.schema).alias(c) for c, rule in SALES_SPEC.items()])


def running_table_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Profile of all order lines landed up to each month, merged from one stored profile per month."""
    profiles = RunningProfile(Lake.fresh(spark).path("quality", "sales_profiles"))
    for month, lines in landed_periods(feeds.feed(spark, feeds_dir, feeds.ORDER_FEED), "month"):
        profiles.add(sales_values(lines), month, list(SALES_SPEC), SALES_NUMBERS)
    return profiles.read(spark).withColumnRenamed("period", "landed_month")


def drift_gated_months(spark: SparkSession, months: Iterator[tuple[date, DataFrame]]) -> DataFrame:
    """Offer months of cleaned order lines to a table that refuses drifting ones: drift and verdict per month and column."""
    lake = Lake.fresh(spark)
    gate = DriftGate(lake.path("silver", layers.SALES), lake.path("quality", "sales_values"), ("product_category", "order_status"), ("unit_price", "quantity"))
    rows = []
    for month, lines in months:
        drifts, accepted = gate.offer(lines, f"landed-{month}")
        records = lines.count()
        rows += [(month, column, records, value, accepted) for column, value in drifts.items()]
    return spark.createDataFrame(rows, "landed_month date, column_name string, batch_records bigint, drift double, accepted boolean")
