"""Sales of several order sources in one table with comparable ids, and what is built on it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from layerworks.functions.text import upper_trim
from layerworks.operators.cleaning import SALES_SPEC
from layerworks.operators.quality import union_all

#: Columns that tell where and when a line was delivered, not what it says.
DELIVERY_COLUMNS = ("source_path", "landed_at")
_IDS = ("order_id", "customer_id")


def whole_id(c: Column, data_type: DataType) -> Column:
    """An id as bigint; a floating-point id that is no whole number in range gives NULL."""
    if isinstance(data_type, (DoubleType, FloatType)):
        fits = (F.rint(c) == c) & (c >= F.lit(-(2.0**63))) & (c < F.lit(2.0**63))
        return F.when(fits, c.try_cast("bigint"))
    return c.try_cast("bigint")


def _conformed(feed: DataFrame, source: str) -> DataFrame:
    raw = [n for n in feed.columns if n not in DELIVERY_COLUMNS]
    lines = feed.groupBy(*raw).agg(F.count(F.lit(1)).alias("deliveries"), F.min("landed_at").alias("first_landed_at"))
    schema = feed.schema
    currency = upper_trim(F.col("currency")) if "currency" in raw else F.lit(None).cast("string")
    return lines.select(
        *[
            (whole_id(F.col(name), schema[name].dataType) if name in _IDS else rule.column(schema)).alias(name)
            for name, rule in SALES_SPEC.items()
        ],
        currency.alias("currency"),
        F.lit(source).alias("source"),
        "deliveries",
        "first_landed_at",
    )


def conformed_sales(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Cleaned lines of all order feeds, given by source label.

    Rows of one feed that agree in everything but their delivery are one line; ``deliveries``
    counts them.  Lines are compared as delivered, so two that only clean alike stay apart.
    """
    return union_all([_conformed(feed, source) for source, feed in feeds.items()])


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of the customers of each first-order month who order again, by months since then.

    Each customer is reduced to their distinct order months before they are compared, so a
    customer with very many lines weighs no more than one with few.
    """
    months = (
        sales.where("customer_id is not null and order_date is not null")
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    active = (
        months.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", (_month_number("month") - _month_number("cohort_month")).cast("int").alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Everyone is active in their first month.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size).select(
        "cohort_month",
        "months_after",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )
