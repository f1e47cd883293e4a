"""Daily sales figures that stay right while late lines land."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerworks.functions.times import utc_date
from layerworks.operators.cleaning import SALES_SPEC
from layerworks.sources.tables import land_batch, read_table, replace_partitions


def daily_sales(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders, revenue and first and last landing date per order date."""
    return lines.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
        utc_date(F.min("landed_at")).alias("first_landed_date"),
        utc_date(F.max("landed_at")).alias("last_landed_date"),
    )


@dataclass(frozen=True)
class DailySales:
    """Stored figures, in a folder per order date, and the lines behind them, in a folder per batch.

    Lines are sorted by date within a file, so that a restatement skips most of what it doesn't need.
    """

    lines_path: str
    figures_path: str

    def add(self, feed: DataFrame, batch: str) -> int:
        """Add a landed batch of raw order lines and restate the dates it has lines for; returns how many.

        A batch is known by its name: one given again adds no lines, and restating its dates from the
        stored lines changes nothing.  So a batch that failed half-way is simply given again.
        """
        spec = {c: SALES_SPEC[c].column(feed.schema).alias(c) for c in ("order_id", "order_date", "total_amount")}
        lines = feed.select(*spec.values(), "landed_at")
        spark = feed.sparkSession
        dates = [r[0] for r in lines.select("order_date").distinct().collect()]  # one per day
        if not dates:
            return 0
        land_batch(lines.repartitionByRange("order_date").sortWithinPartitions("order_date"), self.lines_path, batch)
        touched = F.col("order_date").isin([d for d in dates if d is not None])
        if None in dates:
            touched = touched | F.col("order_date").isNull()
        return len(replace_partitions(daily_sales(read_table(spark, self.lines_path).where(touched)), self.figures_path, "order_date"))
