"""Late order lines, flagged as they land, with a running count per landing day.

Two queries form a chain.  The first adds each late line to the stored alerts.  The second reads
these alerts as its own stream and counts them in its state.  As it counts nothing but stored alerts,
the counts catch up after a stop at any point, also one between the two writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerworks.functions.times import utc_date
from layerworks.operators.landing import DEFAULT_ALLOWED_DELAY_HOURS, late_order_lines
from layerworks.sources.tables import land_batch, overwrite_evolve, read_table, stored_schema, table_exists
from layerworks.streaming.summaries import small_state


@dataclass(frozen=True)
class LateLineAlerts:
    """Where the alerts, the counts and the progress of both queries are stored."""

    root: str

    @property
    def alerts_path(self) -> str:
        return f"{self.root}/alerts"

    @property
    def counts_path(self) -> str:
        return f"{self.root}/counts"

    def flag(self, lines: DataFrame, allowed_delay_hours: float = DEFAULT_ALLOWED_DELAY_HOURS) -> None:
        """Add the late ones among the lines that landed since the last call to the stored alerts."""
        late = late_order_lines(lines, allowed_delay_hours).withColumn("landed_date", utc_date(F.col("landed_at")))

        def write(batch: DataFrame, batch_id: int) -> None:
            land_batch(batch, self.alerts_path, f"batch-{batch_id}")

        writer = late.writeStream.foreachBatch(write).option("checkpointLocation", f"{self.root}/flagging")
        writer.trigger(availableNow=True).start().awaitTermination()

    def count(self, spark: SparkSession) -> None:
        """Bring the counts per landing day up to date with the stored alerts."""
        if not table_exists(spark, self.alerts_path):
            return
        alerts = spark.readStream.schema(stored_schema(spark, self.alerts_path)).option("recursiveFileLookup", "true")
        counts = alerts.parquet(self.alerts_path).groupBy("landed_date").agg(F.count(F.lit(1)).alias("late_on_date"))

        def write(batch: DataFrame, batch_id: int) -> None:
            overwrite_evolve(batch, self.counts_path)

        writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", f"{self.root}/counting")
        with small_state(spark):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    def update(self, lines: DataFrame, allowed_delay_hours: float = DEFAULT_ALLOWED_DELAY_HOURS) -> None:
        """One scheduled run: flag what has landed, then count it."""
        self.flag(lines, allowed_delay_hours)
        self.count(lines.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every alert with the number of alerts of its landing day."""
        counts = read_table(spark, self.counts_path)  # a row per day
        return read_table(spark, self.alerts_path).join(F.broadcast(counts), "landed_date").select(
            "order_id", "customer_id", "order_timestamp", "landed_at", "delay_hours", "landed_date", "late_on_date"
        )
