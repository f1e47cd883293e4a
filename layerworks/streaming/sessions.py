"""Sessions of each user's events, corrected when late events extend or join them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from layerworks.sources.tables import land_batch, read_table, replace_partitions

#: Hours without events after which a new session starts.
GAP_HOURS = 6.0
#: Users are dealt into so many folders; a batch rewrites the sessions of those it has events for.
BUCKETS = 64
_PERIOD = 7 * 86_400_000_000


def sessions(events: DataFrame, gap_hours: float = GAP_HOURS) -> DataFrame:
    """One row per session: user_id, session_start, session_end, total_events and purchases (distinct ids).

    Events are first joined to runs within a week, then the runs of each user to sessions, so that a
    very active user's events are sorted in as many tasks as there are weeks.  Events without a user
    or time are left out, and repeated ones count once.  Times without a zone are read as UTC.
    """
    gap = int(gap_hours * 3_600_000_000)
    zoned = isinstance(events.schema["ts"].dataType, TimestampType)
    at = F.unix_micros("ts") if zoned else F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    rows = events.where("user_id is not null and ts is not null").select("user_id", "event_id", "event_type", at.alias("at")).distinct()
    near = Window.partitionBy("user_id", "week").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(near) >= gap, F.lit(True))
    rows = rows.withColumn("week", F.floor(F.col("at") / _PERIOD)).withColumn("opens", opens)
    rows = rows.withColumn("run", F.max(F.when(F.col("opens"), F.col("at"))).over(near))
    runs = rows.groupBy("user_id", "run").agg(F.max("at").alias("until"))
    order = Window.partitionBy("user_id").orderBy("run")
    first = F.coalesce(F.col("run") - F.lag("until").over(order) >= gap, F.lit(True))
    runs = runs.withColumn("first", first).withColumn("start", F.max(F.when(F.col("first"), F.col("run"))).over(order))
    return (
        rows.join(runs.select("user_id", "run", "start"), ["user_id", "run"])
        .groupBy("user_id", "start")
        .agg(
            F.max("at").alias("end"),
            F.count_distinct("event_id").alias("total_events"),
            F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("event_id"))).alias("purchases"),
        )
        .select(
            "user_id",
            F.timestamp_micros("start").alias("session_start"),
            F.timestamp_micros("end").alias("session_end"),
            "total_events",
            "purchases",
        )
    )


@dataclass(frozen=True)
class UserSessions:
    """Stored events and sessions, and the progress of the stream that feeds them."""

    root: str
    gap_hours: float = GAP_HOURS

    def update(self, stream: DataFrame) -> None:
        """Add the events that arrived since the last call and correct the sessions of their users.

        A micro-batch repeated after a failure finds its events stored and computes the same sessions.
        """

        def write(batch: DataFrame, batch_id: int) -> None:
            rows = batch.where("user_id is not null and ts is not null").select("user_id", "event_id", "event_type", "ts")
            rows = rows.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int"))
            buckets = [r[0] for r in rows.select("bucket").distinct().collect()]
            if not buckets:
                return
            land_batch(rows, f"{self.root}/events", f"batch-{batch_id}", ["bucket"])
            held = read_table(batch.sparkSession, f"{self.root}/events").where(F.col("bucket").isin(buckets))
            found = sessions(held, self.gap_hours).withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int"))
            replace_partitions(found, f"{self.root}/sessions", "bucket")

        writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{self.root}/progress")
        writer.trigger(availableNow=True).start().awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        """The current sessions."""
        return read_table(spark, f"{self.root}/sessions").drop("bucket")
