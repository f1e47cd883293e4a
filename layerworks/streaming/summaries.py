"""Gold and quality summaries kept current while order lines stream in.

Both are streaming aggregations whose state is one entry per group (product, or landing day),
checkpointed by Spark, so a restart neither loses nor double counts lines.  No watermark is
set: late lines still count.  After every micro-batch the complete result replaces the stored
table through a staged overwrite, which is idempotent when a micro-batch is replayed.
"""

from __future__ import annotations

import contextlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layerworks.functions.times import utc_date
from layerworks.operators.cleaning import clean_sales
from layerworks.operators.marts import PRODUCT_KEYS
from layerworks.operators.quality import negative_amount, nonpositive_quantity, sales_score
from layerworks.sources.tables import overwrite_evolve, session_setting

#: Parts of the state.  It has one small entry per group, and each part costs every micro-batch some files.
STATE_PARTS = 16


def small_state(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Queries started in this block keep their state in few parts, also after the block."""
    parts = min(STATE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return session_setting(spark, "spark.sql.shuffle.partitions", parts)


def _start(result: DataFrame, table_path: str, checkpoint: str, finish, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_evolve(finish(batch), table_path)

    writer = result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with small_state(result.sparkSession):
        return writer.start()


def stream_product_summary(
    lines: DataFrame, table_path: str, checkpoint: str, run_time: datetime, available_now: bool = True
) -> StreamingQuery:
    """The gold product summary over a stream of raw order lines, cleaned as in silver."""
    sales = clean_sales(lines, run_time)
    state = sales.groupBy(*PRODUCT_KEYS).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("unit_price").alias("avg_unit_price"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            *PRODUCT_KEYS,
            F.col("total_orders").cast("bigint").alias("total_orders"),
            F.col("total_quantity").cast("bigint").alias("total_quantity"),
            F.col("total_revenue").cast("double").alias("total_revenue"),
            F.col("avg_unit_price").cast("decimal(14,6)").alias("avg_unit_price"),
        )

    return _start(state, table_path, checkpoint, finish, available_now)


def stream_quality_counts(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Sales-rule counts and score per UTC landing day over a stream of raw order lines."""
    typed = _typed_rules(lines)
    counts = typed.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("_negative")).alias("negative_amounts"),
        F.count_if(F.col("_nonpositive")).alias("zero_quantities"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "landed_date",
            F.col("total_records").cast("bigint").alias("total_records"),
            F.col("negative_amounts").cast("bigint").alias("negative_amounts"),
            F.col("zero_quantities").cast("bigint").alias("zero_quantities"),
            sales_score(F.col("total_records"), F.col("negative_amounts"), F.col("zero_quantities")).alias("quality_score"),
        )

    return _start(counts, table_path, checkpoint, finish, available_now)


def _typed_rules(lines: DataFrame) -> DataFrame:
    """Landing day plus the two sales rules, evaluated on the cleaned values of each line."""
    from layerworks.operators.cleaning import SALES_SPEC

    schema = lines.schema
    amount = SALES_SPEC["total_amount"].column(schema)
    quantity = SALES_SPEC["quantity"].column(schema)
    return lines.select(
        utc_date(F.col("landed_at")).alias("landed_date"),
        F.coalesce(negative_amount(amount), F.lit(False)).alias("_negative"),
        F.coalesce(nonpositive_quantity(quantity), F.lit(False)).alias("_nonpositive"),
    )
