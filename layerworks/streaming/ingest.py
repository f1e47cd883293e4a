"""Continuous bronze ingestion of a landing location.

Files landing in the location are read as a stream with a declared schema, in arrival order.
Each micro-batch is stamped with lineage (``_ingestion_timestamp`` is the micro-batch time) and
written to a folder of its own inside the bronze table, named by the query and the batch.  Spark
records source progress in the checkpoint, and a micro-batch replayed after a failure finds
or makes the same folder, so the table holds every landed row exactly once across stops and restarts.
Other streams and batch appends can share the table, also one laid out by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from layerworks.functions.times import utc_date
from layerworks.operators.lineage import PIPELINE_VERSION
from layerworks.sources.tables import DATE_PARTITION, land_batch, read_table


def read_landing(spark: SparkSession, location: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``location`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(location)


def _stamp(batch: DataFrame, source: str, location: str) -> DataFrame:
    kept = [F.col(f"`{c}`") for c in batch.columns if c not in ("_ingestion_timestamp", "_source", "_source_path", "_pipeline_version")]
    return batch.select(
        *kept,
        F.current_timestamp().alias("_ingestion_timestamp"),
        F.lit(source).alias("_source"),
        F.lit(location).alias("_source_path"),
        F.lit(PIPELINE_VERSION).alias("_pipeline_version"),
    )


def stream_ingest(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    source: str,
    location: str,
    available_now: bool = True,
    date_column: str | None = None,
) -> StreamingQuery:
    """Append a landing stream to a bronze table, exactly once per landed row.

    ``available_now`` processes what has landed and stops (a scheduled run); otherwise the
    query keeps running.  Restarting with the same ``checkpoint`` resumes where it stopped.
    With ``date_column``, rows go to a folder per UTC date of that column (``date_partition``).
    """
    folders = [DATE_PARTITION] if date_column else []

    def write(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        rows = _stamp(batch, source, location)
        if date_column:
            rows = rows.withColumn(DATE_PARTITION, utc_date(F.col(date_column)))
        land_batch(rows, table_path, f"batch-{query}-{batch_id}", folders)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a stream-ingested bronze table."""
    return read_table(spark, table_path)
