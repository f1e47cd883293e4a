"""Cut a plan's lineage through the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from layerworks.sources.tables import work_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor loses none of it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a compressed table in the shared folder: for many rows smaller than a checkpoint."""
    path = f"{work_root(df.sparkSession)}/stored-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
